from tessera.operators import features


def test_joined_codes_equal_inlined_ones(spark, monkeypatch):
    values = ["é", "z", "Z", "", "a b", "\U0001f600", "￮", *(f"v{i % 40}" for i in range(90)), None]
    df = spark.createDataFrame([(i, v, "x" if i % 3 else "y", None) for i, v in enumerate(values)],
                               "row int, many string, few string, none string")
    new = df.unionByName(df.limit(1).selectExpr("-1 as row", "'unseen' as many", "few", "none"))
    cols = ["many", "few", "none"]
    results = []
    for most in (10_000, 12):
        monkeypatch.setattr(features, "INLINE_CATEGORY_LIMIT", most)
        codes = features.fit_label_codes(df, cols)
        assert isinstance(codes["many"], list) == (most == 10_000) and codes["few"] == ["x", "y"]
        results.append(sorted(map(tuple, features.apply_label_codes(new, codes).select("row", *cols).collect())))
    order = sorted({v for v in values if v is not None}, key=str.encode)
    assert [r[1] for r in results[0]] == [None, *(order.index(v) if v is not None else None for v in values)]
    assert results[0] == results[1]
