import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.language import ByteTagger, identify_languages, keep_languages, train_tagger

WORDS = {"aa": "kala muna tiko rasu pelo nami".split(), "bb": "schtra wüchz grönk pflumb zwerx".split(),
         "cc": "él señor año cigüeña niñez acción".split()}


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    tagger = ByteTagger(["a", "b"], size=3)
    x, weights = rng.integers(97, 101, (5, 4)), rng.normal(size=(5, 4, 3)).astype(np.float32)
    layer = tagger.ahead
    layer.params = [p.astype(np.float64) for p in layer.params]
    grads = layer.back(weights, layer.run(x, keep=True)[1])
    for p, g in zip(layer.params, grads):
        for at in [tuple(rng.integers(0, s) for s in p.shape) for _ in range(6)] + [(98, 1)] * (len(p) == 256):
            values = []
            for step in (1e-3, -1e-3):
                p[at] += step
                values.append(float((layer.run(x)[0] * weights).sum()))
                p[at] -= step
            assert abs((values[0] - values[1]) / 2e-3 - g[at]) < 5e-3


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, lang, rng.randrange(5, 60)), lang) for i in range(300) for lang in [rng.choice(list(WORDS))]]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 !?", "cc"), (903, prose(rng, "aa", 30_000), None), (3, *rows[3][1:])]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    tagger = train_tagger(df.filter("doc_id % 4 <> 2"))
    got = {r.doc_id: r for r in identify_languages(df, "doc_id", tagger).collect()}
    held_out = [r for r in rows if r[0] % 4 == 2]
    assert np.mean([got[i].lang_pred == lang for i, _, lang in held_out]) >= 0.95
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert got[903].lang_pred == "aa" and all(0 <= r.score <= 1 for r in got.values())
    kept = keep_languages(df, tagger)
    assert kept.columns == df.columns and not {900, 901, 902} & {r.doc_id for r in kept.collect()}
    nobody = train_tagger(df.limit(0))
    assert {r.lang_pred for r in identify_languages(df, "doc_id", nobody).collect()} == {"und"}


def test_many_copies_leave_a_language_its_other_texts(spark):
    rng = random.Random(3)
    rows = [(prose(rng, lang, 30), lang) for lang in WORDS for _ in range(40)]
    copies = spark.range(200_000).select(F.lit("kala kala kala kala").alias("text"), F.lit("aa").alias("lang"))
    tagger = train_tagger(spark.createDataFrame(rows, "text string, lang string").unionByName(copies))
    for lang in WORDS:
        assert {found for found, _ in tagger.label([prose(rng, lang, 20) for _ in range(20)])} == {lang}
