import random

from tessera.llm import decontaminate
from tessera.llm.decontaminate import find_leaks, remove_leaks


def test_finds_changed_passages_and_leaves_others(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = [f"word{i}" for i in range(300)] + ["the", "of", "and"] * 40

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [(i, prose(30 + i)) for i in range(6)] + [(6, prose(5))]
    rows, want = [], set()
    for i in range(60):
        body = prose(rng.randrange(200))
        if i % 3 == 0:
            item, words = rng.choice(items[:6])
            part = list(words)
            for at in range(rng.randrange(9), len(part), 9):
                part[at] = "changed"
            at = rng.randrange(len(body) + 1)
            body[at:at] = part
            want.add((i, item))
        rows.append((i, ", ".join(body).upper() if i % 2 else "\n".join(body), "x"))
    rows += [(100, None, "x"), (101, "", "x"), (102, "the of and " * 500, None), (None, " ".join(items[0][1]), "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item string")
    tests = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(9, None)], "item_id int, text string")
    for most in (200_000, 40):  # the second is too small for this benchmark, so hashes are joined
        monkeypatch.setattr(decontaminate, "INDEX_WORDS", most)
        found = find_leaks(docs, "doc_id", tests).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want | {(None, 0)}
        kept = remove_leaks(docs, tests)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {d for d, _ in want} - {None}


def held(item, words, lines, least_words=13):
    """Most equal words of an item in a text, trying every way to line them up and every stretch; None if not held."""
    if len(item) < 11:
        places = [at for at in range(len(words) - len(item) + 1) if words[at:at + len(item)] == item]
        if len(item) < 5:
            places = [item for line in lines if line == item]
        return len(item) if item and places else None
    best = None
    for shift in range(-len(item), len(words)):
        pairs = [(w, words[shift + i]) if 0 <= shift + i < len(words) else None for i, w in enumerate(item)]
        equal = [p[0] == p[1] for p in pairs if p]
        hit = any(all(at + i < len(pairs) and pairs[at + i] and pairs[at + i][0] == pairs[at + i][1]
                      for i, c in enumerate(mask) if c == "1") and at + len(mask) <= len(item)
                  and 0 <= shift + at and shift + at + len(mask) <= len(words)
                  for mask in decontaminate.MASKS for at in range(len(item)))
        if hit:
            count = max((sum(equal[a:b]) for a in range(len(equal)) for b in range(a + 1, len(equal) + 1)
                         if 5 * sum(equal[a:b]) >= 4 * (b - a)), default=0)
            if count >= min(least_words, -(-len(item) * 4 // 5)):
                best = max(best or 0, count)
    return best


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    pool = [f"w{i}" for i in range(12)]
    items = [[rng.choice(pool) for _ in range(n)] for n in (1, 2, 4, 5, 7, 10, 11, 12, 14, 20)]
    texts = []
    for i in range(60):
        lines = [[rng.choice(pool) for _ in range(rng.randrange(8))] for _ in range(rng.randrange(6))]
        copy = [w if rng.random() < 0.9 else "other" for w in items[i % len(items)]]
        lines.insert(rng.randrange(len(lines) + 1), copy)
        texts.append(lines)
    want = {(i, j) for i, lines in enumerate(texts) for j, item in enumerate(items)
            if held(item, [w for line in lines for w in line], lines)}
    docs = spark.createDataFrame([(i, "\n".join(map(" ".join, lines))) for i, lines in enumerate(texts)],
                                 "doc_id long, text string")
    tests = spark.createDataFrame([(j, " ".join(item)) for j, item in enumerate(items)], "item_id int, text string")
    results = []
    for most in (200_000, 1):
        monkeypatch.setattr(decontaminate, "INDEX_WORDS", most)
        results.append(sorted(tuple(r) for r in find_leaks(docs, "doc_id", tests).collect()))
    assert {r[:2] for r in results[0]} == want and len(want) > 40
    assert results[0] == results[1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    tests = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, "doc_id", tests).count() == 0
    assert remove_leaks(docs, tests).count() == 1
    assert find_leaks(docs.limit(0), "doc_id", docs.withColumnRenamed("doc_id", "item_id")).count() == 0
