import random
from collections import Counter

import pytest

from tessera.llm import windows
from tessera.llm.text import words_of
from tessera.llm.windows import remove_repeats


def brute_force(texts, size):
    split = [words_of(t) for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for w in split:
        gone = {i + j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for j in range(size)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("split_above", [1000, 2])
def test_matches_brute_force(spark, monkeypatch, split_above):
    monkeypatch.setattr(windows, "SPLIT_ABOVE", split_above)
    rng = random.Random(3)
    shared = [" ".join(f"s{rng.randrange(50)}" for _ in range(n)) for n in (12, 20, 35)]
    texts = [None, "", " \n", "a " * 60, "one two three", shared[2], shared[2]]
    for _ in range(25):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(60))]
        words.insert(rng.randrange(len(words) + 1), rng.choice(shared) if rng.random() < 0.6 else "x\ty")
        texts.append(" ".join(words))
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, packed string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(df, "doc_id", window=12).collect()}
    assert got == dict(enumerate(brute_force(texts, 12)))


def test_an_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "e f g")], "doc_id long, text string")
    assert sorted(r.kept for r in remove_repeats(df, "doc_id", window=3).collect()) == ["", "", "e f g"]
    assert remove_repeats(df.limit(0), "doc_id").count() == 0
