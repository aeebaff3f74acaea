import itertools
import random

import pytest
import xxhash

from tessera.llm import simhash
from tessera.llm.components import connected_components
from tessera.llm.simhash import bucket_links, covering_masks, fingerprint, near_duplicates, near_links, signed


def components(nodes, pairs):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat\tSAT on the\nmat É the cat sat"
    words = "the cat sat on the mat É the cat sat".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == want
    assert fingerprint("One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None) == fingerprint("") == fingerprint(" \n\t") == 0


@pytest.mark.parametrize("bits,radius", [(list(range(64)), 2), (list(range(5, 30)), 2), (list(range(20)), 3)])
def test_masks_cover_every_choice_of_bits(bits, radius):
    masks = covering_masks(bits, radius)
    for chosen in itertools.combinations(bits, radius):
        assert any(not any(mask >> b & 1 for b in chosen) for mask in masks)


@pytest.mark.parametrize("split_above", [500, 3])
def test_links_join_what_brute_force_joins(spark, monkeypatch, split_above):
    monkeypatch.setattr(simhash, "SPLIT_ABOVE", split_above)
    rng = random.Random(5)
    prints = {0, 3, 7, (1 << 64) - 1}
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(12):
            prints.add(x)
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4])):
                x ^= 1 << bit
    prints = sorted(prints)
    near = [(a, b) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 2]
    frame = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    got = [(r.a % 2**64, r.b % 2**64) for r in near_links(frame, 2).collect()]
    assert components(prints, got) == components(prints, near)


def test_bucket_links_handle_the_sign_bit():
    import numpy as np
    assert len(bucket_links(np.array([signed(1 << 63), 0, 5, signed(1 << 62)]), 2)) == 3


def test_components_of_a_chain_a_star_and_nothing(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 30)]
    rows = connected_components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()
    roots = {r.node: r.root for r in rows}
    assert len(rows) == len(roots) == 71
    assert len({roots[n] for n in range(41)}) == len({roots[n] for n in range(100, 130)}) == 1
    assert roots[0] != roots[100]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_over_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(9, base, "x"), (4, base, "y"), (4, base, "y"), (5, base + " extra", "z"), (1, None, "a"), (2, "", "b"),
            (3, " \n ", None), (None, "alone here", "c"), (8, "something else entirely " * 3000, "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id or 0, r.component) for r in near_duplicates(df, "doc_id").collect())
    assert [k for k, _ in got] == [0, 1, 2, 3, 4, 4, 5, 8, 9]
    groups = dict(got)
    assert groups[9] == groups[4] == 4 and groups[1] == groups[2] == groups[3] == 1 and groups[0] is None
    assert near_duplicates(df.limit(0), "doc_id").count() == 0
