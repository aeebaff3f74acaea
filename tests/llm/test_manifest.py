import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest
from tessera.llm.manifest import fold, proof_text, prove, row_digest


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The top of a tree and all siblings on every leaf's way to it."""
    siblings, below = ["" for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    siblings[leaf] += "".join(nodes[j] for j in run if j != k)
        nodes, below = [h("".join(nodes[k] for k in run)) for run in runs], [sum((below[k] for k in run), []) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [4, 1])
def test_proofs_equal_trees_built_one_by_one(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 2, "": 1, "Z": 82, "a": 250, "é": 3, "b": 10, "c": 27, "d": 28}
    rows = [(i * 7 % 1009, s, f"text {s} {i}", "own") for s, count in sizes.items() for i in range(count)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, root string").repartition(6)
    found = prove(df.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text"))), "leaf", "source", "doc_id")
    got = {(r.source, r.doc_id): r for r in found.withColumn("joined", proof_text(F.col("proof"))).withColumn(
        "folded", fold(F.col("leaf"), F.col("proof"))).collect()}
    assert len(got) == len(rows)
    groups = {}
    for doc_id, source, text, _ in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(source, []).append((doc_id, h(f"{len(str(doc_id))}:{doc_id}{len(text.encode())}:{text}")))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: tree([leaf for _, leaf in groups[s]]) for s in order}
    root, above = tree([subroots[s][0] for s in order])
    for source, rest in zip(order, above):
        for (doc_id, leaf), siblings in zip(groups[source], subroots[source][1]):
            r = got[source, doc_id]
            assert (r.leaf, r.subroot, r.root, r.joined, r.folded) == (leaf, subroots[source][0], root, siblings + rest, root)


def test_repeated_rows_and_missing_ids_have_proofs(spark):
    rows = [(None, "x"), (1, "b"), (1, "a"), (1, "b"), (2, None)]
    df = spark.createDataFrame(rows, "doc_id long, source string").withColumn("leaf", row_digest(F.col("source")))
    roots = set()
    for parts in (1, 4):
        found = prove(df.repartition(parts), "leaf", "source", "doc_id").withColumn(
            "same", fold(F.col("leaf"), F.col("proof")) == F.col("root")).collect()
        assert len(found) == 5 and all(r.same for r in found)
        roots |= {r.root for r in found}
    assert len(roots) == 1
    assert prove(df.limit(0), "leaf", "source", "doc_id").collect() == []
    one = prove(df.limit(1), "leaf", "source", "doc_id").first()
    assert one.leaf == one.subroot == one.root and one.proof == []


def test_values_cannot_trade_characters(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "c"), ("-", "c"), ("é", None)]
    df = spark.createDataFrame(rows, "a string, b string").select(row_digest(F.col("a"), F.col("b")).alias("d"))
    found = [r.d for r in df.collect()]
    assert found == [h("2:ab1:c"), h("1:a2:bc"), h("-1:c"), h("1:-1:c"), h("2:é-")]
