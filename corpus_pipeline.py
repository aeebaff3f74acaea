"""From raw documents to training tokens, in five stages.

Every stage takes the documents that the one before it kept and returns the
documents that it keeps, with the same columns; the last one adds the tokens.
Between stages the documents are written as Parquet and read again, so a lost
executor costs one stage at most.  No stage fails on empty tables, nulls or
repeated rows; what happens to them is said at each stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontaminate import remove_leaks
from tessera.llm.fertility import read_vocabulary
from tessera.llm.jobs import held_out
from tessera.llm.language import keep_languages, train_tagger
from tessera.llm.line_runs import remove_repeated_lines
from tessera.llm.pieces import encode_pieces
from tessera.llm.simhash import near_duplicates
from tessera.plans.common import persist_table
from tessera.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; null and letterless texts go.

    Without any labelled document there is nothing to judge by, and all stay.
    """
    tagger = train_tagger(docs.filter(~held_out(F.col("doc_id"))))
    return keep_languages(docs, tagger) if tagger.labels else docs


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line runs of earlier ones; those left without any line go.

    Null, empty and blank texts have lost nothing and stay.
    """
    found = remove_repeated_lines(docs, "doc_id").filter("lines_left > 0 or lines_removed = 0")
    return found.select(*(F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col(c)).alias(c)
                          if c == "n_chars" else F.col(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near-duplicates the document with the smallest id.

    Rows that share an id are one document, of which one row stays.
    Documents without an id cannot be named as copies and all stay.

    The copies and the repeated ids are few, and only they are joined, so the
    texts of all others need not be sent between executors.
    """
    groups = near_duplicates(docs, "doc_id", shingle=3, radius=2)
    copies = persist_table(groups.filter("doc_id <> component").select("doc_id").distinct(), "copies")[0]
    repeated = docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    repeated = persist_table(repeated, "repeated-ids")[0]
    kept = docs.join(copies, "doc_id", "left_anti")
    once, often = kept.join(repeated, "doc_id", "left_anti"), kept.join(repeated, "doc_id", "left_semi")
    return once.unionByName(often.dropDuplicates(["doc_id"])).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage; null and empty texts hold none."""
    return remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their SentencePiece ids; null for a null text."""
    return encode_pieces(docs, read_vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = persist_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))[0]
    return docs
