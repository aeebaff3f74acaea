"""The corpus operators applied to the shared tables, one job each.

Every job is ``(spark, base_dir) -> DataFrame`` and works on whole tables and
whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.credentials import KINDS, STRONG, find_credentials
from tessera.llm.decontaminate import find_leaks
from tessera.llm.fertility import judge_quality, read_vocabulary
from tessera.llm.html_text import extract_text
from tessera.llm.language import identify_languages, train_tagger
from tessera.llm.line_runs import remove_repeated_lines
from tessera.llm.manifest import digest, fold, proof_text, prove, row_digest
from tessera.llm.pieces import encode_pieces
from tessera.llm.simhash import near_duplicates
from tessera.llm.url_rules import host_rule, judge_urls
from tessera.llm.vector_duplicates import near_vectors
from tessera.llm.whitening import whiten
from tessera.llm.windows import remove_repeats
from tessera.sources.tables import read_table

#: Sites whose verdict is fixed; the longest host and path wins.
SITE_RULES = [
    host_rule("net", "/", "block"),
    host_rule("example.net", "/en/", "allow"),
    host_rule("example.com", "/de/", "block"),
    host_rule("org", "/fr/", "allow"),
]


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts, tokenizer measures and a keep-or-drop verdict for every document."""
    return judge_quality(read_table(spark, base_dir, "documents"), "doc_id")


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(read_table(spark, base_dir, "pages"), "page_id", SITE_RULES)


def _span_list(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds credentials, with counts and a digest of the strong ones."""
    found = find_credentials(read_table(spark, base_dir, "documents"), "doc_id")
    spans = F.col("spans")
    strong = F.filter(spans, lambda s: s["kind"].isin(*STRONG))
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in KINDS]
    counts = [(F.size(kinds) - left).cast("long").alias(f"n_{kind}") for kind, left in zip(KINDS, counts)]
    return found.select("doc_id", *counts[:3], F.sha2(_span_list(strong), 256).alias("base_sha256"),
                        _span_list(spans).alias("spans"), *counts[3:])


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    found = near_duplicates(read_table(spark, base_dir, "documents"), "doc_id", shingle=3, radius=2)
    return found.withColumnRenamed("component", "component_id")


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a network that never saw the held-out quarter."""
    docs = read_table(spark, base_dir, "documents")
    tagger = train_tagger(docs.filter(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, "doc_id", tagger)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words every document loses to passages of 35 words found elsewhere, and a digest of the rest."""
    found = remove_repeats(read_table(spark, base_dir, "documents"), "doc_id", window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier one holds."""
    docs = read_table(spark, base_dir, "documents")
    return remove_repeated_lines(docs, "doc_id").select("doc_id", "text", "lines_removed", "lines_left")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and where it stands."""
    return find_leaks(read_table(spark, base_dir, "documents"), "doc_id", read_table(spark, base_dir, "benchmark"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, decoded again to see that nothing is lost."""
    model = read_vocabulary("piece_bpe_32k.model")
    found = encode_pieces(read_table(spark, base_dir, "documents").select("doc_id", "text"), model)
    return found.select("doc_id", "n_pieces", "round_trip", "pieces")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_text(read_table(spark, base_dir, "pages"), "page_id")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the 32 strongest principal components, one row per component."""
    found = whiten(read_table(spark, base_dir, "embeddings"), "vec_id", components=32)
    found = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part"))
    return found.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened",
                        "part.explained", "identity_error")


def vector_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many embeddings of its label every embedding nearly equals, and the one that stays for its group."""
    found = near_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", similarity=0.98)
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        (F.col("vec_id") == F.col("component")).alias("kept"))


def check_arrived_documents(docs: DataFrame) -> DataFrame:
    """A Merkle proof for every document, and whether its copy in column ``arrived`` has the same text.

    The proofs are those of the original texts; a copy is right if they lead
    from it to the same root.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf, copy = row_digest(*fields, F.col("text")), row_digest(*fields, F.col("arrived"))
    changed = F.when(~F.col("arrived").eqNullSafe(F.col("text")), copy)
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), changed.alias("changed"))
    found = prove(leaves, "leaf", "source", "doc_id")
    found = found.withColumn("folded_root", fold(F.coalesce("changed", "leaf"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", digest(proof_text(F.col("proof"))).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
