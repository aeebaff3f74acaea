import os

import corpus_pipeline
from corpus_pipeline import STAGES, run

ENGLISH = "the cat and the dog of this house that was with them for another {} days and the end of it came"
GERMAN = "der hund und die katze von diesem haus das mit ihnen war für weitere {} tage und das ende kam über sie"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, folder, rows, tests):
    spark.createDataFrame(rows, COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(tests, "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return str(folder)


def test_every_stage_takes_effect(spark, tmp_path):
    rows = [(i, " ".join((ENGLISH if i % 2 else GERMAN).format(f"n{i}x{j}") for j in range(4)), "en" if i % 2 else "de",
             "a", 0) for i in range(60)]
    notice = "this very notice is repeated in a few of the documents"
    leak = " ".join(f"question{i}" for i in range(30))
    rows += [(100, rows[7][1], "en", "b", 0), (101, rows[9][1] + "!", "en", None, 0), (102, "12 34 !", "en", "b", 0),
             (103, None, None, None, None), (104, ENGLISH + " " + leak, "en", "b", 0), (5, *rows[5][1:]),
             (105, f"{notice}\nand then the house of that other man was for sale again", "en", "b", 0),
             (106, f"{notice}\nnothing that was with this dog has ever been the end for it", "en", "b", 0)]
    got = {}
    for r in run(spark, tables(spark, tmp_path, rows, [(1, leak), (2, None)])).collect():
        assert r.doc_id not in got
        got[r.doc_id] = r
    assert not got.keys() & {100, 101, 102, 103, 104}
    assert {105, 106} <= got.keys() and notice in got[105].text and notice not in got[106].text
    assert got[106].n_chars == len(got[106].text)
    assert all(r.round_trip and r.pieces for r in got.values())


def test_stages_on_empty_tables_keep_the_columns(spark, tmp_path):
    folder = tables(spark, tmp_path, [], [])
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and out.count() == 0
    assert corpus_pipeline.encode_documents(spark, docs, folder).count() == 0
