import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tessera.llm.fertility import read_vocabulary
from tessera.llm.pieces import PieceCoder, decode_pieces, encode_pieces

ODD = ["", " ", "a", "  two  spaces ", "aaaaaaaaaaa", "nul\0 in\0\0side", "tab\tand\r\nlines\n", "🙂 é ß 北京大学 ́",
       "-" * 700 + "=" * 80, " " * 300 + "x", "SHOUTING, it's 1234567890!", "word" * 4000]


@pytest.fixture(scope="module")
def model():
    return read_vocabulary("piece_bpe_32k.model")


def test_equals_the_public_library_and_comes_back(model):
    coder, library = PieceCoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choice("abcdeéß \n  .,-0123北🙂thehe") for _ in range(rng.randrange(90))) for _ in range(800)]
    ids = coder.encode(texts)
    assert [list(i) for i in ids] == library.encode(texts)
    assert [coder.decode(i) for i in ids] == texts
    assert coder.encode([]) == []


def test_columns_nulls_and_clashing_names(spark, model):
    rows = [(1, None, "x"), (2, "", "y"), (2, "twice", None), (2, "twice", None), (None, "a ▁ b", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    got = encode_pieces(df, model).withColumn("back", decode_pieces(model, F.col("pieces"))).collect()
    assert got[0].pieces is None and got[0].n_pieces == 0 and got[0].round_trip is None and got[0].back is None
    assert got[1].pieces == [] and got[1].round_trip
    assert got[2] == got[3] and got[2].back == "twice" and got[2].n_pieces == len(got[2].pieces)
    assert got[4].back == "a   b" and not got[4].round_trip
    assert encode_pieces(df.limit(0), model).count() == 0
