"""Text quality from how a public tokenizer takes a text apart.

Ordinary prose costs a tokenizer few tokens, spread over many ids.  Symbol
soup, broken encodings and endless repetition cost many tokens, fall back to
single bytes, or use few ids.  Three measures catch that: characters per
token, the share of characters that only bytes can spell, and the entropy of
the token ids; each script has its own accepted bands.
"""

from __future__ import annotations

import base64
import os
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import map_rows, words_of

#: How the rank files' texts are cut before byte pairs are merged.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class Band(NamedTuple):
    """What is accepted: characters per token, byte-fallback share, and token
    entropy as a share of the most that a text of its length can have."""
    least_chars: float
    most_chars: float
    most_fallback: float
    least_entropy: float


#: Alphabets with many merged tokens allow longer tokens than syllabic and logographic scripts.
BANDS: dict[str, Band] = {
    "Latin": Band(2.0, 9.0, 0.1, 0.45),
    "Cyrillic": Band(1.3, 9.0, 0.1, 0.45),
    "Greek": Band(0.7, 7.0, 0.2, 0.4),
    "Arabic": Band(0.7, 7.0, 0.2, 0.4),
    "Hebrew": Band(0.7, 7.0, 0.2, 0.4),
    "Devanagari": Band(0.4, 6.0, 0.3, 0.35),
    "Han": Band(0.3, 4.0, 0.4, 0.4),
    "Hangul": Band(0.3, 4.0, 0.7, 0.35),
    "Hiragana": Band(0.3, 4.0, 0.4, 0.35),
}
OTHER = Band(0.25, 9.0, 1.0, 0.3)
#: Vocabularies hold few merges of accented letters, so Latin text that is rich in them has shorter tokens.
ACCENTED, MANY_ACCENTS = Band(1.0, 9.0, 0.4, 0.4), 0.2
ACCENTS = regex.compile(r"[^\P{L}\x00-\x7F]|\p{M}")
#: Longer runs of white space are cut before a text is measured; tokenizers fail on very long ones.
SPACES = regex.compile(r"(\s{20})\s+")
SCRIPTS = {name: regex.compile(rf"\p{{Script={name}}}") for name in BANDS}
#: The entropy a text can reach stops growing at about this many tokens.
ENTROPY_TOKENS = 1024
SYMBOLS = regex.compile(r"[#*$%&|<>]")


def script_of(text: str) -> str:
    """The script of most letters; ``Other`` without letters of a known one."""
    if text.isascii():
        return "Latin" if any(c.isalpha() for c in text) else "Other"
    counts = {name: len(pattern.findall(text)) for name, pattern in SCRIPTS.items()}
    best = max(counts, key=counts.get)
    return best if counts[best] else "Other"


def repeated_words(words: list[str], size: int = 8) -> int:
    """Words that lie in a ``size``-word window found twice or more, the first included.

    Windows get exact integer names by doubling: the name of 2k words is that
    of a pair of k-word names.  ``size`` is a power of two.
    """
    if len(words) <= size:
        return 0
    ids: dict[str, int] = {}
    names = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    if len(ids) == len(words):
        return 0
    span = 1
    while span < size:
        pairs = names[:-span] * (int(names.max()) + 1) + names[span:]
        names = np.unique(pairs, return_inverse=True)[1]
        span *= 2
    starts = np.flatnonzero(np.bincount(names)[names] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + size, -1)
    return int((np.cumsum(covered)[:-1] > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if words_of(line)]
    return len(lines) - len(set(lines))


class Fertility:
    """The measures of one text; loads the vocabularies when first used in a task."""

    def __init__(self, ranks: bytes, pieces: bytes):
        self.ranks, self.pieces = ranks, pieces
        self.encoding = None

    def __getstate__(self):
        return {"ranks": self.ranks, "pieces": self.pieces, "encoding": None}

    def load(self) -> None:
        import sentencepiece
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in self.ranks.splitlines() if line)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        model = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
        self.known = {p for p in map(model.id_to_piece, range(model.get_piece_size())) if len(p) == 1} | {" "}

    def measure(self, text: str) -> tuple[int, float, float, float, str]:
        if self.encoding is None:
            self.load()
        script = script_of(text)
        text = SPACES.sub(r"\1", text)
        if not text:
            return 0, 0.0, 0.0, 0.0, script
        ids = np.array(self.encoding.encode_ordinary(text))
        counts = np.bincount(ids)
        share = counts[counts > 0] / len(ids)
        strange = set(text) - self.known
        fallback = sum(text.count(c) for c in strange if not c.isspace()) / len(text)
        return len(ids), len(text) / len(ids), fallback, float(-(share * np.log2(share)).sum()), script


def band_of(text: str, script: str) -> Band:
    """What is accepted for a text of a script."""
    if script == "Latin" and not text.isascii() and len(ACCENTS.findall(text)) > MANY_ACCENTS * sum(map(str.isalpha, text)):
        return ACCENTED
    return BANDS.get(script, OTHER)


def accepted(tokens: int, chars: float, fallback: float, entropy: float, band: Band, least_tokens: int) -> bool:
    """Whether the measures lie within a band; short texts say too little to be rejected."""
    return tokens < least_tokens or (
        band.least_chars <= chars <= band.most_chars and fallback <= band.most_fallback
        and entropy >= band.least_entropy * np.log2(min(tokens, ENTROPY_TOKENS)))


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def judge_quality(df: DataFrame, key: str, text: str = "text", tokenizer_dir: str | None = None,
                  least_words: int = 20, most_repeated: float = 0.3, least_tokens: int = 50) -> DataFrame:
    """One row per input row: ``key``, word counts, token measures and two verdicts.

    ``base_failed`` is true for texts of under ``least_words`` words, or with
    more than the share ``most_repeated`` of their words in repeated 8-word
    windows.  ``kept`` is false for those, and for texts of ``least_tokens``
    tokens or more whose measures leave the bands of their script.  A null
    text counts as empty and fails; repeated rows each get their row; other
    columns are not read.

    The vocabulary files (under 2 MB) are read here and sent with the tasks,
    so executors need no such folder.
    """
    gauge = Fertility(read_vocabulary("byte_bpe_multi_50k.tiktoken", tokenizer_dir),
                      read_vocabulary("piece_bpe_32k.model", tokenizer_dir))

    def judge(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for body in pdf["body"]:
            body = body or ""
            words = words_of(body)
            repeated = repeated_words(words)
            tokens, chars, fallback, entropy, script = gauge.measure(body)
            failed = len(words) < least_words or repeated > most_repeated * len(words)
            rows.append((len(words), sum(map(len, words)), len(SYMBOLS.findall(body)), repeated_lines(body), repeated,
                         failed, not failed and bool(accepted(tokens, chars, fallback, entropy, band_of(body, script), least_tokens)),
                         tokens, chars, fallback, entropy, script))
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in MEASURES.split(", ")])
        out.insert(0, "row_key", pdf["row_key"])
        return out

    rows = df.select(F.col(key).alias("row_key"), F.col(text).cast("string").alias("body"))
    kind = df.schema[key].dataType.simpleString()
    return map_rows(rows, judge, f"row_key {kind}, {MEASURES}").withColumnRenamed("row_key", key)


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
            " kept boolean, n_tokens long, chars_per_token double, fallback_share double, token_entropy double,"
            " script string")
