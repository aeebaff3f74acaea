"""SentencePiece encoding and decoding of whole batches through a suffix array.

The distinct words of a batch are laid end to end and indexed by a suffix
array, as deep as the longest piece.  A binary search finds every place where
a piece occurs, which leaves the longest piece that starts at each position;
the shorter ones there are its prefixes.  Relaxing these edges from left to
right gives the segmentation: a piece may follow another exactly if merging
their joint text would end in the same two pieces, which makes the result
that of byte-pair merging without merging anything.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import small_batches

SPACE = "▁"
#: Stands for a NUL in the text, since a NUL ends a word in the index; no text can hold a lone surrogate.
NUL = "\ud800"
#: Characters of text that share one suffix array.
BATCH_CHARS = 1_000_000
#: Places in the table of remembered piece pairs.
REMEMBERED = 1 << 20


def last_merge(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The two parts whose merge completes a piece; None if merging its text ends otherwise."""
    parts = list(piece)
    while len(parts) > 2:
        best, at = min((rank.get(a + b, len(rank)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if best == len(rank):
            return None
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


class PieceCoder:
    """Encodes and decodes with the pieces of a byte-pair SentencePiece model.

    Characters without a piece become byte pieces, so every text can be
    encoded; a character that stands for the space in the pieces comes back
    as a space.
    """

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.size = source.get_piece_size()
        names = [source.id_to_piece(i) for i in range(size)]
        special = [source.is_control(i) or source.is_unknown(i) or source.is_unused(i) for i in range(size)]
        self.bytes = {i: int(names[i][3:5], 16) for i in range(size) if source.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.spelled = ["" if special[i] or i in self.bytes else names[i].replace(SPACE, " ") for i in range(size)]
        plain = [i for i in range(size) if not special[i] and i not in self.bytes]
        ids = {names[i]: i for i in plain}
        order = sorted((i for i in plain if len(names[i]) > 1), key=lambda i: (-source.get_score(i), i))
        rank = {names[i]: n for n, i in enumerate(order)}

        # Merge order and last merge of each piece; `size` stands for any character without a piece.
        self.rank = np.full(size + 1, -1, np.int64)
        self.left, self.right = np.arange(size + 1), np.arange(size + 1)
        usable = [i for i in plain if len(names[i]) == 1]
        for i in order:
            self.rank[i] = rank[names[i]]
            parts = last_merge(names[i], rank)
            if parts and all(p in ids for p in parts):
                self.left[i], self.right[i] = ids[parts[0]], ids[parts[1]]
                usable.append(i)
        pairs = sorted((ids[n[:k]] * (size + 1) + ids[n[k:]], rank[n]) for n in rank for k in range(1, len(n))
                       if n[:k] in ids and n[k:] in ids)
        self.pairs, self.pair_ranks = np.array([p for p, _ in pairs]), np.array([r for _, r in pairs])

        # For each usable piece its length and its longest proper prefix that is usable, -1 for none.
        known = {names[i]: i for i in usable}
        self.length, self.shorter = np.ones(size + 1, np.int64), np.full(size + 1, -1)
        for i in usable:
            self.length[i] = len(names[i])
            self.shorter[i] = next((known[names[i][:k]] for k in range(len(names[i]) - 1, 0, -1)
                                    if names[i][:k] in known), -1)

        # Characters are numbered from 2; 0 ends a word and 1 is any character without a piece.
        alphabet = sorted({c for i in usable for c in names[i]})
        self.numbers = np.ones(0x110000, np.uint16)
        self.numbers[[ord(c) for c in alphabet]] = np.arange(2, len(alphabet) + 2)
        self.bits = (len(alphabet) + 2).bit_length()
        self.depth = max(len(names[i]) for i in usable)
        usable.sort(key=lambda i: len(names[i]))
        self.searched = np.array(usable)
        keys = np.zeros((len(usable), self.depth), ">u2")
        for row, i in enumerate(usable):
            keys[row, :len(names[i])] = self.numbers[[ord(c) for c in names[i]]]
        ends = np.where(keys == 0, 0xFFFF, keys).astype(">u2")
        self.low, self.high = (k.view(f"S{2 * self.depth}").ravel() for k in (keys, ends))
        # No piece has a space after another character: then words can be encoded one by one.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", names[i]) for i in usable)
        self.word = re.compile("(?s).+" if crossing else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.forget()

    def forget(self) -> None:
        self.seen_pairs, self.seen_valid = np.full(REMEMBERED, -1, np.int64), np.zeros(REMEMBERED, bool)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("seen_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.forget()

    def longest_pieces(self, text: str) -> np.ndarray:
        """The longest piece that starts at each position; words end with a NUL."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        chars = np.append(self.numbers[points], np.zeros(self.depth, np.uint16))
        chars[:len(points)][points == 0] = 0
        step = 62 // self.bits
        rank = np.zeros(len(points), np.int64)
        for i in range(step):
            rank = (rank << self.bits) | (chars[i:i + len(points)] if i < self.depth else 0)
        while step < self.depth:
            rank = np.unique(rank, return_inverse=True)[1] + 1
            rank = rank * (len(rank) + 2) + np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))
            step *= 2
        suffixes = np.argsort(rank)
        view = np.lib.stride_tricks.sliding_window_view(chars.astype(">u2"), self.depth)
        sorted_text = view[suffixes].view(f"S{2 * self.depth}").ravel()
        first, last = np.searchsorted(sorted_text, self.low), np.searchsorted(sorted_text, self.high, "right")
        counts = last - first
        places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - first, counts)
        found = np.full(len(points), self.size)
        found[suffixes[places]] = np.repeat(self.searched, counts)  # longer pieces come later and stay
        return found

    def may_follow(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether merging the text of two pieces ends in just these two."""
        pair = one * (self.size + 1) + two
        slot = (pair * 0x9E3779B1 >> 7) & (REMEMBERED - 1)
        valid = self.seen_valid[slot]
        new = np.flatnonzero(self.seen_pairs[slot] != pair)
        if len(new):
            valid[new] = self.unmerged(one[new], two[new])
            self.seen_pairs[slot[new]] = pair[new]
            self.seen_valid[slot[new]] = valid[new]
        return valid

    def unmerged(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Undo the merges of both pieces, latest first: at no time may the two
        parts that touch have had an earlier merge than their own next one."""
        none = len(self.rank) + 1
        valid = np.ones(len(one), bool)
        left, right = np.full(len(one), none), np.full(len(one), none)
        todo = np.arange(len(one))
        while len(todo):
            a, b = one[todo], two[todo]
            pair = a * (self.size + 1) + b
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            merged = np.where(self.pairs[at] == pair, self.pair_ranks[at], none)
            bad = (merged < left[todo]) & (merged <= right[todo]) & (merged < none)
            valid[todo[bad]] = False
            undo_left = self.rank[a] > self.rank[b]
            go = ~bad & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            x, y = todo[go & undo_left], todo[go & ~undo_left]
            left[x], right[y] = self.rank[one[x]], self.rank[two[y]]
            one[x], two[y] = self.right[one[x]], self.left[two[y]]
            todo = todo[go]
        return valid

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all words in a row, and where each word's begin."""
        text = "\0".join(words) + "\0"
        best = self.longest_pieces(text)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        came = np.full(len(text) + 1, -1)  # the piece that ends at a position of the segmentation
        closed = np.zeros(len(text) + 1, bool)
        at, end, start = starts.copy(), ends.copy(), starts.copy()
        piece = best[at]
        while len(at):
            stuck = piece < 0
            if stuck.any():  # nothing fits here: give up this position and shorten the piece that led to it
                back = at[stuck]
                closed[back] = True
                at[stuck] = back - self.length[came[back]]
                piece[stuck] = self.shorter[came[back]]
                continue
            to = at + self.length[piece]
            fits = ~closed[to]
            check = np.flatnonzero(fits & (at > start))
            fits[check] = self.may_follow(came[at[check]], piece[check])
            came[to[fits]] = piece[fits]
            at = np.where(fits, to, at)
            piece = np.where(fits, best[np.minimum(to, len(best) - 1)], self.shorter[piece])
            open_ = at < end
            at, end, start, piece = at[open_], end[open_], start[open_], piece[open_]
        # Follow the pieces back from the end of every word.
        chosen = np.zeros(len(text) + 1, bool)
        at, start = ends.copy(), starts.copy()
        while len(at):
            chosen[at] = True
            at = at - self.length[came[at]]
            at, start = at[at > start], start[at > start]
        places = np.flatnonzero(chosen)
        return self.spell(text, came[places], places, np.searchsorted(places, starts, "right"))

    def spell(self, text: str, pieces: np.ndarray, ends: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their bytes."""
        strange = np.flatnonzero(pieces == self.size)
        if not len(strange):
            return pieces, begins
        chars = [text[e - 1] for e in ends[strange].tolist()]
        spelled = [[self.byte_ids[b] for b in (b"\0" if c == NUL else c.encode())] for c in chars]
        counts = np.ones(len(pieces), np.int64)
        counts[strange] = [len(s) for s in spelled]
        out = np.repeat(pieces, counts)
        out[np.repeat(pieces == self.size, counts)] = [b for s in spelled for b in s]
        return out, np.concatenate([[0], np.cumsum(counts)])[begins]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of every text."""
        numbers: dict[str, int] = {}
        rows = []
        for text in texts:
            words = self.word.findall((SPACE + text.replace(" ", SPACE)).replace("\0", NUL)) if text else []
            rows.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
        if not numbers:
            return [np.empty(0, np.int32)] * len(texts)
        pieces, begins = self.encode_words(list(numbers))
        pieces = pieces.astype(np.int32)
        sizes = np.diff(np.append(begins, len(pieces)))
        out = []
        for row in rows:
            counts = sizes[row]
            spots = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - begins[row], counts)
            out.append(pieces[spots])
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of piece ids."""
        ids = ids.tolist()
        if self.bytes.keys().isdisjoint(ids):
            return "".join(map(self.spelled.__getitem__, ids))[1:]
        data = b"".join(bytes([self.bytes[i]]) if i in self.bytes else self.spelled[i].encode() for i in ids)
        return data.decode(errors="replace")[1:]


def encode_pieces(df: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """All columns of ``df`` and three more, replacing any of the same name:
    ``pieces`` (the ids), ``n_pieces`` and ``round_trip``, whether decoding
    the ids gives the text back.

    ``model`` is the content of a SentencePiece model file; it is read where
    the job is built and sent with the tasks.  Whole texts are encoded.  A
    null text has null pieces, an empty one has none; only texts that hold
    the model's space character itself do not come back.
    """
    coder = PieceCoder(model)

    @F.pandas_udf("pieces array<int>, round_trip boolean")
    def encode(bodies: pd.Series) -> pd.DataFrame:
        ids: list[np.ndarray | None] = []
        for _, part in bodies.groupby(bodies.str.len().fillna(0).cumsum() // BATCH_CHARS, sort=False):
            ids += coder.encode([t or "" for t in part])
        same = [None if t is None else coder.decode(i) == t for t, i in zip(bodies, ids)]
        return pd.DataFrame({"pieces": [None if t is None else i for t, i in zip(bodies, ids)], "round_trip": same})

    names = [c for c in df.columns if c not in ("pieces", "n_pieces", "round_trip")]
    found = small_batches(df).select(F.struct(*names).alias("row"), encode(F.col(text).cast("string")).alias("coded"))
    return found.select("row.*", "coded.pieces", F.coalesce(F.size("coded.pieces"), F.lit(0)).alias("n_pieces"),
                        "coded.round_trip")


def decode_pieces(model: bytes, pieces: Column) -> Column:
    """The text of every array of piece ids; null for null."""
    coder = PieceCoder(model)

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else coder.decode(np.asarray(r, np.int64)) for r in rows], dtype=object)

    return decode(pieces)
