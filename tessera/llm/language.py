"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in both directions, labels every position with
a language, and a document's language is the mean of its positions' labels.
It is small enough to be trained in numpy, by backpropagation through time,
on a bounded sample of labelled texts, and its weights travel with the tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import small_batches

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: Positions that the network reads in one go, in training and afterwards; a text is cut into such windows.
WINDOW = 48
#: Windows that are labelled together.
BATCH = 2048
#: Bytes that belong to letters: A-Z, a-z and everything outside ASCII.
LETTER_BYTES = np.array([chr(b).isalpha() or b > 127 for b in range(256)], np.float32)


class Direction:
    """One gated recurrent layer with piecewise linear gates, which cost far less than exponentials.

    ``params`` are the byte inputs of all three gates, the recurrent weights
    of update and reset, and those of the candidate.
    """

    def __init__(self, size: int, rng: np.random.Generator):
        self.size = size
        self.params = [rng.normal(0, s, shape).astype(np.float32) for s, shape in (
            (0.1, (256, 3 * size)), (0.3 * size ** -0.5, (size, 2 * size)), (size ** -0.5, (size, size)))]
        self.params[0][:, :2 * size] += 0.5

    def run(self, steps: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each of the (time, batch) ``steps``; with ``keep`` also what ``back`` needs."""
        inputs, gate, candidate = self.params
        n = self.size
        state = np.zeros((steps.shape[1], n), np.float32)
        states, kept = np.empty((*steps.shape, n), np.float32), []
        for t, x in enumerate(steps):
            given = inputs.take(x, axis=0)
            gates = state @ gate
            gates += given[:, :2 * n]
            np.minimum(np.maximum(gates, 0, out=gates), 1, out=gates)
            update, reset = gates[:, :n], gates[:, n:]
            new = (reset * state) @ candidate
            new += given[:, 2 * n:]
            np.minimum(np.maximum(new, -1, out=new), 1, out=new)
            if keep:
                kept.append((x, state, update, reset, new))
            state = state - new
            state *= update
            state += new
            states[t] = state
        return states, kept

    def back(self, slopes: np.ndarray, kept: list) -> list[np.ndarray]:
        """Gradients of the parameters from those of the states, backwards through time."""
        inputs, gate, candidate = self.params
        grads = [np.zeros_like(p) for p in self.params]
        carried = 0.0
        for t in range(len(kept) - 1, -1, -1):
            x, state, update, reset, new = kept[t]
            slope = slopes[t] + carried
            d_new = slope * (1 - update) * (np.abs(new) < 1)
            d_held = d_new @ candidate.T
            d_update = slope * (state - new) * ((update > 0) & (update < 1))
            d_reset = d_held * state * ((reset > 0) & (reset < 1))
            d_gates = np.concatenate([d_update, d_reset], axis=1)
            np.add.at(grads[0], x, np.concatenate([d_gates, d_new], axis=1))
            grads[1] += state.T @ d_gates
            grads[2] += (reset * state).T @ d_new
            carried = slope * update + d_held * reset + d_gates @ gate.T
        return grads


class ByteTagger:
    """The network: two directions and a softmax over ``labels`` at every position."""

    def __init__(self, labels: list[str], size: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.ahead, self.behind = Direction(size, rng), Direction(size, rng)
        self.out = rng.normal(0, 0.1, (2 * size, len(labels))).astype(np.float32)

    def states(self, steps: np.ndarray, keep: bool = False):
        ahead, kept_ahead = self.ahead.run(steps, keep)
        behind, kept_behind = self.behind.run(steps[::-1], keep)
        return np.concatenate([ahead, behind[::-1]], axis=2), kept_ahead, kept_behind

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.out
        scores -= scores.max(axis=-1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=-1, keepdims=True)
        return scores

    def fit(self, windows: np.ndarray, targets: np.ndarray, steps: int = 300, batch: int = 192,
            rate: float = 0.015, seed: int = 11) -> None:
        """Adam on the cross-entropy of every position; ``windows`` is (count, WINDOW) bytes."""
        rng = np.random.default_rng(seed)
        params = [*self.ahead.params, *self.behind.params, self.out]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(windows), batch)
            x = windows[rows].T
            states, kept_ahead, kept_behind = self.states(x, keep=True)
            error = self.probabilities(states)
            error[:, np.arange(batch), targets[rows]] -= 1
            error *= LETTER_BYTES[x][:, :, None] / batch
            slopes = error @ self.out.T
            n = self.ahead.size
            grads = [*self.ahead.back(slopes[:, :, :n], kept_ahead),
                     *self.behind.back(slopes[::-1, :, n:], kept_behind),
                     np.einsum("tbh,tbl->hl", states, error)]
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)

    def label(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and mean probability of every whole text."""
        known = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if self.labels else []
        found = [(UNKNOWN, 0.0)] * len(texts)
        if not known:
            return found
        cuts = [windows_of(texts[i]) for i in known]
        owners = np.repeat(np.arange(len(known)), [len(c) for c in cuts])
        windows = np.concatenate(cuts)
        sums, weights = np.zeros((len(known), len(self.labels))), np.zeros(len(known))
        for at in range(0, len(windows), BATCH):
            x = windows[at:at + BATCH].T
            mask = LETTER_BYTES[x]
            chances = self.probabilities(self.states(x)[0])
            np.add.at(sums, owners[at:at + BATCH], np.einsum("tbl,tb->bl", chances, mask))
            np.add.at(weights, owners[at:at + BATCH], mask.sum(axis=0))
        means = sums / weights[:, None]
        for i, row in zip(known, means):
            best = int(row.argmax())
            found[i] = (self.labels[best], float(min(1.0, row[best])))
        return found


def windows_of(text: str) -> np.ndarray:
    """The bytes of a text, A-Z lower-cased, as rows of WINDOW; the last is filled with zeros."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    out = np.zeros((-(-len(data) // WINDOW), WINDOW), np.uint8)
    out.reshape(-1)[:len(data)] = data
    return out


def train_tagger(df: DataFrame, label: str = "lang", text: str = "text", per_label: int = 600,
                 most_labels: int = 200, pieces: int = 4) -> ByteTagger:
    """Fit a tagger on a bounded sample: about ``per_label`` distinct texts of
    each of the ``most_labels`` most frequent labels, ``pieces`` windows of each.

    Rows without a text or label are ignored; without any left the tagger
    knows no language and calls everything ``und``.
    """
    rows = df.select(F.col(label).cast("string").alias("label"), F.col(text).cast("string").alias("body")).filter(
        "label is not null and body rlike '\\\\p{L}'")
    # Copies teach nothing new, so the share to draw depends on how many distinct texts a label has.
    texts = rows.groupBy("label", F.xxhash64("body").alias("mark")).count()
    counts = texts.groupBy("label").agg(F.sum("count").alias("rows"), F.count("*").alias("texts"))
    counts = counts.orderBy(F.desc("rows"), "label").limit(most_labels).collect()
    if not counts:
        return ByteTagger([])
    labels = sorted(r["label"] for r in counts)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["label"], min(1.0, per_label / r["texts"]))])
    drawn = F.pmod(F.xxhash64("body"), F.lit(1 << 30)) < share[F.col("label")] * (1 << 30)
    starts = [F.lit(1) + F.floor(F.length("body") * i / pieces).cast("int") for i in range(pieces)]
    cut = F.array(*[F.col("body").substr(s, F.lit(WINDOW)) for s in starts])
    sample = rows.filter(drawn).select("label", cut.alias("cut")).distinct().limit(2 * per_label * len(labels)).collect()
    number = {name: i for i, name in enumerate(labels)}
    pairs = sorted((number[r["label"]], piece) for r in sample for piece in r["cut"] if LETTER.search(piece))
    tagger = ByteTagger(labels)
    targets = np.array([t for t, _ in pairs])
    # Every language counts alike, however many of its windows were drawn.
    even = np.concatenate([np.resize(np.flatnonzero(targets == i), np.bincount(targets).max())
                           for i in range(len(labels)) if (targets == i).any()])
    tagger.fit(np.stack([windows_of(piece)[0] for _, piece in pairs])[even], targets[even])
    return tagger


def language_of(tagger: ByteTagger, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` for every text."""
    @F.pandas_udf("lang_pred string, score double")
    def label(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(tagger.label(list(bodies)), columns=["lang_pred", "score"])

    return label(text.cast("string"))


def identify_languages(df: DataFrame, key: str, tagger: ByteTagger, text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``lang_pred`` and ``score`` (0 to 1).

    Whole texts are read.  A null text or one without a letter is ``und``
    with score 0; repeated rows each get their row; other columns are not
    read.
    """
    return small_batches(df).select(F.col(key), language_of(tagger, F.col(text)).alias("found")).select(key, "found.*")


def keep_languages(df: DataFrame, tagger: ByteTagger, text: str = "text", least_score: float = 0.35) -> DataFrame:
    """The rows of ``df``, with all columns, whose language is known with at
    least ``least_score``; texts called ``und`` go."""
    found = language_of(tagger, F.col(text))
    return small_batches(df).filter(found["score"] >= least_score)
