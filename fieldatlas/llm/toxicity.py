"""Toxicity: a bidirectional gated recurrent network with attention pooling.

The network reads windows of 32 words, each eight over the one before, and a text is as
toxic as its most toxic window.  A word's inputs come from words and from characters: how
strongly the word itself, and the strongest and the mean of its character trigrams, go
with the toxic label in the training texts.  These evidence values are measured on one half
of the texts for the other half while training, so that the network learns how far to
trust them.  The network is trained in numpy and applied to batches of whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.llm.learning import Adam, fold, labelled_sample, sigmoid
from fieldatlas.llm.tables import read_table

WINDOW, STRIDE, INPUTS, HIDDEN = 32, 24, 4, 8
WORD = re.compile(r"[^\W_]+")


@lru_cache(100_000)
def trigrams(word: str) -> list[str]:
    padded = f"<{word}>"
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def _evidence(texts: list[set[str]], labels: np.ndarray) -> dict[str, float]:
    """Log odds of the label by feature, in standard errors, so that rare features count little."""
    seen = {value: Counter(f for t, y in zip(texts, labels, strict=True) if y == value for f in t) for value in (0, 1)}
    toxic, clean = float((labels == 1).sum()), float((labels == 0).sum())
    out = {}
    for feature in seen[0].keys() | seen[1].keys():
        a, b = seen[1][feature] + 0.5, seen[0][feature] + 0.5
        out[feature] = log(a / (toxic + 1) * (clean + 1) / b) / sqrt(1 / a + 1 / b)
    return out


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordInputs:
    """Turns words into the network's inputs; each distinct word is worked out once."""

    def __init__(self, texts: list[str], labels: np.ndarray, max_cached: int = 400_000):
        words = [set(WORD.findall(t.lower())) for t in texts]
        self.words = {w: v for w, v in _evidence(words, labels).items() if abs(v) > 1}
        self.trigrams = _evidence([{g for w in t for g in trigrams(w)} for t in words], labels)
        self.max_cached = max_cached
        self.forget()

    def forget(self) -> None:
        self.numbers, self.table = _Numbers(), np.zeros((0, INPUTS), np.float32)

    def _row(self, word: str) -> tuple[float, float, float, float]:
        found = [self.trigrams.get(g, 0.0) for g in trigrams(word)]
        return self.words.get(word, 0.0) / 3, max(found) / 3, sum(found) / len(found) / 3, 1.0

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """For each text an array of inputs, a row per word."""
        if len(self.numbers) > self.max_cached:
            self.forget()
        number = self.numbers.__getitem__
        found = [np.fromiter(map(number, WORD.findall(t.lower())), np.int64) for t in texts]
        new = list(self.numbers)[len(self.table) :] if len(self.numbers) > len(self.table) else []
        if new:
            self.table = np.concatenate([self.table, np.array([self._row(w) for w in new], np.float32)])
        return [self.table[numbers] for numbers in found]


def windows(inputs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows of the texts, filled up with zeros, and where each text's begin.

    A text without words has one window of zeros.
    """
    counts = np.array([1 + max(0, -(-(len(x) - WINDOW) // STRIDE)) for x in inputs])
    first = np.cumsum(counts) - counts
    sizes = (counts - 1) * STRIDE + WINDOW
    begins = np.cumsum(sizes) - sizes
    flat = np.zeros((int(sizes.sum()), INPUTS), np.float32)
    for x, at in zip(inputs, begins.tolist(), strict=True):
        flat[at : at + len(x)] = x
    starts = np.repeat(begins - first * STRIDE, counts) + np.arange(int(counts.sum())) * STRIDE
    return flat[starts[:, None] + np.arange(WINDOW)], first


class RecurrentAttention:
    """The network over windows; both directions are computed side by side."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)

        def weights(*shape):
            return (draw.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        self.parameters = {
            "input": weights(2, INPUTS, 3 * HIDDEN), "input0": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "state": weights(2, HIDDEN, 3 * HIDDEN), "attend": weights(2 * HIDDEN, 1)[:, 0],
            "score": weights(2 * HIDDEN, 1)[:, 0], "score0": np.zeros(1, np.float32)}

    def _forward(self, x: np.ndarray) -> tuple:
        """``x`` is windows, words, inputs; gives what the gradients need, with the logits last."""
        p, (count, steps, _) = self.parameters, x.shape
        by_step = x.transpose(1, 0, 2)
        both = np.stack([by_step, by_step[::-1]])  # directions, words, windows, inputs
        driven = both @ p["input"][:, None] + p["input0"][:, None]
        states = np.zeros((steps + 1, 2, count, HIDDEN), np.float32)
        kept = []
        for t in range(steps):
            h = states[t]
            from_state, from_input = h @ p["state"], driven[:, t]
            gates = sigmoid(from_input[..., : 2 * HIDDEN] + from_state[..., : 2 * HIDDEN])
            reset, keep = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(from_input[..., 2 * HIDDEN :] + reset * from_state[..., 2 * HIDDEN :])
            states[t + 1] = new + keep * (h - new)
            kept.append((reset, keep, new, from_state[..., 2 * HIDDEN :]))
        read = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=2)  # words, windows, both states
        weight = read @ p["attend"]
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = (read * weight[..., None]).sum(0)
        return both, states, kept, read, weight, pooled, pooled @ p["score"] + p["score0"]

    def _gradients(self, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p = self.parameters
        both, states, kept, read, weight, pooled, logits = self._forward(x)
        d_logit = (sigmoid(logits) - labels) / len(labels)
        d_pooled = d_logit[:, None] * p["score"]
        d_weight = (read * d_pooled).sum(2)
        d_weight = weight * (d_weight - (weight * d_weight).sum(0))
        d_read = weight[..., None] * d_pooled + d_weight[..., None] * p["attend"]
        out = {"score": pooled.T @ d_logit, "score0": d_logit.sum(keepdims=True),
               "attend": np.einsum("tbh,tb->h", read, d_weight),
               "input": np.zeros_like(p["input"]), "input0": np.zeros_like(p["input0"]),
               "state": np.zeros_like(p["state"])}
        d_states = np.stack([d_read[..., :HIDDEN], d_read[::-1, :, HIDDEN:]], axis=1)
        d_h = np.zeros_like(states[0])
        for t in range(len(kept) - 1, -1, -1):
            reset, keep, new, from_state = kept[t]
            d_h = d_h + d_states[t]
            d_new = d_h * (1 - keep) * (1 - new**2)
            d_keep = d_h * (states[t] - new) * keep * (1 - keep)
            d_reset = d_new * from_state * reset * (1 - reset)
            d_input = np.concatenate([d_reset, d_keep, d_new], axis=2)
            d_state = np.concatenate([d_reset, d_keep, d_new * reset], axis=2)
            out["input"] += both[:, t].transpose(0, 2, 1) @ d_input
            out["input0"] += d_input.sum(1, keepdims=True)
            out["state"] += states[t].transpose(0, 2, 1) @ d_state
            d_h = d_h * keep + d_state @ p["state"].transpose(0, 2, 1)
        return out

    def fit(self, x: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 128, rate: float = 1e-2,
            seed: int = 5) -> RecurrentAttention:
        draw, adam = np.random.default_rng(seed), Adam(self.parameters, rate)
        for step in range(steps if len(x) else 0):
            adam.rate = rate * (1 - step / steps)
            chosen = draw.integers(0, len(x), batch)
            adam.step(self._gradients(x[chosen], labels[chosen]))
        return self

    def logits(self, x: np.ndarray, at_once: int = 2048) -> np.ndarray:
        return np.concatenate([self._forward(x[i : i + at_once])[-1] for i in range(0, len(x), at_once)])

    def scores(self, inputs: list[np.ndarray]) -> np.ndarray:
        """The chance of the label for each text: that of its most toxic window."""
        x, first = windows(inputs)
        return sigmoid(np.maximum.reduceat(self.logits(x), first))


def train(texts: list[str], labels: np.ndarray, rounds: int = 3) -> tuple[WordInputs, RecurrentAttention]:
    """The inputs and the network learned from labelled texts.

    The network learns from one window of each text: first that with the most evidence, then,
    in further rounds, that which the network itself finds most toxic.
    """
    network, cut = RecurrentAttention(), []
    order = np.argsort(labels, kind="stable")  # so that both halves have either label
    texts, labels = [texts[i] for i in order], labels[order]
    for half in (0, 1) if len(texts) > 1 else ():
        inputs = WordInputs(texts[1 - half :: 2], labels[1 - half :: 2])
        cut.append(windows(inputs(texts[half::2])))
    if cut:
        x, y = np.concatenate([c[0] for c in cut]), np.concatenate([labels[::2], labels[1::2]])
        first = np.concatenate([cut[0][1], cut[1][1] + len(cut[0][0])])
        strength = np.maximum(x[:, :, :2], 0).sum((1, 2))
        for _ in range(rounds):
            top = [a + int(np.argmax(strength[a:b])) for a, b in zip(first, [*first[1:], len(x)], strict=True)]
            network.fit(x[top], y)
            strength = network.logits(x)
    return WordInputs(texts, labels), network


def score_toxicity(docs: DataFrame, inputs: WordInputs, network: RecurrentAttention, text: str = "text",
                   score: str = "score") -> DataFrame:
    """``docs`` with ``score``, 0 to 1, the chance of label 1.  Null texts score as empty ones."""
    inputs.forget()

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch]
            parts = [network.scores(inputs(texts[i : i + 128])) for i in range(0, len(texts), 128)]
            yield pd.Series(np.concatenate([*parts, np.zeros(0)]).astype(float))

    return docs.withColumn(score, scored(F.col(text)))


def document_toxicity(spark: SparkSession, tables_dir: str, max_rows: int = 5000) -> DataFrame:
    """Every document's toxicity, learned from at most ``max_rows`` labelled ones.

    One fold of five is never learned from.
    """
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = train(*labelled_sample(docs, labels.where(fold("doc_id", 5) != 0), "toxic", max_rows))
    return score_toxicity(docs.select("doc_id", "text"), *model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
