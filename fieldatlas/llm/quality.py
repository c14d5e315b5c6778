"""Quality classifier: attention-based multiple-instance learning over a text's passages.

Labels belong to documents, but what makes a document poor may be in some of its passages.
Every passage of 512 bytes is encoded from the bytes and pairs of bytes in it.  Gated
attention weights the passages, and the weighted mean of their encodings gives the score.
The network is trained in numpy and applied to batches of whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.llm.learning import Adam, fold, labelled_sample, sigmoid
from fieldatlas.llm.tables import read_table

PASSAGE, PAIRS, HIDDEN, GATES = 512, 512, 24, 12


def _pair_features() -> np.ndarray:
    """The feature of every pair of bytes, by 256 * first + second; 0 if either is the filling."""
    pairs = np.arange(65536)
    features = 256 + (pairs * 40503 >> 5) % PAIRS
    features[(pairs < 256) | (pairs % 256 == 0)] = 0
    return features


PAIR_FEATURES = _pair_features()


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of the texts, and where each text's passages begin.

    A feature is the root of the share of a byte, or of a pair of bytes by hash, in the
    passage.  The last passage is filled up with zeros, which don't count; an empty text
    has one passage.  In passages of fewer than 200 bytes the shares are of 200, so that few
    bytes are weak evidence.  Feature 0 is the share of pairs that repeat others.
    """
    data = [t.encode("utf-8", "replace") for t in texts]
    counts = np.array([len(d) // PASSAGE + 1 for d in data])
    filled = b"".join(d.ljust(n * PASSAGE, b"\0") for d, n in zip(data, counts.tolist(), strict=True))
    codes = np.frombuffer(filled, np.uint8).reshape(-1, PASSAGE).astype(np.int64)
    place = np.arange(len(codes))[:, None] * (256 + PAIRS)
    seen = np.concatenate([codes + place, PAIR_FEATURES[codes[:, :-1] * 256 + codes[:, 1:]] + place], axis=1)
    found = np.bincount(seen.ravel(), minlength=len(codes) * (256 + PAIRS)).reshape(len(codes), -1).astype(np.float32)
    found[:, 0] = 0
    size = np.maximum(found[:, :256].sum(1, keepdims=True), 200)
    repeated = 1 - (found[:, 256:] > 0).sum(1) / np.maximum(found[:, 256:].sum(1), 1)
    features = np.sqrt(found / size) * 4
    features[:, 0] = repeated * 4 * (size[:, 0] > 200)
    return features, np.cumsum(counts) - counts


class PassageAttention:
    """The network: ``parameters`` are its arrays."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)

        def weights(rows, columns):
            return (draw.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)

        self.parameters = {
            "encode": weights(256 + PAIRS, HIDDEN), "encode0": np.zeros(HIDDEN, np.float32),
            "look": weights(HIDDEN, GATES), "gate": weights(HIDDEN, GATES), "weigh": weights(GATES, 1)[:, 0],
            "score": weights(HIDDEN, 1)[:, 0], "score0": np.zeros(1, np.float32)}

    def _forward(self, x: np.ndarray, first: np.ndarray) -> tuple:
        p = self.parameters
        h = np.tanh(x @ p["encode"] + p["encode0"])
        look, gate = np.tanh(h @ p["look"]), sigmoid(h @ p["gate"])
        of = np.repeat(np.arange(len(first)), np.diff([*first, len(x)]))
        weight = (look * gate) @ p["weigh"]
        weight = np.exp(weight - np.maximum.reduceat(weight, first)[of])
        weight /= np.add.reduceat(weight, first)[of]
        mean = np.add.reduceat(h * weight[:, None], first)
        return h, look, gate, of, weight, mean, sigmoid(mean @ p["score"] + p["score0"])

    def scores(self, texts: list[str]) -> np.ndarray:
        return self._forward(*passages(texts))[-1] if len(texts) else np.zeros(0)

    def _gradients(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p = self.parameters
        h, look, gate, of, weight, mean, score = self._forward(x, first)
        d_score = (score - labels) / len(labels)
        d_mean = d_score[:, None] * p["score"]
        d_weight = (h * d_mean[of]).sum(1)
        d_weight = weight * (d_weight - np.add.reduceat(weight * d_weight, first)[of])
        d_both = d_weight[:, None] * p["weigh"]
        d_look, d_gate = d_both * gate * (1 - look**2), d_both * look * gate * (1 - gate)
        d_h = weight[:, None] * d_mean[of] + d_look @ p["look"].T + d_gate @ p["gate"].T
        d_h *= 1 - h**2
        return {"encode": x.T @ d_h + 1e-4 * p["encode"], "encode0": d_h.sum(0), "look": h.T @ d_look,
                "gate": h.T @ d_gate, "weigh": (look * gate).T @ d_weight, "score": mean.T @ d_score,
                "score0": d_score.sum(keepdims=True)}

    def fit(self, texts: list[str], labels: np.ndarray, steps: int = 900, batch: int = 96, rate: float = 3e-3,
            seed: int = 7) -> PassageAttention:
        """Trains on whole texts; without any the network stays as it is."""
        if not len(texts):
            return self
        draw, adam = np.random.default_rng(seed), Adam(self.parameters, rate)
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.parameters["score0"][:] = np.log(share / (1 - share))
        parts = [(features.astype(np.float16), starts) for features, starts in
                 (passages(texts[i : i + 256]) for i in range(0, len(texts), 256))]
        x = np.concatenate([features for features, _ in parts])
        before = np.cumsum([0, *(len(features) for features, _ in parts)])
        first = np.concatenate([starts + n for (_, starts), n in zip(parts, before[:-1], strict=True)])
        del parts
        ends = np.append(first[1:], len(x))
        for step in range(steps):
            adam.rate = rate * (1 - step / steps)
            chosen = draw.integers(0, len(texts), batch)
            rows = [np.arange(first[i], ends[i]) for i in chosen]
            sizes = np.array([len(r) for r in rows])
            adam.step(self._gradients(x[np.concatenate(rows)].astype(np.float32), np.cumsum(sizes) - sizes, labels[chosen]))
        return self


def score_quality(docs: DataFrame, model: PassageAttention, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with ``score``, 0 to 1, the chance of label 1.  Null texts score as empty ones."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch]
            parts = [model.scores(texts[i : i + 256]) for i in range(0, len(texts), 256)]
            yield pd.Series(np.concatenate([*parts, np.zeros(0)]).astype(float))

    return docs.withColumn(score, scored(F.col(text)))


def trained_on(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> PassageAttention:
    """A model of ``labels.quality`` from at most ``max_rows`` labelled documents."""
    return PassageAttention().fit(*labelled_sample(docs, labels, "quality", max_rows))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score.  One fold of four is never learned from."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = trained_on(docs, labels.where(fold("doc_id", 4) != 2))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
