"""What the text classifiers share: labelled samples and a gradient step."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its key as text; -1 for a null key."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)), F.lit(-1)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_chars: int = 100_000,
                    key: str = "doc_id", text: str = "text") -> tuple[list[str], np.ndarray]:
    """The texts and labels of at most ``max_rows`` labelled rows, chosen by a hash of the key.

    Only the sample is bounded, so that it fits the driver: texts longer than ``max_chars``,
    null texts and rows without a label are not learned from.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64(key), key).limit(max_rows))
    rows = (docs.select(key, F.col(text).alias("text")).where(F.length("text") <= max_chars)
            .join(F.broadcast(chosen), key).orderBy(F.xxhash64(key), key).collect())
    return [r["text"] for r in rows], np.array([r["label"] for r in rows], np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Adam:
    """Adam over a dict of parameters, changed in place."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.second = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for name, g in gradients.items():
            self.first[name] += 0.1 * (g - self.first[name])
            self.second[name] += 0.001 * (g * g - self.second[name])
            mean = self.first[name] / (1 - 0.9**self.steps)
            spread = np.sqrt(self.second[name] / (1 - 0.999**self.steps)) + 1e-8
            self.parameters[name] -= self.rate * mean / spread
