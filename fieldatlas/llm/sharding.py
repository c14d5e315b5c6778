"""Cuts documents into shards along a Hilbert curve over their metadata.

Every dimension (a column such as the language or the length) is quantised into cells that
hold about as many rows each.  The cells' place on a Hilbert curve orders the documents, so
that neighbours are alike in all dimensions at once, and the order is cut into runs of equal
size.  A shard therefore covers a small range of every dimension, and a reader with a filter
on any of them can skip most shards.

Texts are read once, for their size and digest; only these and the dimensions are sorted.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.functions.ranking import running_total
from fieldatlas.llm.tables import read_table, staged

BITS = 5
DIMENSIONS = ("lang", "source", "n_chars")


def hilbert_index(coordinates: list[np.ndarray], bits: int) -> np.ndarray:
    """Places on the Hilbert curve through a cube of ``2**bits`` cells a side.

    The cube is halved from its largest scale down.  At each scale the curve inside a half is
    a mirrored or turned copy of the whole, which is undone by flipping or exchanging the
    finer bits; a Gray code then gives the order of the halves.
    """
    x = [np.array(c, np.int64) for c in coordinates]
    for scale in (1 << b for b in range(bits - 1, 0, -1)):
        finer = scale - 1
        for axis in x:
            upper = axis & scale > 0
            exchanged = np.where(upper, 0, (x[0] ^ axis) & finer)
            x[0] ^= np.where(upper, finer, exchanged)
            axis ^= exchanged
    for before, axis in zip(x, x[1:]):
        axis ^= before
    turned = reduce(np.bitwise_xor, (np.where(x[-1] & (1 << b) > 0, (1 << b) - 1, 0) for b in range(bits)))
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis ^ turned) >> b & 1
    return index


def quantised(rows: DataFrame, column: str, cells: int) -> Column:
    """The cell, from 0, of each value of ``column``: cells hold about as many rows each, nulls the lowest.

    Values are counted first, so a value that many rows share costs one row; at most one
    boundary per cell comes to the driver.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    before = staged(running_total(counts, [F.col("value")], F.col("n"), "before"), "quantiles")
    total = before.agg(F.sum("n")).first()[0]
    first = [] if not total else before.groupBy((F.col("before") * cells / total).cast("int").alias("cell")).agg(
        F.min("value").alias("value")).collect()
    return F.greatest(F.lit(0), F.lit(0), *[F.when(F.col(column) >= F.lit(r["value"]), r["cell"]) for r in first])


def shard_documents(docs: DataFrame, shards: int = 16, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = BITS,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, size, text_crc32, shard, slot`` of each row of ``docs``.

    Shards are runs of the curve whose numbers of rows differ by one at most; ``slot`` is a
    row's place in its shard, from 0.  Rows in the same cell stand by ``key``, null keys first.
    ``size`` is the text's UTF-8 bytes plus one.  Null texts count as empty, and repeated rows
    are placed one by one.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    own = [f"dimension {i}" for i in range(len(dimensions))]
    facts = staged(docs.select(F.col(key).alias("key"), (F.length(data) + 1).cast("bigint").alias("size"),
                               F.crc32(data).alias("text_crc32"),
                               *[F.col(d).alias(name) for d, name in zip(dimensions, own, strict=True)]), "facts")

    @F.pandas_udf("bigint")
    def curve(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index([cells[c].to_numpy() for c in cells], bits))

    cells = F.struct(*[quantised(facts, c, 1 << bits).alias(c) for c in own])
    placed = facts.select("key", "size", "text_crc32", curve(cells).alias("curve"))
    ranked = running_total(placed, [F.col(c) for c in ("curve", "key", "text_crc32")], F.lit(1).cast("bigint"), "place")
    rows = facts.count()
    cut = ranked.withColumn("shard", F.expr(f"place * {shards} div {max(rows, 1)}"))
    return cut.select(F.col("key").alias(key), "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                      F.expr(f"place - (shard * {rows} + {shards - 1}) div {shards}").alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, folder: str, key: str = "doc_id") -> None:
    """Writes ``docs`` to the new ``folder``, one subfolder for each shard of ``placed``, in the curve's order.

    ``key`` must tell rows apart.  Large shards become several files, each a run of the curve.
    """
    ordered = docs.drop("shard", "slot").join(placed.select(key, "shard", "slot"), key).repartitionByRange("shard", "slot")
    ordered.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards along the curve of language, source and length."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
