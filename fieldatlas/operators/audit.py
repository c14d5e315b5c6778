"""Audit an older inventory that merged fields on (project, explore).

Every legacy row gets the first class that fits: ``null_model``,
``duplicate`` (every copy of a grain after the first), ``misattributed`` (the
grain is not among our field rows) or ``ok``.

Copies of a grain are interchangeable, so the job never needs to pick a
particular copy.  It counts copies per grain with a partially aggregated
``count`` (one group may hold a large share of all rows without landing in one
task), classifies one row per distinct grain, and re-creates the remaining
copies as ``duplicate`` rows in bounded chunks: first one row per chunk of at
most ``chunk_rows`` copies, spread over all partitions, then the copies of
each chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.contract import GRAIN

CHUNK_ROWS = 10_000


def replicate(df: DataFrame, count_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Emit each row of ``df`` ``count_col`` times, at most ``chunk_rows`` per generated row.

    The chunks are redistributed before they are expanded, so a row with a
    huge count is expanded by many tasks.
    """
    n = F.col(count_col)
    chunks = df.where(n > 0).select(
        "*",
        F.explode(F.sequence(F.lit(0).cast("bigint"), ((n - 1) / chunk_rows).cast("bigint"))).alias("_chunk"),
    )
    size = F.least(F.lit(chunk_rows).cast("bigint"), n - F.col("_chunk") * chunk_rows)
    spread = chunks.repartition(F.col("_chunk"), *[F.col(c) for c in df.columns if c != count_col])
    return spread.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), size)).alias("_copy")).drop(
        "_chunk", "_copy", count_col
    )


def audit_legacy_attribution(legacy: DataFrame, fields: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every legacy row with its class."""
    null_model = legacy.where(F.col("model_name").isNull()).select(*GRAIN, F.lit("null_model").alias("class"))
    counts = legacy.where(F.col("model_name").isNotNull()).groupBy(*GRAIN).agg(F.count("*").alias("_n"))
    ours = fields.select(*GRAIN).distinct().withColumn("_ours", F.lit(True))
    firsts = counts.join(ours, GRAIN, "left").select(
        *GRAIN,
        F.when(F.col("_ours"), F.lit("ok")).otherwise(F.lit("misattributed")).alias("class"),
        (F.col("_n") - 1).alias("_extra"),
    )
    duplicates = replicate(firsts.select(*GRAIN, "_extra"), "_extra", chunk_rows).select(
        *GRAIN, F.lit("duplicate").alias("class")
    )
    return null_model.unionByName(firsts.select(*GRAIN, "class")).unionByName(duplicates)


def legacy_audit_rates(legacy: DataFrame, fields: DataFrame) -> DataFrame:
    """Counts and rates of each class, computed from the per-grain counts."""
    total = legacy.agg(
        F.count("*").cast("bigint").alias("legacy_rows"),
        F.count_if(F.col("model_name").isNull()).cast("bigint").alias("null_model"),
    )
    counts = legacy.where(F.col("model_name").isNotNull()).groupBy(*GRAIN).agg(F.count("*").alias("_n"))
    ours = fields.select(*GRAIN).distinct().withColumn("_ours", F.lit(True))
    classes = counts.join(ours, GRAIN, "left").agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate"),
        F.count_if(F.col("_ours").isNull()).cast("bigint").alias("misattributed"),
        F.count_if(F.col("_ours")).cast("bigint").alias("ok"),
    )
    by_class = classes.select(F.struct("duplicate", "misattributed", "ok")).scalar()
    row = total.select(
        "legacy_rows",
        "null_model",
        *[by_class[c].alias(c) for c in ("duplicate", "misattributed", "ok")],
    )

    def rate(c):
        return F.when(F.col("legacy_rows") > 0, F.col(c) / F.col("legacy_rows")).cast("double").alias(f"{c}_rate")

    return row.select("*", *[rate(c) for c in ("null_model", "duplicate", "misattributed", "ok")])
