"""Approximate counts and quantiles for very large inventories.

HyperLogLog++ sketches (``approx_count_distinct``) and the Greenwald-Khanna
quantile summary (``percentile_approx``) merge map-side, so their shuffles
carry fixed-size sketches instead of distinct values or sorted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.contract import GRAIN
from fieldatlas.operators.enrich import explore_key

# Relative standard deviation of the distinct-count sketches: 1%, so a 5%
# error bound holds with a wide margin.
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_field_names(fields: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return fields.agg(
        F.count("*").cast("bigint").alias("field_rows"),
        F.approx_count_distinct("field_name", rsd).cast("double").alias("distinct_field_names_estimate"),
        F.approx_count_distinct(F.struct(*GRAIN), rsd).cast("double").alias("distinct_grains_estimate"),
    )


def approx_seen_in_counts(fields: DataFrame) -> DataFrame:
    """Reach per name from sketches that count small groups exactly and large ones within 5 %."""
    def estimate(values):
        return F.hll_sketch_estimate(F.hll_sketch_agg(values)).cast("double")

    return fields.groupBy("field_name").agg(
        estimate(F.col("model_name")).alias("model_count_estimate"),
        estimate(explore_key()).alias("explore_count_estimate"),
        F.sum("times_used").cast("bigint").alias("total_times_used"),
    )


def usage_quantiles(fields: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("times_used", [0.5, 0.9, 0.99], accuracy)
    return fields.groupBy("category").agg(F.count("*").cast("bigint").alias("field_rows"), q.alias("_q")).select(
        "category",
        "field_rows",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )
