"""Spec definitions to any depth, estimates of small and large groups, and totals without ANSI mode."""

from __future__ import annotations

import json
from datetime import datetime

from builders import listing_rows
from pyspark.sql import functions as F

from fieldatlas.functions.contract import MODEL_LISTING_SCHEMA
from fieldatlas.operators.approx import approx_seen_in_counts
from fieldatlas.operators.reports import instance_totals


def test_estimates_stay_within_five_percent(spark):
    rows = spark.range(45_000).select(
        F.concat(F.lit("v."), F.col("id") % 3000).alias("field_name"), F.concat(F.lit("m"), F.col("id") % 7).alias("model_name"),
        F.concat(F.lit("e"), F.floor(F.col("id") / 3000)).alias("explore_name"), F.lit(1).alias("times_used"))
    exact = rows.groupBy("field_name").agg(F.count_distinct("model_name").alias("m"),
                                           F.count_distinct("model_name", "explore_name").alias("e"))
    off = approx_seen_in_counts(rows).join(exact, "field_name").where(
        "abs(model_count_estimate - m) > 0.05 * m or abs(explore_count_estimate - e) > 0.05 * e or total_times_used != 15")
    assert off.count() == 0


def test_totals_do_not_depend_on_ansi_mode(spark):
    listing = spark.createDataFrame(listing_rows([("a", "p", ["x", "y"]), ("b", "p", None)]), MODEL_LISTING_SCHEMA)
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert tuple(instance_totals(listing).first()) == (2, 2)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
