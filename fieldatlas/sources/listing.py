"""The model listing: one row per model with the explores it lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.functions.contract import MODEL_LISTING_SCHEMA


def read_model_listing(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the listing with an explicit schema; unknown keys are ignored.

    ``fmt`` is ``parquet`` or ``json`` (one object per line, or set
    ``multiLine`` for a top-level array through ``spark.read`` directly).
    """
    reader = spark.read.schema(MODEL_LISTING_SCHEMA)
    if fmt == "json":
        return reader.json(path)
    return reader.format(fmt).load(path)


def scan_model_listing(listing: DataFrame) -> DataFrame:
    """One row per model with its explore names in listing order, repeats kept."""
    return listing.select(
        "name",
        "project_name",
        "label",
        F.coalesce(F.transform("explores", lambda e: e["name"]), F.array().cast("array<string>")).alias(
            "explore_names"
        ),
    )


def enumerate_explore_pairs(listing: DataFrame) -> DataFrame:
    """One row per listed explore: ``model_name, position, explore_name, project_name``.

    A null or empty explores array gives no rows; repeated names give repeated
    pairs at different positions.
    """
    return listing.select(
        F.col("name").alias("model_name"),
        F.col("project_name"),
        F.posexplode("explores").alias("pos", "e"),
    ).select(
        "model_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.name").alias("explore_name"),
        "project_name",
    )


def work_list(listing: DataFrame, model_filter: str | None = None, explore_filter: str | None = None) -> DataFrame:
    """Distinct (model_name, explore_name) pairs to extract, after the scope filters.

    Filters compare exactly; ``None`` or ``''`` means no filter.  The model
    filter is applied to the listing rows, before the explode.
    """
    if model_filter:
        listing = listing.where(F.col("name") == F.lit(model_filter))
    pairs = listing.select(F.col("name").alias("model_name"), F.explode("explores").alias("e")).select(
        "model_name", F.col("e.name").alias("explore_name")
    )
    if explore_filter:
        pairs = pairs.where(F.col("explore_name") == F.lit(explore_filter))
    return pairs.distinct()
