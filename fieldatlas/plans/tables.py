"""Reading the input tables of one catalog folder.

A catalog folder holds one Parquet table per input: ``model_listing``,
``explore_responses``, ``request_timings``, ``stored_fields``, ``legacy_fields`` and ``api_specs``,
each as ``<name>.parquet`` (a file or a folder of files).  Every table is read
with its explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.functions.contract import (
    API_SPECS_SCHEMA,
    LEGACY_FIELDS_SCHEMA,
    MODEL_LISTING_SCHEMA,
    REQUEST_TIMINGS_SCHEMA,
    RESPONSES_SCHEMA,
    STORED_FIELDS_SCHEMA,
)

SCHEMAS = {
    "model_listing": MODEL_LISTING_SCHEMA,
    "explore_responses": RESPONSES_SCHEMA,
    "request_timings": REQUEST_TIMINGS_SCHEMA,
    "stored_fields": STORED_FIELDS_SCHEMA,
    "legacy_fields": LEGACY_FIELDS_SCHEMA,
    "api_specs": API_SPECS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def as_of(spark: SparkSession, tables_dir: str):
    """A scalar column: ISO time of the newest landed response, a reproducible run stamp."""
    from fieldatlas.operators.flatten import iso_utc
    from fieldatlas.session import session_time_zone

    newest = read_table(spark, tables_dir, "explore_responses").agg(F.max("fetched_at").alias("t"))
    return iso_utc(newest.scalar(), session_time_zone(spark))
