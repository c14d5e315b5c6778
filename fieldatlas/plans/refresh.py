"""Brings a stored inventory up to date without losing explores that failed this time.

An explore whose latest document is valid gets that document's rows.  One that was never
fetched, or whose latest answer can't be used, keeps its stored rows as they are.  Explores that
are no longer listed go.  The result is written as a new version of the target (see
:mod:`fieldatlas.sinks.versions`), so readers never see a half-written inventory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldatlas.functions.contract import REJECTS_SCHEMA, STORED_FIELDS_SCHEMA
from fieldatlas.plans.extraction import ExtractionOptions, checked_latest, read_staged, stage
from fieldatlas.session import scratch_dir
from fieldatlas.sinks.versions import read_version, write_version
from fieldatlas.sources.listing import work_list
from fieldatlas.sources.responses import PAIR, latest_response_ids

REFRESHED_SCHEMA = T.StructType([*STORED_FIELDS_SCHEMA.fields, T.StructField("origin", T.StringType(), True)])


def refresh_inventory(stored: DataFrame, listing: DataFrame, responses: DataFrame, target: str, rejects_target: str,
                      options: ExtractionOptions | None = None) -> DataFrame:
    """Writes the refreshed inventory to ``target`` and the explores set aside to ``rejects_target``, both as versions.

    Returns what ``target`` then holds: the columns of ``stored`` and ``origin``, 'fresh' or
    'kept'.  Without any rows ``target`` stays as it was.
    """
    spark, options = stored.sparkSession, options or ExtractionOptions()
    staging = scratch_dir(spark, "refresh")
    stage(checked_latest(listing, responses, options), options, staging)
    fields, rejects = read_staged(spark, staging)
    write_version(rejects, rejects_target)

    pairs = work_list(listing, options.model_filter, options.explore_filter)
    replaced = latest_response_ids(responses, pairs).join(
        read_version(spark, rejects_target, REJECTS_SCHEMA).select(*PAIR), PAIR, "left_anti")
    kept = stored.join(pairs, PAIR, "left_semi").join(replaced, PAIR, "left_anti")
    columns = [f.name for f in STORED_FIELDS_SCHEMA.fields]
    refreshed = fields.select(*columns, F.lit("fresh").alias("origin")).unionByName(
        kept.select(*columns, F.lit("kept").alias("origin")))
    if not refreshed.isEmpty():
        write_version(refreshed, target)
    return read_version(spark, target, REFRESHED_SCHEMA)
