"""How the reach and usage of field names developed from day to day.

An explore's latest answer of a day counts until a later day brings another.  Every version
therefore adds its fields on one day and takes them back on another, and a name's state on any
day is the sum of what was added and taken back until then.  Only changes are kept: a version's
rows are summed up before they are shuffled, and running sums go over the days of one name, one
name in one explore or one name in one model, never over all rows of a widespread name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldatlas.functions.contract import RESPONSES_SCHEMA
from fieldatlas.functions.frames import staged
from fieldatlas.functions.sizing import fits
from fieldatlas.operators.documents import check_documents
from fieldatlas.operators.enrich import explore_key
from fieldatlas.operators.flatten import field_rows
from fieldatlas.session import session_time_zone
from fieldatlas.sources.responses import PAIR, balance


def daily_versions(responses: DataFrame, pairs: DataFrame) -> DataFrame:
    """The last response of each listed pair and UTC day, with ``day`` and ``until``, the day that replaces it or null.

    ``responses`` are read from files; a row's place tells copies of a response apart.
    """
    zone = F.lit(session_time_zone(responses.sparkSession))
    day = F.convert_timezone(zone, F.lit("UTC"), F.col("fetched_at").cast("timestamp_ntz")).cast("date")
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    keys = responses.select(*PAIR, day.alias("day"), F.struct("fetched_at", "response_id", *place).alias("version"))
    listed = keys.join(F.broadcast(pairs) if fits(pairs) else pairs, PAIR, "left_semi")
    last = listed.groupBy(*PAIR, "day").agg(F.max("version").alias("version"))
    last = staged(last.select("version._file", "version._row", "day", F.lead("day").over(
        Window.partitionBy(*PAIR).orderBy("day")).alias("until")), "daily-versions")
    bodies = responses.select(*[f.name for f in RESPONSES_SCHEMA.fields], *place)
    return balance(bodies.join(F.broadcast(last) if fits(last) else last, ["_file", "_row"]).drop("_file", "_row"), responses)


def _appeared(changes: DataFrame, key: str, gained: str, lost: str) -> DataFrame:
    """Per name and day, how many values of ``key`` the name gained and lost."""
    daily = changes.groupBy("field_name", key, "day").agg(F.sum("n").alias("n"))
    after = F.sum("n").over(Window.partitionBy("field_name", key).orderBy("day"))
    return daily.withColumn("after", after).groupBy("field_name", "day").agg(
        F.count_if((F.col("after") > 0) & (F.col("after") == F.col("n"))).alias(gained),
        F.count_if((F.col("after") == 0) & (F.col("n") < 0)).alias(lost))


def seen_in_history(responses: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per field name and day on which its reach or usage changed, with the state after that day.

    Columns: ``field_name, day, seen_in_model_count, seen_in_explore_count, total_times_used,
    gained_explores, lost_explores``.  A failed or invalid answer takes its explore out.
    """
    rows = field_rows(check_documents(daily_versions(responses, pairs)), "", keep=("day", "until"))
    versions = rows.groupBy("field_name", "model_name", explore_key().alias("explore"), "day", "until").agg(
        F.sum("times_used").alias("used"))
    changes = staged(versions.select("field_name", "model_name", "explore", F.inline(F.array(
        F.struct("day", F.lit(1).alias("n"), "used"),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"), (-F.col("used")).alias("used"))))).where(
        "day IS NOT NULL").groupBy("field_name", "model_name", "explore", "day").agg(
        F.sum("n").alias("n"), F.sum("used").alias("used")), "seen-in-changes")
    on = ["field_name", "day"]
    days = changes.groupBy(*on).agg(F.sum("used").alias("used")).join(
        _appeared(changes, "explore", "gained_explores", "lost_explores"), on).join(
        _appeared(changes, "model_name", "gained_models", "lost_models"), on)
    so_far = Window.partitionBy("field_name").orderBy("day")

    def state(change, name):
        return F.sum(change).over(so_far).cast("bigint").alias(name)

    return days.where("used != 0 OR gained_explores + lost_explores + gained_models + lost_models > 0").select(
        *on, state(F.col("gained_models") - F.col("lost_models"), "seen_in_model_count"),
        state(F.col("gained_explores") - F.col("lost_explores"), "seen_in_explore_count"),
        state(F.col("used"), "total_times_used"), "gained_explores", "lost_explores")
