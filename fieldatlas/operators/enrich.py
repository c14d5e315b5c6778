"""Where else each field name is visible, and how much it is used.

Seen-in groups by ``field_name`` alone, across projects.  The summary is a
grouped aggregation with map-side partial aggregation, so a name shared by a
large share of all rows never sends those rows to one task: only partial sets
and sums are shuffled.  Enrichment joins the summary back on ``field_name``;
with a summary written before, adaptive execution can split that join when one
name is hot, or turn it into a broadcast when the summary is small.  A window
over ``field_name`` would put every row of a hot name into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.contract import INVENTORY_COLUMNS, SEEN_IN_COLUMNS

# Entries of lists that are broadcast at most, about 80 MB.
WIDE_ENTRIES = 2_000_000
# Parts that a task gets, about, when the rows of widely seen names are dealt out: enough to even out the tasks.
TASK_PARTS = 8


def explore_key(model: str = "model_name", explore: str = "explore_name"):
    """``model::explore``, the key that counts an explore once per model."""
    return F.concat(F.col(model), F.lit("::"), F.col(explore))


def seen_in_summary(fields: DataFrame) -> DataFrame:
    """Per field name: sorted distinct models and ``model::explore`` keys, their counts, summed usage."""
    return (
        fields.groupBy("field_name")
        .agg(
            F.sort_array(F.collect_set("model_name")).alias("seen_models"),
            F.sort_array(F.collect_set(explore_key())).alias("seen_explores"),
            F.sum("times_used").cast("bigint").alias("total_times_used"),
        )
        .select(
            "field_name",
            F.size("seen_models").cast("bigint").alias("seen_in_model_count"),
            F.size("seen_explores").cast("bigint").alias("seen_in_explore_count"),
            "total_times_used",
            "seen_models",
            "seen_explores",
        )
    )


def seen_in_counts_summary(fields: DataFrame) -> DataFrame:
    """Reach counts and summed usage per name, without the lists."""
    return fields.groupBy("field_name").agg(
        F.count_distinct("model_name").cast("bigint").alias("seen_in_model_count"),
        F.count_distinct(explore_key()).cast("bigint").alias("seen_in_explore_count"),
        F.sum("times_used").cast("bigint").alias("total_times_used"),
    )


def enrich_seen_in(fields: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Stamp the five seen-in values on every row; the row count is unchanged.

    Pass a ``summary`` that has been written: then both sides of the join are plain scans, and
    adaptive execution can split a hot name.
    """
    summary = seen_in_summary(fields) if summary is None else summary
    base = fields.drop(*SEEN_IN_COLUMNS)
    return base.join(summary, "field_name", "inner").select(*INVENTORY_COLUMNS)


def _widely_seen(summary: DataFrame, entries: int) -> int:
    """The least reach of the names seen most widely, whose lists together hold at most ``entries`` explores."""
    reach, total, least = F.col("seen_in_explore_count"), 0, 2**62
    for row in summary.groupBy(reach.alias("reach")).agg(F.sum(reach).alias("entries")).orderBy(F.desc("reach")).toLocalIterator():
        total += row["entries"]
        if total > entries:
            return least
        least = row["reach"]
    return 0


def _tasks(fields: DataFrame) -> int:
    return int(fields.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _part_entries(summary: DataFrame, tasks: int) -> int:
    """Entries that the rows of one name may add up to before the name is dealt out in parts.

    A share of all entries, not a fixed number: so tasks and files are about equally heavy, and the
    number of parts, each with a copy of its name's lists, doesn't grow with the catalog.
    """
    reach = F.col("seen_in_explore_count")
    return max(1, summary.agg(F.sum(reach * reach)).first()[0] // (TASK_PARTS * tasks))


def _spread(fields: DataFrame, summary: DataFrame, entries: int) -> DataFrame:
    """Joins lists to rows by name, where a name whose rows would take up many ``entries`` is dealt out in parts.

    Rows lie by name afterwards, so that equal lists follow each other and take little room in files.
    """
    reach = F.col("seen_in_explore_count")
    parts = F.ceil(reach * reach / F.lit(entries)).cast("int")
    many = summary.where(parts > 1).select("field_name", parts.alias("_parts"))  # few names, without their lists
    part = F.coalesce(F.pmod(F.xxhash64("model_name", "explore_name"), "_parts"), F.lit(0)).cast("int").alias("_part")
    rows = fields.drop(*SEEN_IN_COLUMNS).join(F.broadcast(many), "field_name", "left").select("*", part).drop("_parts")
    lists = summary.withColumn("_part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    # With a number, since partitions small enough to be merged now grow with the lists.
    return rows.repartition(_tasks(fields), "field_name", "_part").join(lists.hint("merge"), ["field_name", "_part"]).select(*INVENTORY_COLUMNS)


def enrich_widely_seen(fields: DataFrame, summary: DataFrame, by: str | None = None, entries: int = WIDE_ENTRIES) -> DataFrame:
    """As :func:`enrich_seen_in`, for a written ``summary`` with very long lists; rows with equal ``by`` end up together.

    If all lists are small enough together they are broadcast.  If not, rows are dealt out by name
    and the names seen most widely in parts.  With ``by``, lists of these names are broadcast and
    added last, so that they are never shuffled.
    """
    least = _widely_seen(summary, entries)
    if least and not by:
        return _spread(fields, summary, _part_entries(summary, _tasks(fields)))
    rows = fields.drop(*SEEN_IN_COLUMNS)
    if least:
        rows = rows.join(summary.where(F.col("seen_in_explore_count") < least), "field_name", "left")
    if by:  # with a number, since partitions small enough to be merged now grow with the lists
        rows = rows.repartition(_tasks(fields), by)
    wide = summary.where(F.col("seen_in_explore_count") >= least)
    if not least:
        return rows.join(F.broadcast(wide), "field_name").select(*INVENTORY_COLUMNS)
    wide = wide.select("field_name", *[F.col(c).alias(f"_wide_{c}") for c in SEEN_IN_COLUMNS])
    return rows.join(F.broadcast(wide), "field_name", "left").select(
        *[F.coalesce(f"_wide_{c}", c).alias(c) if c in SEEN_IN_COLUMNS else c for c in INVENTORY_COLUMNS])


def seen_in_counts(fields: DataFrame) -> DataFrame:
    """Every row's grain and usage with its name's reach counts, for heavily shared names."""
    summary = seen_in_counts_summary(fields)
    return fields.select("project_name", "model_name", "explore_name", "field_name", "times_used").join(
        summary, "field_name", "inner"
    ).select(
        "project_name", "model_name", "explore_name", "field_name", "times_used",
        "seen_in_model_count", "seen_in_explore_count", "total_times_used",
    )
