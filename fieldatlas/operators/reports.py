"""Reports over the field rows, the seen-in summary and the model listing.

Each report is one grouped aggregation (partially aggregated before its
shuffle) or a filter; top-k reports rank with a global sort limited to k rows,
which Spark runs as a per-partition top-k followed by a final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldatlas.functions.contract import GRAIN
from fieldatlas.functions.ranking import rank_rows
from fieldatlas.operators.enrich import explore_key

PAIR = ["model_name", "explore_name"]
CATEGORIES = ("dimension", "measure", "filter", "parameter")

# Unicode white space: ASCII white space, the separators U+001C to U+001F,
# NEXT LINE (U+0085) and every space, line and paragraph separator (Z*).
WHITE_SPACE = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"


def _count(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def is_turtle():
    return F.startswith(F.col("field_name"), F.lit("turtle::")) & (F.col("view_name") == "")


def is_aliased():
    return (F.col("view_name") != "") & (F.col("view_name") != F.col("original_view"))


def ranked(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    The limit runs first, so only k rows reach the single-partition window.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# Field-row reports ---------------------------------------------------------


def check_grain(fields: DataFrame) -> DataFrame:
    """Grain keys that occur more than once, with their number of occurrences."""
    return fields.groupBy(*GRAIN).agg(F.count("*").cast("bigint").alias("occurrences")).where("occurrences > 1")


def category_counts(fields: DataFrame) -> DataFrame:
    return fields.groupBy("category").agg(F.count("*").cast("bigint").alias("field_rows"))


def category_counts_per_explore(fields: DataFrame) -> DataFrame:
    counts = [_count(F.col("category") == c).alias(f"{c}s") for c in CATEGORIES]
    return (
        fields.groupBy(*PAIR)
        .agg(*counts, _count(~F.col("category").isin(*CATEGORIES)).alias("other"),
             F.count("*").cast("bigint").alias("field_rows"))
    )


def classify_fields(fields: DataFrame) -> DataFrame:
    """Flags for turtle measures, aliased views and dimension-group members on every row."""
    return fields.select(
        *GRAIN,
        "view_name",
        "original_view",
        is_turtle().alias("is_turtle"),
        is_aliased().alias("is_aliased"),
        F.col("dimension_group").isNotNull().alias("in_dimension_group"),
    )


def hidden_fields_in_use(fields: DataFrame) -> DataFrame:
    return fields.where(F.col("hidden") & (F.col("times_used") > 0)).select(*GRAIN, "times_used")


def description_coverage(fields: DataFrame) -> DataFrame:
    """Share of each model's field rows whose description is not blank (Unicode white space counts as blank)."""
    described = F.regexp_replace(F.col("description"), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "") != ""
    return (
        fields.groupBy("model_name")
        .agg(F.count("*").cast("bigint").alias("field_rows"), _count(described).alias("described_rows"))
        .withColumn("described_share", F.col("described_rows") / F.col("field_rows"))
    )


def unused_explores(fields: DataFrame) -> DataFrame:
    return (
        fields.groupBy(*PAIR)
        .agg(F.count("*").cast("bigint").alias("field_rows"), F.max("times_used").alias("_max"))
        .where("_max = 0")
        .select(*PAIR, "field_rows")
    )


def top_explores(fields: DataFrame, k: int = 10) -> DataFrame:
    counts = fields.groupBy(*PAIR).agg(F.count("*").cast("bigint").alias("field_rows"))
    return ranked(counts, [F.desc("field_rows"), F.asc("model_name"), F.asc("explore_name")], k).select(
        "rank", *PAIR, "field_rows"
    )


def explore_field_profile(fields: DataFrame) -> DataFrame:
    return fields.groupBy(*PAIR).agg(
        F.first("project_name").alias("project_name"),
        F.count("*").cast("bigint").alias("field_rows"),
        _count(F.col("hidden")).alias("hidden_rows"),
        _count(is_turtle()).alias("turtle_rows"),
        _count(F.col("times_used") == 0).alias("dead_rows"),
        F.sum("times_used").cast("bigint").alias("total_times_used"),
        F.count_distinct(F.when(F.col("original_view") != "", F.col("original_view"))).cast("bigint").alias(
            "distinct_views"),
    )


def model_usage_profile(fields: DataFrame) -> DataFrame:
    return (
        fields.groupBy("model_name")
        .agg(
            F.count_distinct("explore_name").cast("bigint").alias("explores"),
            F.count("*").cast("bigint").alias("field_rows"),
            F.count_distinct("field_name").cast("bigint").alias("distinct_field_names"),
            F.sum("times_used").cast("bigint").alias("total_times_used"),
            _count(F.col("times_used") == 0).alias("dead_rows"),
        )
        .withColumn("dead_share", F.col("dead_rows") / F.col("field_rows"))
    )


def dimension_group_inventory(fields: DataFrame) -> DataFrame:
    return (
        fields.where(F.col("dimension_group").isNotNull())
        .groupBy(*PAIR, "dimension_group")
        .agg(
            F.count("*").cast("bigint").alias("member_rows"),
            F.sort_array(F.collect_set("field_type")).alias("field_types"),
            F.sum("times_used").cast("bigint").alias("total_times_used"),
        )
    )


def alias_view_usage(fields: DataFrame) -> DataFrame:
    return (
        fields.where(is_aliased())
        .groupBy(*PAIR, "view_name", "original_view")
        .agg(F.count("*").cast("bigint").alias("field_rows"), F.sum("times_used").cast("bigint").alias(
            "total_times_used"))
    )


def cross_project_name_collisions(fields: DataFrame) -> DataFrame:
    return (
        fields.groupBy("field_name")
        .agg(F.sort_array(F.collect_set("project_name")).alias("projects"), F.count("*").cast("bigint").alias(
            "row_count"))
        .where(F.size("projects") >= 2)
        .select("field_name", F.size("projects").cast("bigint").alias("project_count"), "projects", "row_count")
    )


def field_definition_conflicts(fields: DataFrame) -> DataFrame:
    return (
        fields.groupBy("field_name")
        .agg(
            F.sort_array(F.collect_set("category")).alias("categories"),
            F.sort_array(F.collect_set("field_type")).alias("field_types"),
            F.count("*").cast("bigint").alias("row_count"),
        )
        .where((F.size("categories") > 1) | (F.size("field_types") > 1))
    )


def shared_view_reach(fields: DataFrame) -> DataFrame:
    alias = F.when((F.col("view_name") != F.col("original_view")) & (F.col("view_name") != ""), F.col("view_name"))
    return (
        fields.where(F.col("original_view") != "")
        .groupBy("project_name", "original_view")
        .agg(
            F.count_distinct("model_name").cast("bigint").alias("model_count"),
            F.count_distinct(explore_key()).cast("bigint").alias("explore_count"),
            F.count_distinct(alias).cast("bigint").alias("alias_count"),
            F.count("*").cast("bigint").alias("field_rows"),
            F.sum("times_used").cast("bigint").alias("total_times_used"),
        )
    )


# Seen-in summary reports ---------------------------------------------------


def _histogram(summary: DataFrame, column: str) -> DataFrame:
    counts = summary.groupBy(column).agg(F.count("*").cast("bigint").alias("name_count"))
    total = summary.agg(F.count("*").alias("n")).scalar()
    return counts.withColumn("share", F.col("name_count") / total)


def visibility_by_model(summary: DataFrame) -> DataFrame:
    return _histogram(summary, "seen_in_model_count")


def visibility_by_explore(summary: DataFrame) -> DataFrame:
    return _histogram(summary, "seen_in_explore_count")


def dead_fields(summary: DataFrame) -> DataFrame:
    return summary.where("total_times_used = 0").select("field_name", "seen_in_model_count", "seen_in_explore_count")


def top_fields(summary: DataFrame, k: int = 20) -> DataFrame:
    return ranked(summary, [F.desc("total_times_used"), F.asc("field_name")], k).select(
        "rank", "field_name", "total_times_used", "seen_in_model_count", "seen_in_explore_count"
    )


def most_visible_fields(summary: DataFrame, k: int = 20) -> DataFrame:
    return ranked(summary, [F.desc("seen_in_explore_count"), F.asc("field_name")], k).select(
        "rank", "field_name", "seen_in_explore_count", "seen_in_model_count", "total_times_used"
    )


# Listing reports -----------------------------------------------------------


def explores_per_model(listing: DataFrame) -> DataFrame:
    """The info report: explores listed per model, largest first, empty models left out."""
    counts = listing.select(
        F.col("name").alias("model_name"), "project_name", F.size("explores").cast("bigint").alias("explore_count")
    ).where("explore_count > 0")
    ranked = rank_rows(counts, [F.desc("explore_count"), F.asc("model_name")])
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "model_name", "project_name", "explore_count"
    )


def instance_totals(listing: DataFrame) -> DataFrame:
    """All models, empty ones included, and all listed explores."""
    return listing.agg(
        F.count("*").cast("bigint").alias("model_count"),
        F.coalesce(F.sum(F.coalesce(F.array_size("explores"), F.lit(0))), F.lit(0)).cast("bigint").alias("explore_count"),
    )


def listing_anomalies(listing: DataFrame) -> DataFrame:
    """Models with an empty or null explore list, and explores a model lists more than once."""
    flagged = listing.select(
        F.col("name").alias("model_name"),
        F.when(F.col("explores").isNull(), F.lit("null_list"))
        .when(F.size("explores") == 0, F.lit("empty"))
        .alias("anomaly"),
    ).where(F.col("anomaly").isNotNull())
    flagged = flagged.select("model_name", "anomaly", F.lit(None).cast("string").alias("explore_name"),
                             F.lit(None).cast("bigint").alias("occurrences"))
    repeated = (
        listing.select(F.col("name").alias("model_name"), F.explode("explores").alias("e"))
        .groupBy("model_name", F.col("e.name").alias("explore_name"))
        .agg(F.count("*").cast("bigint").alias("occurrences"))
        .where("occurrences > 1")
        .select("model_name", F.lit("repeated").alias("anomaly"), "explore_name", "occurrences")
    )
    return flagged.unionByName(repeated)


def shared_explore_names(listing: DataFrame) -> DataFrame:
    """Explore names listed by several models of one project."""
    return (
        listing.where(F.col("project_name").isNotNull())
        .select("project_name", F.col("name").alias("model_name"), F.explode("explores").alias("e"))
        .groupBy("project_name", F.col("e.name").alias("explore_name"))
        .agg(F.sort_array(F.collect_set("model_name")).alias("models"))
        .where(F.size("models") >= 2)
        .select("project_name", "explore_name", F.size("models").cast("bigint").alias("model_count"), "models")
    )
