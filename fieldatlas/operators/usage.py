"""Usage over time and against other inventories, reach of tags, and what measures depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions import variants as V
from fieldatlas.functions.contract import EXPLORE_ATTRIBUTES, FIELD_ATTRIBUTES, GRAIN
from fieldatlas.functions.frames import keep
from fieldatlas.functions.ranking import running_totals
from fieldatlas.operators.documents import elements_as
from fieldatlas.operators.enrich import explore_key

PAIR = ["model_name", "explore_name"]


def usage_growth(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """How each field's usage changed between two inventories, and which explores lost usage.

    Compared are the explores that both hold.  A grain that repeats counts once on its side, with
    its largest usage; a side that lacks it counts 0.  ``fresh`` is read twice.
    """
    def side(rows, other, name):
        shared = rows.join(other.select(*PAIR).distinct(), PAIR, "left_semi")
        return shared.groupBy(*GRAIN).agg(F.max("times_used").alias(name))

    both = side(stored, fresh, "stored_times_used").join(side(fresh, stored, "fresh_times_used"), GRAIN, "full_outer")
    grown = both.withColumn("growth", F.coalesce("fresh_times_used", F.lit(0)) - F.coalesce("stored_times_used", F.lit(0)))
    explores = grown.groupBy(*PAIR).agg(F.sum("growth").alias("explore_growth"))
    return grown.join(explores, PAIR).select(*GRAIN, "stored_times_used", "fresh_times_used", "growth", "explore_growth",
                                             (F.col("explore_growth") < 0).alias("explore_fell"))


def ghost_usage(legacy: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fields in use that the legacy inventory lacks or attributes to no model or to a wrong one, with the cause."""
    used = fresh.groupBy(*GRAIN).agg(F.sum("times_used").alias("times_used")).where("times_used > 0")
    ghosts = used.join(legacy.select(*GRAIN).distinct(), GRAIN, "left_anti")
    known = ["project_name", "explore_name", "field_name"]
    claims = legacy.groupBy(*known).agg(F.bool_or(F.col("model_name").isNull()).alias("unattributed"))
    return ghosts.join(claims, known, "left").select(*GRAIN, "times_used", F.when(
        F.col("unattributed").isNull(), "missing").when(F.col("unattributed"), "null_model").otherwise("wrong_model").alias("cause"))


def tag_exposure(fields: DataFrame) -> DataFrame:
    """Per tag and field: where it can be seen, through which connections, and how much it is used."""
    visible = ~F.col("hidden") & ~F.col("explore_hidden")
    tagged = fields.select("*", F.explode(F.array_distinct("tags")).alias("tag"))
    return tagged.groupBy("tag", "project_name", "field_name").agg(
        F.count_distinct("model_name").alias("model_count"), F.count_distinct(explore_key()).alias("explore_count"),
        F.count_distinct(F.when(visible, explore_key())).alias("visible_explore_count"),
        F.sort_array(F.collect_set("explore_connection")).alias("connections"), F.sum("times_used").alias("total_times_used"))


def usage_concentration(summary: DataFrame) -> DataFrame:
    """Every field name ranked by usage, with the share of all usage that it and all better ranks have.

    ``summary`` has ``field_name`` and ``total_times_used``, one row per name.
    """
    ranked = running_totals(summary.select("field_name", "total_times_used"), [F.desc("total_times_used"), F.col("field_name")],
                            {"before": F.lit(1).cast("bigint"), "used": F.col("total_times_used")})
    running, total = F.col("used") + F.col("total_times_used"), F.coalesce(ranked.agg(F.sum("total_times_used")).scalar(), F.lit(0))
    return ranked.select((F.col("before") + 1).alias("rank"), "field_name", "total_times_used",
                         running.alias("running_times_used"), F.when(total != 0, running / total).alias("running_share"))


def measure_filters(checked: DataFrame) -> DataFrame:
    """The fields that the built-in filters of measures depend on, and whether their explore exposes them.

    One row per filter of every measure in a valid document.  The names are looked up within the
    document, so nothing is joined.
    """
    by_column = {a.column: a for a in (*EXPLORE_ATTRIBUTES, *FIELD_ATTRIBUTES)}
    documents = keep(checked, "valid", "model_name", "_head", elements_as(
        checked, V.struct_of_variants(["name", "category", "filters"])).alias("elements"))
    head = F.col("_head")

    def text(v):
        return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))

    names = F.transform("elements", lambda e: text(e["name"]))
    measures = documents.select(
        V.value(head["project_name"], by_column["project_name"]).alias("project_name"), "model_name",
        V.value(head["name"], by_column["explore_name"]).alias("explore_name"), names.alias("names"),
        F.explode(F.filter("elements", lambda e: text(e["category"]) == "measure")).alias("e"))
    filters = measures.select("*", F.explode(F.try_variant_get("e.filters", "$", "array<variant>")).alias("f")).select(
        "project_name", "model_name", "explore_name", V.value(F.col("e.name"), by_column["field_name"]).alias("field_name"),
        "names", *[text(F.try_variant_get("f", f"$.{key}", "variant")).alias(key) for key in ("field", "condition")])
    return keep(filters, F.col("field").isNotNull(), "project_name", "model_name", "explore_name", "field_name",
                F.col("field").alias("filter_field"), "condition",
                F.coalesce(F.array_contains("names", F.col("field")), F.lit(False)).alias("exposed"))
