"""Reports over landed responses: fetch outcomes per run, refetches, mismatched documents.

Run reports read only the narrow key columns of the responses table, so the
bodies are never shuffled; exact duplicate landings are removed on those
narrow rows.  Counts per run are built from counts per (run, pair), so a run
holding a large share of all responses is aggregated by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.contract import FIELD_PROJECT
from fieldatlas.functions.frames import keep

PAIR = ["model_name", "explore_name"]
KEYS = ["response_id", "run_id", "model_name", "explore_name", "status", "fetched_at"]


def response_keys(responses: DataFrame) -> DataFrame:
    """Narrow response rows, each response once."""
    return responses.select(*KEYS).dropDuplicates(["response_id"])


def _status_counts():
    ok = F.col("status").between(200, 299)
    return [
        F.count("*").cast("bigint").alias("requests"),
        F.count_if(F.coalesce(ok, F.lit(False))).cast("bigint").alias("ok"),
        F.count_if(F.coalesce(F.col("status") == 404, F.lit(False))).cast("bigint").alias("not_found"),
        F.count_if(~F.coalesce(ok | (F.col("status") == 404), F.lit(False))).cast("bigint").alias("other_failed"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    ]


def run_pair_counts(keys: DataFrame) -> DataFrame:
    """Per (run, pair): requests, outcome counts and time span."""
    return keys.groupBy("run_id", *PAIR).agg(*_status_counts())


def rollup_runs(per_pair: DataFrame) -> DataFrame:
    """Per run, from per-(run, pair) counts."""
    return per_pair.groupBy("run_id").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.count("*").cast("bigint").alias("pairs"),
        F.sum("ok").cast("bigint").alias("ok"),
        F.sum("not_found").cast("bigint").alias("not_found"),
        F.sum("other_failed").cast("bigint").alias("other_failed"),
        F.count_if(F.col("requests") > 1).cast("bigint").alias("repeated_pairs"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def fetch_outcomes_per_run(responses: DataFrame) -> DataFrame:
    """Per run: requests, pairs, outcomes by status class, pairs requested again, time span."""
    return rollup_runs(run_pair_counts(response_keys(responses)))


def refetch_outcome_changes(responses: DataFrame) -> DataFrame:
    """Pairs requested more than once whose status changed between requests."""
    keys = response_keys(responses)
    per_pair = keys.groupBy(*PAIR).agg(
        F.count("*").cast("bigint").alias("requests"),
        F.count_distinct("run_id").cast("bigint").alias("runs"),
        F.sort_array(F.collect_set("status")).alias("statuses"),
        F.max(F.col("status").isNull().cast("int")).alias("_has_null"),
        F.max_by("status", F.struct("fetched_at", "response_id")).alias("latest_status"),
    )
    distinct_statuses = F.size("statuses") + F.col("_has_null")
    return per_pair.where((F.col("requests") >= 2) & (distinct_statuses > 1)).select(
        *PAIR, "requests", "runs", "statuses", "latest_status"
    )


def document_model_mismatch(checked: DataFrame) -> DataFrame:
    """Valid documents whose own model name is missing or differs from the model requested."""
    doc_model = F.try_variant_get(F.col("_head")["model_name"], "$", "string")
    return keep(checked, "valid", *PAIR, doc_model.alias("document_model_name")).where(
        F.col("document_model_name").isNull() | (F.col("document_model_name") != F.col("model_name"))
    )


def field_project_mismatch(checked: DataFrame) -> DataFrame:
    """Explores whose fields name a project other than the explore's own, or a null one."""
    explore_project = F.coalesce(F.try_variant_get(F.col("_head")["project_name"], "$", "string"), F.lit(""))
    elements = checked.select(
        *PAIR, explore_project.alias("explore_project"), F.explode(F.when(F.col("valid"), F.col("_elements"))).alias("_f")
    )
    v = F.col("_f")[FIELD_PROJECT.api_name]
    text = F.try_variant_get(v, "$", "string")
    rows = elements.where(v.isNotNull()).select(
        *PAIR,
        "explore_project",
        F.is_variant_null(v).alias("_null"),
        F.when(~F.is_variant_null(v) & (text != F.col("explore_project")), text).alias("_other"),
    ).where(F.col("_null") | F.col("_other").isNotNull())
    return rows.groupBy(*PAIR).agg(
        F.first("explore_project").alias("explore_project"),
        F.count("_other").cast("bigint").alias("differing_rows"),
        F.count_if("_null").cast("bigint").alias("null_rows"),
        F.sort_array(F.collect_set("_other")).alias("field_projects"),
    )

