"""Ready-made jobs over one catalog folder.

Each function takes a session and the folder holding the catalog tables (see
:mod:`fieldatlas.plans.tables`) and returns a DataFrame.  The extraction
stamp is the time of the newest landed response, so re-running a job over the
same tables gives the same rows.  Jobs that write (extraction, exports) write
under a new folder below the session's checkpoint folder and return what they
read back.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.functions.contract import GRAIN
from fieldatlas.operators import (approx, audit, changes, dependencies, documents, enrich, history, latency, observed,
                                  overlap, reports, runs, specs, usage, verify)
from fieldatlas.operators.flatten import field_rows
from fieldatlas.plans.extraction import ExtractionOptions, checked_latest, extract_inventory, read_staged, stage
from fieldatlas.plans.refresh import refresh_inventory
from fieldatlas.plans.tables import as_of, read_table, table_path
from fieldatlas.session import scratch_dir
from fieldatlas.sources import listing as listing_source
from fieldatlas.sources.responses import latest_response_ids
from fieldatlas.sources.responses import latest_responses as pick_latest
from fieldatlas.streaming import landing

# What the reach of a name is counted from.
REACH = ("model_name", "explore_name", "field_name", "times_used")
# Scope parameters of the scoped extraction jobs.
EXPLORE_SCOPE = "order_items"
MODEL_SCOPE = "retail_00000"
VERIFIED_EXPLORE = "invoices"


def _listing(spark, d):
    return read_table(spark, d, "model_listing")


def _responses(spark, d):
    return read_table(spark, d, "explore_responses")


def _options(spark, d, **kw) -> ExtractionOptions:
    return ExtractionOptions(extracted_at=as_of(spark, d), **kw)


def _checked(spark, d, **kw) -> DataFrame:
    return checked_latest(_listing(spark, d), _responses(spark, d), _options(spark, d, **kw))


def _fields(spark, d, **kw) -> DataFrame:
    opts = _options(spark, d, **kw)
    checked = checked_latest(_listing(spark, d), _responses(spark, d), opts)
    return field_rows(checked, opts.extracted_at, field_project=opts.field_project)


def _staged_fields(spark, d, *columns: str) -> DataFrame:
    """``columns`` of the field rows, written once to the checkpoint folder for jobs that read them more than once."""
    path = scratch_dir(spark, "field-rows")
    _fields(spark, d).select(*columns).write.parquet(path)
    return spark.read.parquet(path)


def _extract(spark, d, fmt="parquet", target=None, compression=None, **kw):
    root = scratch_dir(spark, "extraction")
    target = target or f"{root}/inventory"
    return extract_inventory(
        _listing(spark, d), _responses(spark, d), fmt, target, f"{root}/rejects",
        options=_options(spark, d, **kw), staging=f"{root}/staging", compression=compression,
    )


# Listing ---------------------------------------------------------------------


def scan_model_listing(spark: SparkSession, d: str) -> DataFrame:
    return listing_source.scan_model_listing(_listing(spark, d))


def enumerate_explore_pairs(spark: SparkSession, d: str) -> DataFrame:
    return listing_source.enumerate_explore_pairs(_listing(spark, d))


def instance_info_models(spark: SparkSession, d: str) -> DataFrame:
    return reports.explores_per_model(_listing(spark, d))


def instance_info_totals(spark: SparkSession, d: str) -> DataFrame:
    return reports.instance_totals(_listing(spark, d))


def listing_anomalies(spark: SparkSession, d: str) -> DataFrame:
    return reports.listing_anomalies(_listing(spark, d))


def shared_explore_names(spark: SparkSession, d: str) -> DataFrame:
    return reports.shared_explore_names(_listing(spark, d))


# Responses -------------------------------------------------------------------


def latest_responses(spark: SparkSession, d: str) -> DataFrame:
    chosen = pick_latest(_responses(spark, d), listing_source.work_list(_listing(spark, d)))
    return chosen.select("model_name", "explore_name", "response_id", "run_id", "status", "body", "error",
                         "fetched_at")


def fetch_outcomes_per_run(spark: SparkSession, d: str) -> DataFrame:
    return runs.fetch_outcomes_per_run(_responses(spark, d))


def refetch_outcome_changes(spark: SparkSession, d: str) -> DataFrame:
    return runs.refetch_outcome_changes(_responses(spark, d))


def api_latency_per_run(spark: SparkSession, d: str) -> DataFrame:
    return latency.latency_per_run(_responses(spark, d), read_table(spark, d, "request_timings"))


def api_latency_per_explore(spark: SparkSession, d: str) -> DataFrame:
    return latency.latency_per_explore(_responses(spark, d), read_table(spark, d, "request_timings"))


def explore_field_changes(spark: SparkSession, d: str) -> DataFrame:
    path = scratch_dir(spark, "field-versions")
    changes.field_versions(_responses(spark, d), listing_source.work_list(_listing(spark, d))).write.parquet(path)
    return changes.field_changes(spark.read.parquet(path))


# Documents -------------------------------------------------------------------


def validate_explores(spark: SparkSession, d: str) -> DataFrame:
    return documents.validate_explores(_checked(spark, d))


def quarantine_explores(spark: SparkSession, d: str) -> DataFrame:
    return documents.quarantine_explores(_checked(spark, d))


def rejects_by_reason(spark: SparkSession, d: str) -> DataFrame:
    rejects = documents.quarantine_explores(_checked(spark, d))
    return rejects.groupBy("reason").agg(
        F.count("*").cast("bigint").alias("explores"), F.count_distinct("model_name").cast("bigint").alias("models")
    )


def parse_explore_headers(spark: SparkSession, d: str) -> DataFrame:
    return documents.explore_headers(_checked(spark, d))


def oversized_documents(spark: SparkSession, d: str) -> DataFrame:
    return documents.document_sizes(_responses(spark, d))


def measure_filter_dependencies(spark: SparkSession, d: str) -> DataFrame:
    return usage.measure_filters(_checked(spark, d))


def removable_fields(spark: SparkSession, d: str) -> DataFrame:
    return dependencies.removable_fields(_checked(spark, d))


def column_impact(spark: SparkSession, d: str) -> DataFrame:
    return dependencies.column_impact(field_rows(_checked(spark, d), "", keep=("response_id",)))


def document_model_mismatch(spark: SparkSession, d: str) -> DataFrame:
    return runs.document_model_mismatch(_checked(spark, d))


def field_project_mismatch(spark: SparkSession, d: str) -> DataFrame:
    return runs.field_project_mismatch(_checked(spark, d))


def explore_coverage(spark: SparkSession, d: str) -> DataFrame:
    pairs = listing_source.work_list(_listing(spark, d))
    return verify.explore_coverage(pairs, _checked(spark, d))


def reconcile_counts(spark: SparkSession, d: str) -> DataFrame:
    return verify.reconcile_counts(_checked(spark, d), read_table(spark, d, "stored_fields"))


def undocumented_attributes(spark: SparkSession, d: str) -> DataFrame:
    return specs.undocumented_attributes(_checked(spark, d), read_table(spark, d, "api_specs"))


def attribute_type_conflicts(spark: SparkSession, d: str) -> DataFrame:
    latest = pick_latest(_responses(spark, d), listing_source.work_list(_listing(spark, d)))
    return observed.type_conflicts(latest, read_table(spark, d, "api_specs"))


def extract_unmapped_attributes(spark: SparkSession, d: str) -> DataFrame:
    """Also logs which attributes the inventory reads that the newest spec no longer declares."""
    snapshots = read_table(spark, d, "api_specs")
    newest = snapshots.orderBy(F.desc("taken_at"), F.desc("snapshot_id")).limit(1)
    for row in observed.undeclared_columns(newest).collect():
        logging.getLogger(__name__).warning("spec %s no longer declares %s (column %s)", *row)
    return observed.unmapped_attributes(_checked(spark, d), snapshots)


# Field rows ------------------------------------------------------------------


def flatten_fields(spark: SparkSession, d: str) -> DataFrame:
    return _fields(spark, d)


def check_grain(spark: SparkSession, d: str) -> DataFrame:
    return reports.check_grain(_fields(spark, d))


def category_counts(spark: SparkSession, d: str) -> DataFrame:
    return reports.category_counts(_fields(spark, d))


def category_counts_per_explore(spark: SparkSession, d: str) -> DataFrame:
    return reports.category_counts_per_explore(_fields(spark, d))


def classify_fields(spark: SparkSession, d: str) -> DataFrame:
    return reports.classify_fields(_fields(spark, d))


def hidden_fields_in_use(spark: SparkSession, d: str) -> DataFrame:
    return reports.hidden_fields_in_use(_fields(spark, d))


def description_coverage(spark: SparkSession, d: str) -> DataFrame:
    return reports.description_coverage(_fields(spark, d))


def unused_explores(spark: SparkSession, d: str) -> DataFrame:
    return reports.unused_explores(_fields(spark, d))


def top_explores(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_explores(_fields(spark, d), 10)


def explore_field_profile(spark: SparkSession, d: str) -> DataFrame:
    return reports.explore_field_profile(_fields(spark, d))


def model_usage_profile(spark: SparkSession, d: str) -> DataFrame:
    return reports.model_usage_profile(_fields(spark, d))


def dimension_group_inventory(spark: SparkSession, d: str) -> DataFrame:
    return reports.dimension_group_inventory(_fields(spark, d))


def alias_view_usage(spark: SparkSession, d: str) -> DataFrame:
    return reports.alias_view_usage(_fields(spark, d))


def cross_project_name_collisions(spark: SparkSession, d: str) -> DataFrame:
    return reports.cross_project_name_collisions(_fields(spark, d))


def field_definition_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return reports.field_definition_conflicts(_fields(spark, d))


def shared_view_reach(spark: SparkSession, d: str) -> DataFrame:
    return reports.shared_view_reach(_fields(spark, d))


def covered_explores(spark: SparkSession, d: str) -> DataFrame:
    return overlap.covered_explores(_fields(spark, d))


def run_summary(spark: SparkSession, d: str) -> DataFrame:
    pairs, responses = listing_source.work_list(_listing(spark, d)), _responses(spark, d)
    path = scratch_dir(spark, "summary-staging")
    stage(_checked(spark, d), _options(spark, d), path)
    fields, rejects = read_staged(spark, path)

    def counted(df):
        return df.agg(F.count("*")).scalar()

    names = {"distinct_grains": GRAIN, "distinct_field_names": ["field_name"], "distinct_models": ["model_name"],
             "distinct_explores": [enrich.explore_key()], "distinct_projects": ["project_name"]}
    # Not a subquery, which would be worked out again for each number taken from it.
    found = fields.agg(F.count("*").alias("field_rows"), *[
        F.count_distinct(*[F.col(c) if isinstance(c, str) else c for c in columns]).alias(name) for name, columns in names.items()])
    return found.select(
        counted(pairs).alias("pairs_listed"), counted(latest_response_ids(responses, pairs)).alias("pairs_attempted"),
        counted(rejects).alias("rejected"), "field_rows", *names)


# Seen-in ---------------------------------------------------------------------


def seen_in_summary(spark: SparkSession, d: str) -> DataFrame:
    return enrich.seen_in_summary(_fields(spark, d))


def seen_in_counts(spark: SparkSession, d: str) -> DataFrame:
    return enrich.seen_in_counts(_staged_fields(spark, d, "project_name", *REACH))


def seen_in_history(spark: SparkSession, d: str) -> DataFrame:
    return history.seen_in_history(_responses(spark, d), listing_source.work_list(_listing(spark, d)))


def visibility_by_model(spark: SparkSession, d: str) -> DataFrame:
    return reports.visibility_by_model(enrich.seen_in_counts_summary(_staged_fields(spark, d, *REACH)))


def visibility_by_explore(spark: SparkSession, d: str) -> DataFrame:
    return reports.visibility_by_explore(enrich.seen_in_counts_summary(_staged_fields(spark, d, *REACH)))


def dead_fields(spark: SparkSession, d: str) -> DataFrame:
    return reports.dead_fields(enrich.seen_in_counts_summary(_fields(spark, d)))


def top_fields(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_fields(enrich.seen_in_counts_summary(_fields(spark, d)), 20)


def most_visible_fields(spark: SparkSession, d: str) -> DataFrame:
    return reports.most_visible_fields(enrich.seen_in_counts_summary(_fields(spark, d)), 20)


def usage_concentration(spark: SparkSession, d: str) -> DataFrame:
    return usage.usage_concentration(_fields(spark, d).groupBy("field_name").agg(F.sum("times_used").alias("total_times_used")))


def field_usage_growth(spark: SparkSession, d: str) -> DataFrame:
    return usage.usage_growth(read_table(spark, d, "stored_fields"), _staged_fields(spark, d, *GRAIN, "times_used"))


def legacy_ghost_usage(spark: SparkSession, d: str) -> DataFrame:
    return usage.ghost_usage(read_table(spark, d, "legacy_fields"), _fields(spark, d))


def tag_exposure(spark: SparkSession, d: str) -> DataFrame:
    return usage.tag_exposure(_fields(spark, d))


# Extraction --------------------------------------------------------------------


def extract_field_inventory(spark: SparkSession, d: str) -> DataFrame:
    return _extract(spark, d).inventory


def extract_inventory_for_explore(spark: SparkSession, d: str) -> DataFrame:
    return _extract(spark, d, explore_filter=EXPLORE_SCOPE).inventory


def extract_inventory_for_model(spark: SparkSession, d: str) -> DataFrame:
    return _extract(spark, d, model_filter=MODEL_SCOPE).inventory


def extract_inventory_lenient(spark: SparkSession, d: str) -> DataFrame:
    return _extract(spark, d, lenient=True).inventory


def extract_inventory_field_project(spark: SparkSession, d: str) -> DataFrame:
    return _extract(spark, d, field_project=True).inventory


def export_inventory_jsonl(spark: SparkSession, d: str) -> DataFrame:
    return _extract(spark, d, fmt="jsonl", compression="gzip").inventory


def export_inventory_csv(spark: SparkSession, d: str) -> DataFrame:
    return _extract(spark, d, fmt="csv", compression="gzip").inventory


def export_inventory_parquet(spark: SparkSession, d: str) -> DataFrame:
    root = scratch_dir(spark, "export")
    return extract_inventory(
        _listing(spark, d), _responses(spark, d), "parquet", f"{root}/inventory", f"{root}/rejects",
        options=_options(spark, d), partition_by_model=True, staging=f"{root}/staging",
    ).inventory


def load_inventory_table(spark: SparkSession, d: str) -> DataFrame:
    root = scratch_dir(spark, "warehouse")
    database = f"fieldatlas_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    return _extract(spark, d, fmt="table", target=f"{database}.field_inventory").inventory


# Verification --------------------------------------------------------------------


def verify_inventory(spark: SparkSession, d: str) -> DataFrame:
    fresh = _staged_fields(spark, d, *GRAIN, *verify.COMPARED_COLUMNS)
    return verify.verify_inventory(read_table(spark, d, "stored_fields"), fresh)


def verify_explore(spark: SparkSession, d: str, model: str = MODEL_SCOPE, explore: str = VERIFIED_EXPLORE) -> DataFrame:
    checked = _checked(spark, d, model_filter=model, explore_filter=explore)
    return verify.verify_explore(read_table(spark, d, "stored_fields"), checked, model, explore)


def refresh_stored_inventory(spark: SparkSession, d: str) -> DataFrame:
    root = scratch_dir(spark, "refreshed")
    return refresh_inventory(read_table(spark, d, "stored_fields"), _listing(spark, d), _responses(spark, d),
                             f"{root}/inventory", f"{root}/rejects", _options(spark, d))


def verify_explore_verdicts(spark: SparkSession, d: str) -> DataFrame:
    fresh = _staged_fields(spark, d, *GRAIN, *verify.COMPARED_COLUMNS)
    diff = verify.verify_inventory(read_table(spark, d, "stored_fields"), fresh)
    return verify.verify_explore_verdicts(diff, fresh)


def audit_legacy_attribution(spark: SparkSession, d: str) -> DataFrame:
    return audit.audit_legacy_attribution(read_table(spark, d, "legacy_fields"), _fields(spark, d))


def legacy_audit_rates(spark: SparkSession, d: str) -> DataFrame:
    return audit.legacy_audit_rates(read_table(spark, d, "legacy_fields"), _fields(spark, d))


# API specs --------------------------------------------------------------------------


def scan_api_specs(spark: SparkSession, d: str) -> DataFrame:
    return specs.scan_api_specs(read_table(spark, d, "api_specs"))


def spec_mappings(spark: SparkSession, d: str) -> DataFrame:
    return specs.spec_mappings(read_table(spark, d, "api_specs"))


def schema_drift(spark: SparkSession, d: str) -> DataFrame:
    return specs.schema_drift(read_table(spark, d, "api_specs"))


def snapshot_bump_summary(spark: SparkSession, d: str) -> DataFrame:
    return specs.snapshot_bump_summary(read_table(spark, d, "api_specs"))


def spec_reachable_definitions(spark: SparkSession, d: str) -> DataFrame:
    return specs.spec_reachable_definitions(read_table(spark, d, "api_specs"))


# Approximate ------------------------------------------------------------------------


def approx_distinct_field_names(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_distinct_field_names(_fields(spark, d))


def approx_seen_in_counts(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_seen_in_counts(_fields(spark, d))


def usage_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return approx.usage_quantiles(_fields(spark, d))


# Streaming ----------------------------------------------------------------------
#
# Each job streams the whole responses table once with an available-now
# trigger, so it stops when everything landed so far is processed, and returns
# what its sink holds afterwards.


def _run_stream(spark, d, name, start):
    root = scratch_dir(spark, name)
    stream = landing.response_stream_at(spark, table_path(d, "explore_responses"))
    query = start(stream, f"{root}/sink", f"{root}/checkpoint")
    query.awaitTermination()
    return f"{root}/sink"


def stream_field_rows(spark: SparkSession, d: str) -> DataFrame:
    sink = _run_stream(spark, d, "stream-fields",
                       lambda s, out, ck: landing.stream_fields(spark, _listing(spark, d), s, out, ck))
    return landing.read_streamed_fields(spark, sink)


def stream_quarantine(spark: SparkSession, d: str) -> DataFrame:
    sink = _run_stream(spark, d, "stream-quarantine",
                       lambda s, out, ck: landing.stream_fields(spark, _listing(spark, d), s, out, ck))
    return landing.read_streamed_quarantine(spark, sink)


def stream_seen_in_summary(spark: SparkSession, d: str) -> DataFrame:
    sink = _run_stream(spark, d, "stream-seen-in",
                       lambda s, out, ck: landing.stream_seen_in(spark, _listing(spark, d), s, out, ck))
    return landing.read_streamed_seen_in(spark, sink)


def stream_fetch_progress(spark: SparkSession, d: str) -> DataFrame:
    sink = _run_stream(spark, d, "stream-progress",
                       lambda s, out, ck: landing.stream_fetch_progress(spark, s, out, ck))
    return landing.read_fetch_progress(spark, sink)
