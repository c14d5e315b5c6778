"""Sinks round-trip every value; verification and audit find exactly the planted faults."""

from __future__ import annotations

import collections
import glob
import os

import pyarrow.parquet as pq
import pytest
from builders import frames
from catalog import LISTING, RESPONSES
from pyspark.sql import functions as F

from fieldatlas.functions.contract import INVENTORY_COLUMNS, LEGACY_FIELDS_SCHEMA, STORED_FIELDS_SCHEMA
from fieldatlas.operators import audit, enrich, verify
from fieldatlas.plans import jobs
from fieldatlas.plans.extraction import (ExtractionOptions, checked_latest, extract_inventory, read_staged, stage,
                                         unenriched_rows)


def _norm(row):
    return tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in sorted(row.asDict().items()))


@pytest.fixture(scope="module")
def inventory(spark):
    listing, responses = frames(spark, LISTING, RESPONSES)
    rows = enrich.enrich_seen_in(unenriched_rows(listing, responses, ExtractionOptions(extracted_at="t")))
    # Text that trips writers, made up for the test: quotes, commas, newlines,
    # edge spaces, Unicode, a null next to an empty string, and a null-marker look-alike.
    tricky = rows.limit(1).selectExpr(
        *[f"' \"a\", b\\nc ü ' as {c}" if c == "description" else
          ("cast(null as string) as sql" if c == "sql" else
           ("'' as value_format" if c == "value_format" else
            ("array('x,y', '', ' z\"') as tags" if c == "tags" else c)))
          for c in INVENTORY_COLUMNS]
    )
    markers = rows.limit(1).selectExpr(
        *[f"r'\\N' as {c}" if c == "sql" else f"r'\\\\N' as {c}" if c == "description" else
          f"'' as {c}" if c == "model_name" else c for c in INVENTORY_COLUMNS])
    return rows.unionByName(tricky).unionByName(markers)


@pytest.mark.parametrize("entries", [0, 10, 1_000_000])
def test_widely_seen_names_get_the_same_lists(spark, scratch, entries):
    listing, responses = frames(spark, LISTING, RESPONSES)
    rows = unenriched_rows(listing, responses, ExtractionOptions(extracted_at="t"))
    enrich.seen_in_summary(rows).write.parquet(f"{scratch}/summary")
    got = enrich.enrich_widely_seen(rows, spark.read.parquet(f"{scratch}/summary"), "model_name", entries)
    assert collections.Counter(map(_norm, got.collect())) == collections.Counter(map(_norm, enrich.enrich_seen_in(rows).collect()))


def test_rows_of_a_widely_seen_name_are_dealt_out(spark, scratch, monkeypatch):
    monkeypatch.setattr(enrich, "PART_ENTRIES", 100, raising=False)
    listing, responses = frames(spark, LISTING, RESPONSES)
    row = unenriched_rows(listing, responses, ExtractionOptions(extracted_at="t")).limit(1)
    explores = spark.range(60).select(F.concat(F.lit("e"), "id").alias("explore_name"))
    row.drop("explore_name").crossJoin(explores).select(*row.columns).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    enrich.seen_in_summary(rows).write.parquet(f"{scratch}/summary")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = enrich.enrich_widely_seen(rows, spark.read.parquet(f"{scratch}/summary"), entries=10)
        assert got.select(F.spark_partition_id()).distinct().count() > 1
        assert collections.Counter(map(_norm, got.collect())) == collections.Counter(map(_norm, enrich.enrich_seen_in(rows).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_tasks_get_equal_shares_of_long_lists(spark, scratch):
    listing, responses = frames(spark, LISTING, RESPONSES)
    row = unenriched_rows(listing, responses, ExtractionOptions(extracted_at="t")).limit(1)
    explores = spark.range(400).select(F.concat(F.lit("e"), "id").alias("explore_name"))
    row.drop("explore_name").crossJoin(explores).select(*row.columns).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    enrich.seen_in_summary(rows).write.parquet(f"{scratch}/summary")
    got = enrich.enrich_widely_seen(rows, spark.read.parquet(f"{scratch}/summary"), entries=10)
    shares = [r[1] for r in got.groupBy(F.spark_partition_id()).agg(F.sum(F.size("seen_explores"))).collect()]
    assert sum(shares) == 400 * 400 and max(shares) < 400 * 400 / 3


def test_the_summary_counts_the_field_rows_once(spark, scratch):
    frames(spark, LISTING, RESPONSES, scratch)
    plan = jobs.run_summary(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Expand ") == 1


def test_rows_of_a_model_are_exported_to_one_file(spark, scratch):
    listing, responses = frames(spark, LISTING, RESPONSES, scratch)
    extract_inventory(listing, responses.repartition(6), "parquet", f"{scratch}/split", f"{scratch}/rejects", partition_by_model=True)
    folders = glob.glob(f"{scratch}/split/model_folder=*")
    assert folders and all(len(glob.glob(f"{folder}/*.parquet")) == 1 for folder in folders)


def test_staging_does_not_sort_the_rows(spark, scratch):
    listing, responses = frames(spark, LISTING, RESPONSES)
    options = ExtractionOptions(extracted_at="t")
    stage(checked_latest(listing, responses, options), options, f"{scratch}/staged")
    assert not glob.glob(f"{scratch}/staged/_part=*")  # a folder for each kind would need sorted rows
    fields, rejects = read_staged(spark, f"{scratch}/staged")
    assert fields.count() == unenriched_rows(listing, responses, options).count() and rejects.count()


def test_verify_finds_planted_differences(spark, inventory):
    fresh = inventory.where("description not like '%ü%'")
    stored = fresh.select(*[f.name for f in STORED_FIELDS_SCHEMA.fields])
    assert verify.verify_inventory(stored, fresh).count() == 0
    changed = (stored.where("field_name != 'people.area'")
               .selectExpr(*[("times_used + 1 as times_used" if c == "times_used" else c)
                             if True else c for c in stored.columns])
               .where("field_name != 'orders.currency'")
               .unionByName(stored.where("field_name = 'orders.currency'"))
               .unionByName(stored.where("field_name = 'orders.currency'"))
               .unionByName(stored.where("field_name = 'people.area'").selectExpr(
                   *[("'people.area_old' as field_name" if c == "field_name" else c) for c in stored.columns])))
    diff = verify.verify_inventory(changed, fresh).collect()
    kinds = collections.Counter(r.kind for r in diff)
    assert kinds["missing"] == 1 and kinds["extra"] == 1 and kinds["duplicate_stored"] == 1
    assert kinds["mismatch"] == fresh.count() - 2
    assert {r.column_name for r in diff if r.kind == "mismatch"} == {"times_used"}
    verdicts = verify.verify_explore_verdicts(verify.verify_inventory(changed, fresh), fresh).collect()
    assert not any(v.passed for v in verdicts)


def test_audit_classes(spark, inventory):
    fresh = inventory
    legacy_rows = [
        ("shop", "retail", "orders", "orders.id"),
        ("shop", "retail", "orders", "orders.id"),
        ("shop", "retail", "orders", "orders.id"),
        ("shop", None, "orders", "orders.id"),
        ("shop", "finance", "orders", "orders.count"),
        ("shop", "finance", "people", "people.id_v1"),
    ]
    legacy = spark.createDataFrame(legacy_rows, LEGACY_FIELDS_SCHEMA)
    classes = collections.Counter(r["class"] for r in audit.audit_legacy_attribution(legacy, fresh, 2).collect())
    assert classes == {"ok": 1, "duplicate": 2, "null_model": 1, "misattributed": 2}
    rates = audit.legacy_audit_rates(legacy, fresh).collect()[0]
    assert (rates.legacy_rows, rates.null_model, rates.duplicate, rates.misattributed, rates.ok) == (6, 1, 2, 2, 1)
    assert rates.duplicate_rate == pytest.approx(2 / 6)


def test_replicate_splits_hot_groups(spark):
    df = spark.createDataFrame([("a", 25), ("b", 1), ("c", 0)], "k string, n bigint")
    out = collections.Counter(r.k for r in audit.replicate(df, "n", chunk_rows=4).collect())
    assert out == {"a": 25, "b": 1}
