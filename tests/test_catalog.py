"""The small hand-made catalog: counts worked out by hand."""

from __future__ import annotations

import pytest
from catalog import LISTING, RESPONSES
from builders import frames

from fieldatlas.operators import documents, enrich, reports, verify
from fieldatlas.plans.extraction import ExtractionOptions, checked_latest, extract_inventory, unenriched_rows
from fieldatlas.sources.listing import work_list


@pytest.fixture(scope="module", params=["memory", "parquet"])
def tables(spark, request, tmp_path_factory):
    folder = None if request.param == "memory" else str(tmp_path_factory.mktemp("catalog"))
    return frames(spark, LISTING, RESPONSES, folder)


def _rows(tables, **kw):
    listing, responses = tables
    return unenriched_rows(listing, responses, ExtractionOptions(extracted_at="t", **kw))


def test_run_counts(tables):
    listing, responses = tables
    checked = checked_latest(listing, responses, ExtractionOptions())
    rows = _rows(tables)
    assert work_list(listing).count() == 4
    assert checked.count() == 4
    assert documents.quarantine_explores(checked).count() == 1
    assert rows.count() == 11
    assert rows.select("field_name").distinct().count() == 8


def test_categories_come_from_the_element(tables):
    counts = {r.category: r.field_rows for r in reports.category_counts(_rows(tables)).collect()}
    assert counts == {"dimension": 7, "measure": 2, "filter": 1, "parameter": 1}


def test_seen_in_counts_model_explore_keys(tables):
    summary = {r.field_name: r for r in enrich.seen_in_summary(_rows(tables)).collect()}
    people = summary["people.id"]
    assert (people.seen_in_model_count, people.seen_in_explore_count, people.total_times_used) == (2, 3, 12)
    assert people.seen_explores == ["finance::orders", "retail::orders", "retail::people"]
    orders = summary["orders.id"]
    assert (orders.seen_in_model_count, orders.seen_in_explore_count, orders.total_times_used) == (2, 2, 13)


def test_enrichment_keeps_rows_and_agrees_per_name(tables):
    rows = _rows(tables)
    enriched = enrich.enrich_seen_in(rows).collect()
    assert len(enriched) == 11
    by_name = {}
    for r in enriched:
        key = (r.seen_in_model_count, r.seen_in_explore_count, r.total_times_used, tuple(r.seen_models))
        assert by_name.setdefault(r.field_name, key) == key
        assert r.seen_in_model_count == len(r.seen_models)
        assert r.seen_in_explore_count == len(r.seen_explores)


def test_model_filter_scopes_seen_in(tables):
    rows = _rows(tables, model_filter="retail")
    assert rows.count() == 8
    summary = {r.field_name: r for r in enrich.seen_in_summary(rows).collect()}
    o = summary["orders.id"]
    assert (o.seen_in_model_count, o.seen_in_explore_count, o.total_times_used) == (1, 1, 10)


def test_explore_filter_matches_in_every_model(tables):
    rows = _rows(tables, explore_filter="orders")
    assert rows.count() == 8
    assert {r.model_name for r in rows.select("model_name").distinct().collect()} == {"retail", "finance"}


def test_info_report(tables):
    listing, _ = tables
    info = [(r.rank, r.model_name, r.explore_count) for r in reports.explores_per_model(listing).collect()]
    assert sorted(info) == [(1, "retail", 3), (2, "finance", 1)]
    totals = reports.instance_totals(listing).collect()[0]
    assert (totals.model_count, totals.explore_count) == (3, 4)


def test_visibility_and_dead_fields(tables):
    summary = enrich.seen_in_summary(_rows(tables))
    hist = {r.seen_in_model_count: r.name_count for r in reports.visibility_by_model(summary).collect()}
    assert hist == {1: 6, 2: 2}
    dead = sorted(r.field_name for r in reports.dead_fields(summary).collect())
    assert dead == ["referrer.id", "turtle::map"]


def test_coverage_finds_the_failed_explore(tables):
    listing, responses = tables
    checked = checked_latest(listing, responses, ExtractionOptions())
    gaps = [(r.model_name, r.explore_name, r.reason, r.status)
            for r in verify.explore_coverage(work_list(listing), checked).collect()]
    assert gaps == [("retail", "broken", "status", 404)]


def test_classification_flags(tables):
    flags = {r.field_name: r for r in reports.classify_fields(_rows(tables)).collect()}
    assert flags["turtle::map"].is_turtle
    assert flags["referrer.id"].is_aliased
    assert flags["orders.placed_date"].in_dimension_group
    assert not flags["orders.id"].is_aliased


def test_extraction_job_writes_inventory_and_rejects(spark, tables, scratch):
    listing, responses = tables
    result = extract_inventory(listing, responses, "PARQUET", f"{scratch}/inv", f"{scratch}/rej",
                               ExtractionOptions(extracted_at="2026-01-01T00:00:00.000000+00:00"))
    rows = result.inventory.collect()
    assert len(rows) == 11
    assert {r.extracted_at for r in rows} == {"2026-01-01T00:00:00.000000+00:00"}
    assert {r.schema_version for r in rows} == {"1.1.0"}
    rejects = result.rejects.collect()
    assert [(r.model_name, r.explore_name, r.reason) for r in rejects] == [("retail", "broken", "status")]


def test_unknown_format_fails_before_work(tables, scratch):
    listing, responses = tables
    with pytest.raises(ValueError):
        extract_inventory(listing, responses, "xml", f"{scratch}/inv", f"{scratch}/rej")
