"""Profiles, headers, estimates and API-spec reports over the given tables, against a row-at-a-time model.

The field rows are written once for each folder; the reports under test read them from there.
"""

from __future__ import annotations

import collections
import os

import brute
import pyarrow.parquet as pq
import pytest

from fieldatlas.operators import approx, documents, enrich, reports, runs
from fieldatlas.plans.extraction import ExtractionOptions, checked_latest, unenriched_rows
from fieldatlas.plans.tables import read_table

EXPLORE_COLUMNS = {
    "name": "explore_name", "project_name": "project_name", "label": "explore_label",
    "description": "explore_description", "group_label": "explore_group_label", "hidden": "explore_hidden",
    "connection_name": "explore_connection", "view_name": "explore_view_name",
}
FIELD_COLUMNS = {api: column for api, column, _, _ in brute.FIELD_ATTRS}


class Folder:
    """A folder's rows for the model, and its frames for Spark."""

    def __init__(self, spark, path, scratch):
        def rows(name):
            return pq.read_table(os.path.join(path, f"{name}.parquet")).to_pylist()

        listing, responses = rows("model_listing"), rows("explore_responses")
        self.rows = brute.field_rows(listing, responses)
        self.valid = {}
        self.reasons = collections.defaultdict(list)
        for pair, response in brute.latest(listing, responses).items():
            reason, document, elements = brute.verdict(response)
            if reason is None:
                self.valid[pair] = document, elements
            else:
                self.reasons[reason].append(pair[0])
        self.snapshots = []
        for row in sorted(rows("api_specs"), key=lambda r: (r["taken_at"], r["snapshot_id"])):
            spec = brute.parse(row["spec_json"])
            if isinstance(spec, dict) and isinstance(spec.get("definitions"), dict):
                self.snapshots.append((row["snapshot_id"], spec["definitions"]))

        frames = [read_table(spark, path, name) for name in ("model_listing", "explore_responses")]
        unenriched_rows(*frames, ExtractionOptions(extracted_at="t")).write.parquet(f"{scratch}/fields")
        self.fields = spark.read.parquet(f"{scratch}/fields")
        self.checked = checked_latest(*frames, ExtractionOptions())
        self.specs = read_table(spark, path, "api_specs")

    def groups(self, *keys, where=lambda r: True):
        out = collections.defaultdict(list)
        for r in self.rows:
            if where(r):
                out[tuple(r[k] for k in keys)].append(r)
        return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, spark, data_dir, tmp_path_factory):
    return Folder(spark, os.path.join(data_dir, request.param), tmp_path_factory.mktemp("reports"))


def collected(df):
    """Rows as a multiset of tuples, with lists as tuples."""
    return collections.Counter(tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect())


def used(rows):
    return sum(r["times_used"] for r in rows)


def test_profiles(folder):
    pair = ("model_name", "explore_name")
    assert collected(reports.explore_field_profile(folder.fields)) == collections.Counter(
        (*key, rows[0]["project_name"], len(rows), sum(r["hidden"] for r in rows),
         sum(r["field_name"].startswith("turtle::") and r["view_name"] == "" for r in rows),
         sum(r["times_used"] == 0 for r in rows), used(rows), len({r["original_view"] for r in rows} - {""}))
        for key, rows in folder.groups(*pair).items())

    unused = {key: sum(r["times_used"] == 0 for r in rows) for key, rows in folder.groups("model_name").items()}
    assert collected(reports.model_usage_profile(folder.fields)) == collections.Counter(
        (*key, len({r["explore_name"] for r in rows}), len(rows), len({r["field_name"] for r in rows}), used(rows),
         unused[key], unused[key] / len(rows)) for key, rows in folder.groups("model_name").items())

    grouped = folder.groups(*pair, "dimension_group", where=lambda r: r["dimension_group"] is not None)
    assert collected(reports.dimension_group_inventory(folder.fields)) == collections.Counter(
        (*key, len(rows), tuple(sorted({r["field_type"] for r in rows})), used(rows)) for key, rows in grouped.items())


def test_views_and_aliases(folder):
    aliased = folder.groups("model_name", "explore_name", "view_name", "original_view",
                            where=lambda r: r["view_name"] not in ("", r["original_view"]))
    assert collected(reports.alias_view_usage(folder.fields)) == collections.Counter(
        (*key, len(rows), used(rows)) for key, rows in aliased.items())

    views = folder.groups("project_name", "original_view", where=lambda r: r["original_view"] != "")
    assert collected(reports.shared_view_reach(folder.fields)) == collections.Counter(
        (*key, len({r["model_name"] for r in rows}), len({(r["model_name"], r["explore_name"]) for r in rows}),
         len({r["view_name"] for r in rows} - {"", key[1]}), len(rows), used(rows)) for key, rows in views.items())


def test_reach_of_names(folder):
    seen = brute.seen_in(folder.rows)
    reach = {name: (s["seen_in_model_count"], s["seen_in_explore_count"], s["total_times_used"]) for name, s in seen.items()}
    assert collected(enrich.seen_in_counts(folder.fields)) == collections.Counter(
        (r["project_name"], r["model_name"], r["explore_name"], r["field_name"], r["times_used"], *reach[r["field_name"]])
        for r in folder.rows)
    histogram = collections.Counter(explores for _, explores, _ in reach.values())
    assert collected(reports.visibility_by_explore(enrich.seen_in_summary(folder.fields))) == collections.Counter(
        (explores, names, names / len(reach)) for explores, names in histogram.items())

    estimated = approx.approx_seen_in_counts(folder.fields).collect()
    assert {r[0] for r in estimated} == set(reach)
    for name, models, explores, total in estimated:
        assert (models, explores, total) == pytest.approx(reach[name], rel=0.05)
    rows, names, grains = approx.approx_distinct_field_names(folder.fields).first()
    assert rows == len(folder.rows) and names == pytest.approx(len(reach), rel=0.05)
    assert grains == pytest.approx(len(folder.groups("project_name", "model_name", "explore_name", "field_name")), rel=0.05)


def test_quantiles_lie_near_their_ranks(folder):
    by_category = folder.groups("category")
    found = approx.usage_quantiles(folder.fields).collect()
    assert {(r.category, r.field_rows) for r in found} == {(key[0], len(rows)) for key, rows in by_category.items()}
    for category, n, *values in found:
        usage = sorted(r["times_used"] for r in by_category[category,])
        for share, value in zip((0.5, 0.9, 0.99), values, strict=True):
            first, last = usage.index(value) + 1, n - usage[::-1].index(value)
            assert first <= share * n + max(1, 0.01 * n) and last >= share * n - max(1, 0.01 * n)


def test_document_headers_and_projects(folder):
    headers, mismatches = collections.Counter(), collections.Counter()
    for pair, (document, elements) in folder.valid.items():
        def text(key, default="", document=document):
            return default if document.get(key) is None else document[key]

        arrays = document.get("fields") or {}
        headers[(*pair, text("name"), text("model_name", None), text("project_name"), text("label"),
                 text("description", None), text("group_label", None),
                 brute.convert(document.get("hidden"), "boolean", False), text("connection_name"), text("view_name"),
                 *[len(arrays.get(a) or []) for a in brute.ARRAYS], len(document.get("joins") or []))] += 1
        named = [e["project_name"] for e in elements if "project_name" in e]
        others = [p for p in named if p is not None and p != text("project_name")]
        if others or None in named:
            mismatches[(*pair, text("project_name"), len(others), named.count(None), tuple(sorted(set(others))))] += 1
    assert collected(documents.explore_headers(folder.checked)) == headers
    assert collected(runs.field_project_mismatch(folder.checked)) == mismatches


def test_rejects_by_reason(spark, data_dir, folder, request):
    from fieldatlas.plans import jobs

    path = os.path.join(data_dir, request.node.callspec.params["folder"])
    assert collected(jobs.rejects_by_reason(spark, path)) == collections.Counter(
        (reason, len(models), len(set(models))) for reason, models in folder.reasons.items())


def referenced(value):
    return None if value is None else value.removeprefix("#/definitions/")


def api_type(schema):
    if schema.get("$ref") is not None:
        return referenced(schema["$ref"])
    if schema.get("type") != "array":
        return schema.get("type")
    items = schema.get("items") or {}
    return f"array<{items.get('type') or referenced(items.get('$ref'))}>"


def mappings(definitions):
    """``api path: (output column, type, required)`` of one snapshot."""
    def described(name, prefix, columns):
        definition = definitions.get(name) or {}
        return {prefix + p: (columns.get(p), api_type(schema), p in (definition.get("required") or []))
                for p, schema in (definition.get("properties") or {}).items()}

    out = described("ModelExplore", "", EXPLORE_COLUMNS)
    arrays = (definitions.get("ModelExploreFieldset") or {}).get("properties") or {}
    for array in brute.ARRAYS:
        if ((arrays.get(array) or {}).get("items") or {}).get("$ref") == "#/definitions/ModelExploreField":
            out |= described("ModelExploreField", f"fields.{array}[].", FIELD_COLUMNS)
    return out
