"""The given tables, run through the Spark jobs and through the row-at-a-time model.

The model reads the same Parquet files with pyarrow, row by row, so these
tests check the jobs on real documents: field rows in strict, lenient and
field-project modes, verdicts, the seen-in summary, the run summary, grain
duplicates, coverage gaps, reports, the legacy audit, verification, the field
stream with its quarantine, and field changes between fetches.
"""

from __future__ import annotations

import collections
import os

import brute
import pyarrow.parquet as pq
import pytest

from fieldatlas.operators import documents
from fieldatlas.operators.enrich import seen_in_summary
from fieldatlas.plans.extraction import ExtractionOptions, checked_latest, unenriched_rows
from fieldatlas.plans.tables import read_table

FOLDERS = ["sf0.001", "odd"]


def _norm(row):
    return tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in sorted(row.items()))


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    listing = pq.read_table(os.path.join(folder, "model_listing.parquet")).to_pylist()
    responses = pq.read_table(os.path.join(folder, "explore_responses.parquet")).to_pylist()
    return listing, responses, read_table(spark, folder, "model_listing"), read_table(spark, folder,
                                                                                       "explore_responses")


@pytest.mark.parametrize("lenient,field_project", [(False, False), (True, False), (False, True)])
def test_field_rows(tables, lenient, field_project):
    listing, responses, lst, rsp = tables
    want = collections.Counter(
        _norm(r) for r in brute.field_rows(listing, responses, lenient, field_project, extracted_at="t"))
    got = unenriched_rows(lst, rsp, ExtractionOptions(extracted_at="t", lenient=lenient, field_project=field_project))
    assert collections.Counter(_norm(r.asDict()) for r in got.collect()) == want


def test_verdicts(tables):
    listing, responses, lst, rsp = tables
    want = {k: brute.verdict(r)[0] for k, r in brute.latest(listing, responses).items()}
    got = {(r.model_name, r.explore_name): r.reason
           for r in documents.validate_explores(checked_latest(lst, rsp, ExtractionOptions())).collect()}
    assert got == want


def test_seen_in_summary(tables):
    listing, responses, lst, rsp = tables
    want = brute.seen_in(brute.field_rows(listing, responses))
    got = {r["field_name"]: {k: v for k, v in r.asDict().items() if k != "field_name"}
           for r in seen_in_summary(unenriched_rows(lst, rsp, ExtractionOptions(extracted_at="t"))).collect()}
    assert got == want


def _listed_pairs(listing):
    return {(m["name"], e["name"]) for m in listing for e in (m["explores"] or [])}


@pytest.fixture(scope="module")
def folder_rows(data_dir):
    return {name: (pq.read_table(os.path.join(data_dir, name, "model_listing.parquet")).to_pylist(),
                   pq.read_table(os.path.join(data_dir, name, "explore_responses.parquet")).to_pylist())
            for name in FOLDERS}


@pytest.mark.parametrize("name", FOLDERS)
def test_run_summary(spark, data_dir, folder_rows, name):
    from fieldatlas.plans import jobs

    listing, responses = folder_rows[name]
    latest = brute.latest(listing, responses)
    rows = brute.field_rows(listing, responses)
    want = {
        "pairs_listed": len(_listed_pairs(listing)),
        "pairs_attempted": len(latest),
        "rejected": sum(1 for r in latest.values() if brute.verdict(r)[0] is not None),
        "field_rows": len(rows),
        "distinct_grains": len({(r["project_name"], r["model_name"], r["explore_name"], r["field_name"]) for r in rows}),
        "distinct_field_names": len({r["field_name"] for r in rows}),
        "distinct_models": len({r["model_name"] for r in rows}),
        "distinct_explores": len({r["model_name"] + "::" + r["explore_name"] for r in rows}),
        "distinct_projects": len({r["project_name"] for r in rows}),
    }
    got = jobs.run_summary(spark, os.path.join(data_dir, name)).collect()
    assert len(got) == 1 and got[0].asDict() == want


@pytest.mark.parametrize("name", FOLDERS)
def test_check_grain(spark, data_dir, folder_rows, name):
    from fieldatlas.plans import jobs

    listing, responses = folder_rows[name]
    counts = collections.Counter((r["project_name"], r["model_name"], r["explore_name"], r["field_name"])
                                 for r in brute.field_rows(listing, responses))
    want = {k: n for k, n in counts.items() if n > 1}
    got = {(r.project_name, r.model_name, r.explore_name, r.field_name): r.occurrences
           for r in jobs.check_grain(spark, os.path.join(data_dir, name)).collect()}
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_explore_coverage(spark, data_dir, folder_rows, name):
    from fieldatlas.plans import jobs

    listing, responses = folder_rows[name]
    latest = brute.latest(listing, responses)
    want = {}
    for pair in _listed_pairs(listing):
        r = latest.get(pair)
        if r is None:
            want[pair] = ("never_fetched", None)
            continue
        reason, _, elements = brute.verdict(r)
        if reason is not None:
            want[pair] = (reason, r["status"])
        elif not elements:
            want[pair] = ("empty", r["status"])
    got = {(r.model_name, r.explore_name): (r.reason, r.status)
           for r in jobs.explore_coverage(spark, os.path.join(data_dir, name)).collect()}
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_field_row_reports(spark, data_dir, folder_rows, name):
    from fieldatlas.plans import jobs

    folder = os.path.join(data_dir, name)
    listing, responses = folder_rows[name]
    rows = brute.field_rows(listing, responses)

    categories = collections.Counter(r["category"] for r in rows)
    assert {r.category: r.field_rows for r in jobs.category_counts(spark, folder).collect()} == categories

    sizes = collections.Counter((r["model_name"], r["explore_name"]) for r in rows)
    top = sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:10]
    assert [(r.rank, r.model_name, r.explore_name, r.field_rows) for r in jobs.top_explores(spark, folder).collect()] \
        == [(i + 1, m, e, n) for i, ((m, e), n) in enumerate(top)]

    summary = brute.seen_in(rows)
    dead = {n: (s["seen_in_model_count"], s["seen_in_explore_count"]) for n, s in summary.items()
            if s["total_times_used"] == 0}
    assert {r.field_name: (r.seen_in_model_count, r.seen_in_explore_count)
            for r in jobs.dead_fields(spark, folder).collect()} == dead

    by_models = collections.Counter(s["seen_in_model_count"] for s in summary.values())
    got = {r.seen_in_model_count: (r.name_count, r.share) for r in jobs.visibility_by_model(spark, folder).collect()}
    assert {k: v[0] for k, v in got.items()} == by_models
    assert all(abs(v[1] - by_models[k] / len(summary)) < 1e-12 for k, v in got.items())

    per_model = {}
    for r in rows:
        n, d = per_model.get(r["model_name"], (0, 0))
        per_model[r["model_name"]] = (n + 1, d + (r["description"].strip() != ""))
    got = {r.model_name: (r.field_rows, r.described_rows) for r in jobs.description_coverage(spark, folder).collect()}
    assert got == per_model


@pytest.mark.parametrize("name", FOLDERS)
def test_legacy_audit(spark, data_dir, folder_rows, name):
    from fieldatlas.plans import jobs

    folder = os.path.join(data_dir, name)
    listing, responses = folder_rows[name]
    legacy = pq.read_table(os.path.join(folder, "legacy_fields.parquet")).to_pylist()
    ours = {(r["project_name"], r["model_name"], r["explore_name"], r["field_name"])
            for r in brute.field_rows(listing, responses)}
    seen = collections.Counter()
    want = collections.Counter()
    for r in legacy:
        grain = (r["project_name"], r["model_name"], r["explore_name"], r["field_name"])
        if r["model_name"] is None:
            cls = "null_model"
        else:
            seen[grain] += 1
            cls = "duplicate" if seen[grain] > 1 else ("ok" if grain in ours else "misattributed")
        want[(*grain, cls)] += 1
    got = collections.Counter(tuple(r) for r in jobs.audit_legacy_attribution(spark, folder).collect())
    assert got == want

    classes = collections.Counter(k[4] for k in want.elements())
    rates = jobs.legacy_audit_rates(spark, folder).collect()[0].asDict()
    assert rates["legacy_rows"] == len(legacy)
    for cls in ("null_model", "duplicate", "misattributed", "ok"):
        assert rates[cls] == classes[cls]
        assert abs(rates[f"{cls}_rate"] - classes[cls] / len(legacy)) < 1e-12


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    return None if v is None else str(v)


@pytest.mark.parametrize("name", FOLDERS)
def test_verify_inventory(spark, data_dir, folder_rows, name):
    from fieldatlas.operators.verify import COMPARED_COLUMNS
    from fieldatlas.plans import jobs

    folder = os.path.join(data_dir, name)
    listing, responses = folder_rows[name]
    fresh_rows = brute.field_rows(listing, responses)
    explores = {(r["model_name"], r["explore_name"]) for r in fresh_rows}
    stored_rows = [r for r in pq.read_table(os.path.join(folder, "stored_fields.parquet")).to_pylist()
                   if (r["model_name"], r["explore_name"]) in explores]

    def by_grain(rows):
        out = {}
        for r in rows:
            out.setdefault((r["project_name"], r["model_name"], r["explore_name"], r["field_name"]), []).append(r)
        return out

    stored, fresh = by_grain(stored_rows), by_grain(fresh_rows)
    want = collections.Counter()
    for grain in set(stored) | set(fresh):
        s, f = stored.get(grain, []), fresh.get(grain, [])
        if len(s) > 1 or len(f) > 1:
            if len(s) > 1:
                want[(*grain, "duplicate_stored", None, str(len(s)), str(len(f)))] += 1
            if len(f) > 1:
                want[(*grain, "duplicate_fresh", None, str(len(s)), str(len(f)))] += 1
        elif not s:
            want[(*grain, "missing", None, None, None)] += 1
        elif not f:
            want[(*grain, "extra", None, None, None)] += 1
        else:
            for c in COMPARED_COLUMNS:
                if s[0][c] != f[0][c]:
                    want[(*grain, "mismatch", c, _text(s[0][c]), _text(f[0][c]))] += 1
    got = collections.Counter(tuple(r) for r in jobs.verify_inventory(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_streamed_field_rows_and_quarantine(spark, data_dir, folder_rows, name, tmp_path):
    from fieldatlas.plans.tables import table_path
    from fieldatlas.streaming import landing

    folder = os.path.join(data_dir, name)
    listing, responses = folder_rows[name]
    pairs = _listed_pairs(listing)
    distinct = {r["response_id"]: r for r in responses if (r["model_name"], r["explore_name"]) in pairs}
    want_rows, want_rejects = collections.Counter(), set()
    for rid, r in distinct.items():
        reason, d, elements = brute.verdict(r)
        if reason is None:
            for row in brute.rows_of(r["model_name"], d, elements):
                row.pop("extracted_at")
                want_rows[(rid, _norm(row))] += 1
        else:
            want_rejects.add((rid, r["model_name"], r["explore_name"], r["status"], reason))

    stream = landing.response_stream_at(spark, table_path(folder, "explore_responses"))
    lst = read_table(spark, folder, "model_listing")
    landing.stream_fields(spark, lst, stream, f"{tmp_path}/sink", f"{tmp_path}/ck").awaitTermination()
    got_rows = collections.Counter()
    for r in landing.read_streamed_fields(spark, f"{tmp_path}/sink").collect():
        row = r.asDict()
        rid = row.pop("response_id")
        row.pop("extracted_at")
        got_rows[(rid, _norm(row))] += 1
    assert got_rows == want_rows
    got_rejects = {tuple(r) for r in landing.read_streamed_quarantine(spark, f"{tmp_path}/sink").collect()}
    assert got_rejects == want_rejects


@pytest.mark.parametrize("name", FOLDERS)
def test_explore_field_changes(spark, data_dir, folder_rows, name):
    from fieldatlas.plans import jobs

    listing, responses = folder_rows[name]
    got = {(r.model_name, r.explore_name, r.field_name, r.change, r.previous_response_id, r.latest_response_id)
           for r in jobs.explore_field_changes(spark, os.path.join(data_dir, name)).collect()}
    assert got == brute.changed_fields(listing, responses)


@pytest.mark.parametrize("name", FOLDERS)
def test_more_field_row_reports(spark, data_dir, folder_rows, name):
    from fieldatlas.plans import jobs

    folder = os.path.join(data_dir, name)
    listing, responses = folder_rows[name]
    rows = brute.field_rows(listing, responses)

    per_explore = {}
    kinds = {"dimension": 0, "measure": 1, "filter": 2, "parameter": 3}
    for r in rows:
        counts = per_explore.setdefault((r["model_name"], r["explore_name"]), [0] * 6)
        counts[kinds.get(r["category"], 4)] += 1
        counts[5] += 1
    got = {(r.model_name, r.explore_name): [r.dimensions, r.measures, r.filters, r.parameters, r.other, r.field_rows]
           for r in jobs.category_counts_per_explore(spark, folder).collect()}
    assert got == per_explore

    hidden = collections.Counter((r["project_name"], r["model_name"], r["explore_name"], r["field_name"],
                                  r["times_used"]) for r in rows if r["hidden"] and r["times_used"] > 0)
    assert collections.Counter(tuple(r) for r in jobs.hidden_fields_in_use(spark, folder).collect()) == hidden

    usage = {}
    for r in rows:
        n, used = usage.get((r["model_name"], r["explore_name"]), (0, False))
        usage[(r["model_name"], r["explore_name"])] = (n + 1, used or r["times_used"] != 0)
    unused = {k: n for k, (n, used) in usage.items() if not used}
    assert {(r.model_name, r.explore_name): r.field_rows for r in jobs.unused_explores(spark, folder).collect()} \
        == unused

    summary = brute.seen_in(rows)
    top = sorted(summary.items(), key=lambda kv: (-kv[1]["total_times_used"], kv[0]))[:20]
    assert [tuple(r) for r in jobs.top_fields(spark, folder).collect()] == [
        (i + 1, n, s["total_times_used"], s["seen_in_model_count"], s["seen_in_explore_count"])
        for i, (n, s) in enumerate(top)]
    visible = sorted(summary.items(), key=lambda kv: (-kv[1]["seen_in_explore_count"], kv[0]))[:20]
    assert [tuple(r) for r in jobs.most_visible_fields(spark, folder).collect()] == [
        (i + 1, n, s["seen_in_explore_count"], s["seen_in_model_count"], s["total_times_used"])
        for i, (n, s) in enumerate(visible)]

    by_name = {}
    for r in rows:
        b = by_name.setdefault(r["field_name"], [set(), set(), set(), 0])
        b[0].add(r["project_name"])
        b[1].add(r["category"])
        b[2].add(r["field_type"])
        b[3] += 1
    collisions = {n: (len(p), sorted(p), c) for n, (p, _, _, c) in by_name.items() if len(p) > 1}
    got = {r.field_name: (r.project_count, list(r.projects), r.row_count)
           for r in jobs.cross_project_name_collisions(spark, folder).collect()}
    assert got == collisions
    conflicts = {n: (sorted(cs), sorted(ts), c) for n, (_, cs, ts, c) in by_name.items() if len(cs) > 1 or len(ts) > 1}
    got = {r.field_name: (list(r.categories), list(r.field_types), r.row_count)
           for r in jobs.field_definition_conflicts(spark, folder).collect()}
    assert got == conflicts


def _enriched(rows):
    summary = brute.seen_in(rows)
    out = collections.Counter()
    for r in rows:
        row = dict(r, **summary[r["field_name"]])
        row.pop("extracted_at")
        out[_norm(row)] += 1
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_scoped_extractions(spark, data_dir, folder_rows, name):
    from fieldatlas.plans import jobs

    folder = os.path.join(data_dir, name)
    listing, responses = folder_rows[name]

    def got(df):
        out = collections.Counter()
        for r in df.collect():
            row = r.asDict()
            row.pop("extracted_at")
            out[_norm(row)] += 1
        return out

    in_model = [m for m in listing if m["name"] == jobs.MODEL_SCOPE]
    assert got(jobs.extract_inventory_for_model(spark, folder)) == _enriched(brute.field_rows(in_model, responses))

    in_explore = [dict(m, explores=[e for e in (m["explores"] or []) if e["name"] == jobs.EXPLORE_SCOPE])
                  for m in listing]
    assert got(jobs.extract_inventory_for_explore(spark, folder)) == _enriched(brute.field_rows(in_explore, responses))

    assert got(jobs.extract_field_inventory(spark, folder)) == _enriched(brute.field_rows(listing, responses))


@pytest.mark.parametrize("name", FOLDERS)
def test_document_checks_reports(spark, data_dir, folder_rows, name):
    from fieldatlas.plans import jobs

    folder = os.path.join(data_dir, name)
    listing, responses = folder_rows[name]
    valid = {}
    for pair, r in brute.latest(listing, responses).items():
        reason, d, elements = brute.verdict(r)
        if reason is None:
            valid[pair] = (d, elements)

    mismatched = {pair: d.get("model_name") for pair, (d, _) in valid.items() if d.get("model_name") != pair[0]}
    got = {(r.model_name, r.explore_name): r.document_model_name
           for r in jobs.document_model_mismatch(spark, folder).collect()}
    assert got == mismatched

    stored = collections.Counter((r["model_name"], r["explore_name"])
                                 for r in pq.read_table(os.path.join(folder, "stored_fields.parquet")).to_pylist())
    want = {}
    for pair in set(valid) | set(stored):
        expected = len(valid[pair][1]) if pair in valid else None
        want[pair] = (expected, stored.get(pair, 0), expected is not None and expected == stored.get(pair, 0))
    got = {(r.model_name, r.explore_name): (r.expected, r.actual, r.matches)
           for r in jobs.reconcile_counts(spark, folder).collect()}
    assert got == want
