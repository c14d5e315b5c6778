"""Streams over a landing folder that fills in two waves, with a stop and restart in between.

Each test lands the first wave, runs its stream to the end of what has
landed, lands the second wave (new responses, a repeated landing of a
response already processed, a newer and a late older response for one pair),
runs the stream again on the same checkpoint and compares the sink with the
row-at-a-time model over everything landed.
"""

from __future__ import annotations

import collections
from datetime import timedelta

import brute
import pytest
from builders import T0, listing_rows, response_rows
from test_edge_cases import CASES, FIELD, doc

from fieldatlas.functions.contract import MODEL_LISTING_SCHEMA, RESPONSES_SCHEMA
from fieldatlas.operators import runs
from fieldatlas.operators.enrich import seen_in_summary
from fieldatlas.plans.extraction import ExtractionOptions, unenriched_rows
from fieldatlas.streaming import landing


def _waves():
    names = [c[0] for c in CASES] + ["refetched"]
    listing = listing_rows([("m", "p", names), ("n", "p", ["refetched"]), ("empty", "p", [])])
    first = response_rows([("m", *c) for c in CASES[:12]] + [("m", "refetched", 200, doc({"dimensions": [FIELD]}))])
    # Responses for an unlisted pair are ignored by every stream.
    first.append(dict(first[0], response_id=900, model_name="unlisted"))
    later = response_rows([("m", *c) for c in CASES[12:]])
    for i, r in enumerate(later):
        r["response_id"] = 100 + i
        r["run_id"] = "run_b"
    newer = dict(first[12], response_id=200, run_id="run_b", fetched_at=T0 + timedelta(hours=1),
                 body=first[12]["body"].replace('"v.f"', '"v.newer"'))
    late_older = dict(first[12], response_id=201, run_id="run_b", fetched_at=T0 - timedelta(hours=1),
                      body=first[12]["body"].replace('"v.f"', '"v.older"'))
    other_model = dict(first[12], response_id=202, model_name="n", run_id="run_b")
    second = later + [dict(first[0]), newer, late_older, other_model]
    return listing, first, second


@pytest.fixture()
def landed(spark, scratch):
    listing, first, second = _waves()
    folder = f"{scratch}/landing"
    lst = spark.createDataFrame(listing, MODEL_LISTING_SCHEMA)

    def land(rows, name):
        spark.createDataFrame(rows, RESPONSES_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")

    return listing, first, second, folder, lst, land


def _run_twice(spark, scratch, landed, start):
    listing, first, second, folder, lst, land = landed
    land(first, "wave=1")
    start(landing.read_response_stream(spark, folder), f"{scratch}/sink", f"{scratch}/ck").awaitTermination()
    land(second, "wave=2")
    start(landing.read_response_stream(spark, folder), f"{scratch}/sink", f"{scratch}/ck").awaitTermination()
    return f"{scratch}/sink", listing, first + second


def _distinct_listed(listing, responses):
    pairs = {(m["name"], e["name"]) for m in listing for e in (m["explores"] or [])}
    out = {}
    for r in responses:
        if (r["model_name"], r["explore_name"]) in pairs:
            out.setdefault(r["response_id"], r)
    return list(out.values())


def test_field_rows_survive_restart(spark, scratch, landed):
    lst = landed[4]
    sink, listing, everything = _run_twice(
        spark, scratch, landed, lambda s, out, ck: landing.stream_fields(spark, lst, s, out, ck))
    got = collections.Counter(
        (r["response_id"], r["model_name"], r["explore_name"], r["field_name"], r["times_used"])
        for r in landing.read_streamed_fields(spark, sink).collect())
    want = collections.Counter()
    for r in _distinct_listed(listing, everything):
        reason, d, elements = brute.verdict(r)
        if reason is None:
            for row in brute.rows_of(r["model_name"], d, elements):
                want[(r["response_id"], row["model_name"], row["explore_name"], row["field_name"],
                      row["times_used"])] += 1
    assert got == want
    # A pair fetched three times contributes three times, in two models.
    assert {k[3] for k in got if k[2] == "e" and k[0] in (12, 200, 201, 202)} == {"v.f", "v.newer", "v.older"}


def test_quarantine_exactly_once(spark, scratch, landed):
    lst = landed[4]
    sink, listing, everything = _run_twice(
        spark, scratch, landed, lambda s, out, ck: landing.stream_fields(spark, lst, s, out, ck))
    got = sorted((r["response_id"], r["reason"]) for r in landing.read_streamed_quarantine(spark, sink).collect())
    want = sorted((r["response_id"], brute.verdict(r)[0]) for r in _distinct_listed(listing, everything)
                  if brute.verdict(r)[0] is not None)
    assert got == want
    assert {reason for _, reason in got} == {"status", "malformed", "invalid"}


def test_seen_in_ends_equal_to_batch(spark, scratch, landed):
    lst = landed[4]
    sink, listing, everything = _run_twice(
        spark, scratch, landed, lambda s, out, ck: landing.stream_seen_in(spark, lst, s, out, ck))
    got = {r["field_name"]: r.asDict() for r in landing.read_streamed_seen_in(spark, sink).collect()}
    responses = spark.createDataFrame(everything, RESPONSES_SCHEMA)
    batch = seen_in_summary(unenriched_rows(lst, responses, ExtractionOptions(extracted_at="x")))
    assert got == {r["field_name"]: r.asDict() for r in batch.collect()}
    want = brute.seen_in(brute.field_rows(listing, everything))
    assert {k: {c: v[c] for c in want[k]} for k, v in got.items()} == want
    # The newest response of the refetched pair wins; the late older one does not.
    assert "v.newer" in got and "v.older" not in got


def test_fetch_progress_counts_each_response_once(spark, scratch, landed):
    sink, listing, everything = _run_twice(
        spark, scratch, landed, lambda s, out, ck: landing.stream_fetch_progress(spark, s, out, ck))
    got = sorted(map(tuple, landing.read_fetch_progress(spark, sink).collect()))
    responses = spark.createDataFrame(everything, RESPONSES_SCHEMA)
    want = sorted(map(tuple, runs.fetch_outcomes_per_run(responses).collect()))
    assert got == want
    per_run = {r[0]: r for r in got}
    assert per_run["run_a"][1] == len({r["response_id"] for r in everything if r["run_id"] == "run_a"})


def test_single_file_table_streams(spark, scratch):
    listing, first, _ = _waves()
    path = f"{scratch}/explore_responses.parquet"
    spark.createDataFrame(first, RESPONSES_SCHEMA).coalesce(1).write.parquet(f"{scratch}/one")
    import glob
    import shutil

    shutil.copy(glob.glob(f"{scratch}/one/*.parquet")[0], path)
    assert landing.response_stream_at(spark, path).isStreaming
    query = landing.stream_fetch_progress(spark, landing.response_stream_at(spark, path), f"{scratch}/sink",
                                          f"{scratch}/ck")
    query.awaitTermination()
    assert landing.read_fetch_progress(spark, f"{scratch}/sink").count() == 1
