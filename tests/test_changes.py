"""Fields added and removed between a pair's previous and latest valid document."""

from __future__ import annotations

from datetime import timedelta

import brute
from builders import T0, frames, listing_rows, response_rows
from test_edge_cases import FIELD, doc

from fieldatlas.operators.changes import field_changes, field_versions
from fieldatlas.sources.listing import work_list


def _f(name):
    return dict(FIELD, name=name)


def test_changes_match_the_model(spark, scratch):
    listing = listing_rows([("m", "p", ["a", "b", "c", "d"]), ("n", "p", ["a"])])
    answers = [
        ("m", "a", 200, doc({"dimensions": [_f("v.x"), _f("v.y")]})),
        ("m", "a", 500, None),
        ("m", "a", 200, '{"name": "e", "fields": {"dimensions": [{"name": '),  # truncated, not a version
        ("m", "a", 200, doc({"dimensions": [_f("v.y"), _f("v.z")], "measures": [_f("v.y")]})),
        ("m", "b", 200, doc({"dimensions": [_f("v.x")]})),  # one version only
        ("m", "c", 200, doc({"dimensions": [_f("v.x")]})),
        ("m", "c", 200, doc({"dimensions": [_f("v.x")]})),  # same fields: no change
        ("m", "d", 200, doc({"dimensions": [_f("v.x")]})),
        ("m", "d", 200, doc({})),  # every field removed
        ("n", "a", 200, doc({"dimensions": [_f("v.q")]})),
        ("n", "a", 200, doc({"dimensions": [_f("v.q"), _f("v.r")]})),
        ("unlisted", "a", 200, doc({"dimensions": [_f("v.q")]})),
        ("unlisted", "a", 200, doc({"dimensions": [_f("v.s")]})),
    ]
    responses = response_rows(answers)
    # A late-landing older document of m/a, and an exact copy of the latest one.
    responses.append(dict(responses[0], response_id=50, fetched_at=T0 - timedelta(days=1),
                          body=responses[0]["body"].replace("v.x", "v.old")))
    responses.append(dict(responses[3]))
    lst, rsp = frames(spark, listing, responses, scratch)
    versions = field_versions(rsp, work_list(lst))
    got = {(r["model_name"], r["explore_name"], r["field_name"], r["change"], r["previous_response_id"],
            r["latest_response_id"]) for r in field_changes(versions).collect()}
    want = brute.changed_fields(listing, responses)
    assert got == want
    assert ("m", "a", "v.x", "removed", 0, 3) in got and ("m", "a", "v.z", "added", 0, 3) in got
    assert ("m", "d", "v.x", "removed", 7, 8) in got
    assert not any(k[1] == "c" or k[0] == "unlisted" for k in got)
