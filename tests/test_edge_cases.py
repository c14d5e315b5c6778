"""Odd documents, each checked against the row-at-a-time model and the stated rules."""

from __future__ import annotations

import collections
import json

import brute
import pytest
from builders import frames, listing_rows, response_rows

from fieldatlas.operators import documents
from fieldatlas.plans.extraction import ExtractionOptions, checked_latest, unenriched_rows

FIELD = {"name": "v.f", "category": "dimension", "type": "string", "view": "v", "original_view": "v"}


def doc(fields, **head):
    return {"name": "e", "project_name": "p", "label": "E", "connection_name": "c", "view_name": "v",
            "hidden": False, **head, "fields": fields}


# Each case: (explore name, status, body).  The bodies are made up for the test.
CASES = [
    ("empty_element", 200, doc({"dimensions": [{}]})),
    ("null_description", 200, doc({"dimensions": [dict(FIELD, description=None)]})),
    ("null_tags", 200, doc({"dimensions": [dict(FIELD, tags=None)]})),
    ("null_group_label", 200, doc({"dimensions": [dict(FIELD, field_group_label=None)]})),
    ("sql_null_and_empty", 200, doc({"dimensions": [dict(FIELD, sql=None), dict(FIELD, name="v.g", sql="")]})),
    ("fields_null", 200, doc(None)),
    ("fields_absent", 200, {"name": "e", "project_name": None}),
    ("fields_empty", 200, doc({})),
    ("dimensions_null", 200, doc({"dimensions": None, "measures": [FIELD]})),
    ("dimensions_not_array", 200, doc({"dimensions": {"a": 1}})),
    ("element_not_object", 200, doc({"dimensions": [FIELD, "x"]})),
    ("server_error", 500, None),
    ("timeout", None, None),
    ("not_found", 404, '{"message": "Not found"}'),
    ("truncated", 200, '{"name": "e", "fields": {"dimensions": [{"name": '),
    ("not_an_object", 200, "[1, 2]"),
    ("text_after", 200, json.dumps(doc({"dimensions": [FIELD]})) + " garbage"),
    ("two_documents", 200, json.dumps(doc({"dimensions": [FIELD]})) * 2),
    ("end_of_array_inside", 200, '{"name": "e"}], [1'),
    ("white_space_around", 200, "\n " + json.dumps(doc({"dimensions": [FIELD]})) + " \n"),
    ("model_differs", 200, doc({"dimensions": [FIELD]}, model_name="other")),
    ("field_project", 200, doc({"dimensions": [dict(FIELD, project_name="q"), dict(FIELD, name="v.n",
                                                                                     project_name=None)]})),
    ("measure_in_dimensions", 200, doc({"dimensions": [dict(FIELD, category="measure")]})),
    ("same_field_twice", 200, doc({"dimensions": [dict(FIELD, times_used=2), dict(FIELD, times_used=3)]})),
    ("dynamic", 200, doc({"dimensions": [dict(FIELD, dynamic=True)]})),
    ("measure_filters", 200, doc({"measures": [dict(FIELD, filters=[{"field": "x", "value": "1"}])]})),
    ("unknown_keys", 200, doc({"dimensions": [dict(FIELD, synonyms=["a"], datatype="x")]})),
    ("string_booleans", 200, doc({"dimensions": [dict(FIELD, hidden="TRUE", sortable="false", times_used="57")]})),
    ("number_as_string_attr", 200, doc({"dimensions": [dict(FIELD, label=5)]})),
    ("float_usage", 200, doc({"dimensions": [dict(FIELD, times_used=1.5)]})),
    ("bad_usage_string", 200, doc({"dimensions": [dict(FIELD, times_used="5x")]})),
    ("tag_not_string", 200, doc({"dimensions": [dict(FIELD, tags=["a", 1])]})),
    ("header_null_label", 200, doc({"dimensions": [FIELD]}, label=None)),
    ("header_null_label_no_fields", 200, doc({}, label=None)),
    ("header_bad_hidden", 200, doc({"dimensions": [FIELD]}, hidden="maybe")),
    ("text_with_quotes", 200, doc({"dimensions": [dict(FIELD, description=' a "q", b\nc ', label="ü,é")]})),
]


@pytest.fixture(scope="module")
def case_tables(spark, tmp_path_factory):
    names = [c[0] for c in CASES]
    listing = listing_rows([("m", "p", names), ("empty", "p", []), ("nulls", None, None)])
    responses = response_rows([("m", *c) for c in CASES])
    # A late copy of one response, landed twice: it must count once.
    responses.append(dict(responses[0]))
    return listing, responses, frames(spark, listing, responses, str(tmp_path_factory.mktemp("cases")))


def _norm(row):
    return tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in sorted(row.items()))


@pytest.mark.parametrize("lenient,field_project", [(False, False), (True, False), (False, True)])
def test_rows_match_the_model(case_tables, lenient, field_project):
    listing, responses, (lst, rsp) = case_tables
    expected = collections.Counter(
        _norm(r) for r in brute.field_rows(listing, responses, lenient, field_project, extracted_at="t"))
    got = unenriched_rows(lst, rsp, ExtractionOptions(extracted_at="t", lenient=lenient,
                                                      field_project=field_project))
    assert collections.Counter(_norm(r.asDict()) for r in got.collect()) == expected


def test_verdicts_match_the_model(case_tables):
    listing, responses, (lst, rsp) = case_tables
    expected = {k[1]: brute.verdict(r)[0] for k, r in brute.latest(listing, responses).items()}
    checked = checked_latest(lst, rsp, ExtractionOptions())
    got = {r.explore_name: r.reason for r in documents.validate_explores(checked).collect()}
    assert got == expected


def test_stated_outcomes(case_tables):
    _, _, (lst, rsp) = case_tables
    checked = checked_latest(lst, rsp, ExtractionOptions())
    reason = {r.explore_name: r.reason for r in documents.validate_explores(checked).collect()}
    assert reason["empty_element"] is None
    assert reason["null_description"] == "invalid"
    assert reason["null_group_label"] is None
    assert reason["fields_null"] is None and reason["fields_absent"] is None and reason["fields_empty"] is None
    assert reason["dimensions_null"] == "invalid"
    assert reason["server_error"] == "status" and reason["timeout"] == "status" and reason["not_found"] == "status"
    assert reason["truncated"] == "malformed" and reason["not_an_object"] == "malformed"
    assert reason["text_after"] == reason["two_documents"] == reason["end_of_array_inside"] == "malformed"
    assert reason["white_space_around"] is None
    assert reason["string_booleans"] is None
    assert reason["number_as_string_attr"] == "invalid"
    assert reason["header_null_label"] == "invalid"
    assert reason["header_null_label_no_fields"] is None
    rejects = documents.quarantine_explores(checked).collect()
    assert all(r.errors for r in rejects)



def test_lenient_keeps_null_only_rejects(case_tables):
    _, _, (lst, rsp) = case_tables
    checked = checked_latest(lst, rsp, ExtractionOptions(lenient=True))
    reason = {r.explore_name: r.reason for r in documents.validate_explores(checked).collect()}
    assert reason["null_description"] is None
    assert reason["null_tags"] is None
    assert reason["dimensions_null"] is None
    assert reason["number_as_string_attr"] == "invalid"
    assert reason["truncated"] == "malformed"


def test_duplicate_landing_counts_once(case_tables):
    _, _, (lst, rsp) = case_tables
    rows = unenriched_rows(lst, rsp, ExtractionOptions(extracted_at="t"))
    assert rows.where("field_name = '' and category = ''").count() == 1


def test_text_survives(case_tables):
    _, _, (lst, rsp) = case_tables
    rows = unenriched_rows(lst, rsp, ExtractionOptions(extracted_at="t")).where("label = 'ü,é'").collect()
    assert [r.description for r in rows] == [' a "q", b\nc ']
    assert json.dumps(rows[0].description)
