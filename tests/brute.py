"""A row-at-a-time model of the extraction rules, used as the expected answer in tests.

It is written from the rules, not from the Spark code, and runs on plain
Python values: listing rows, response rows and JSON text.
"""

from __future__ import annotations

import json
import re

INT64_MAX = 2**63 - 1

# (api name, output column, kind, default)
FIELD_ATTRS = [
    ("name", "field_name", "string", ""),
    ("category", "category", "string", ""),
    ("type", "field_type", "string", ""),
    ("is_numeric", "is_numeric", "boolean", False),
    ("is_timeframe", "is_timeframe", "boolean", False),
    ("is_fiscal", "is_fiscal", "boolean", False),
    ("is_filter", "is_filter", "boolean", False),
    ("dynamic", "dynamic", "boolean", False),
    ("label", "label", "string", ""),
    ("label_short", "label_short", "string", ""),
    ("description", "description", "string", ""),
    ("view", "view_name", "string", ""),
    ("view_label", "view_label", "string", ""),
    ("original_view", "original_view", "string", ""),
    ("field_group_label", "group_label", "optional", ""),
    ("hidden", "hidden", "boolean", False),
    ("sql", "sql", "optional", None),
    ("source_file", "source_file", "string", ""),
    ("source_file_path", "source_file_path", "string", ""),
    ("dimension_group", "dimension_group", "optional", None),
    ("scope", "scope", "string", ""),
    ("primary_key", "primary_key", "boolean", False),
    ("value_format", "value_format", "optional", None),
    ("value_format_name", "value_format_name", "optional", None),
    ("sortable", "sortable", "boolean", True),
    ("can_filter", "can_filter", "boolean", True),
    ("suggest_dimension", "suggest_dimension", "string", ""),
    ("suggest_explore", "suggest_explore", "string", ""),
    ("tags", "tags", "list", []),
    ("times_used", "times_used", "integer", 0),
]
HEADER_CHECKED = [("name", "string"), ("project_name", "string"), ("label", "string"),
                  ("connection_name", "string"), ("view_name", "string"), ("hidden", "boolean")]
ARRAYS = ["dimensions", "measures", "filters", "parameters"]


def _no_constants(token):
    raise ValueError(token)


def parse(body):
    if body is None:
        return None
    try:
        return json.loads(body, parse_constant=_no_constants)
    except ValueError:
        return None


def kind_ok(v, kind, lenient):
    if v is None:
        return kind == "optional" or lenient
    if kind in ("string", "optional"):
        return isinstance(v, str)
    if kind == "boolean":
        return isinstance(v, bool) or (isinstance(v, str) and v.lower() in ("true", "false"))
    if kind == "integer":
        if isinstance(v, bool):
            return False
        if isinstance(v, int):
            return -INT64_MAX - 1 <= v <= INT64_MAX
        return isinstance(v, str) and re.fullmatch("[0-9]+", v) is not None and int(v) <= INT64_MAX
    if kind == "list":
        return isinstance(v, list) and all(isinstance(x, str) for x in v)
    raise ValueError(kind)


def convert(v, kind, default):
    if v is None:
        return list(default) if kind == "list" else default
    if kind == "boolean":
        return v if isinstance(v, bool) else v.lower() == "true"
    if kind == "integer":
        return int(v)
    return v


def latest(listing, responses):
    pairs = {(m["name"], e["name"]) for m in listing for e in (m["explores"] or [])}
    best = {}
    for r in responses:
        k = (r["model_name"], r["explore_name"])
        if k not in pairs:
            continue
        key = (r["fetched_at"], r["response_id"])
        if k not in best or key > best[k][0]:
            best[k] = (key, r)
    return {k: v[1] for k, v in best.items()}


def verdict(r, lenient=False, field_project=False):
    """(reason, document, elements) for one response; reason None means valid."""
    status = r["status"]
    if status is None or not 200 <= status <= 299:
        return "status", None, []
    doc = parse(r["body"])
    if not isinstance(doc, dict):
        return "malformed", None, []
    bad = False
    elements = []
    fields = doc.get("fields")
    if fields is not None:
        if not isinstance(fields, dict):
            bad = True
        else:
            for a in ARRAYS:
                if a not in fields:
                    continue
                arr = fields[a]
                if arr is None:
                    bad = bad or not lenient
                elif not isinstance(arr, list):
                    bad = True
                else:
                    elements.extend(arr)
    if elements:
        for key, kind in HEADER_CHECKED:
            if key in doc and not kind_ok(doc[key], kind, lenient):
                bad = True
    attrs = list(FIELD_ATTRS)
    if field_project:
        attrs.append(("project_name", "project_name", "optional", None))
    for e in elements:
        if not isinstance(e, dict):
            bad = True
            continue
        for key, _, kind, _ in attrs:
            if key in e and not kind_ok(e[key], kind, lenient):
                bad = True
    if bad:
        return "invalid", doc, elements
    return None, doc, elements


def _text(doc, key, default):
    v = doc.get(key)
    return default if v is None else v


def rows_of(model_name, doc, elements, field_project=False, extracted_at="x"):
    out = []
    hidden = doc.get("hidden")
    explore_hidden = False if hidden is None else convert(hidden, "boolean", False)
    for e in elements:
        row = {
            "project_name": _text(doc, "project_name", ""),
            "model_name": model_name,
            "explore_name": _text(doc, "name", ""),
        }
        for key, col, kind, default in FIELD_ATTRS:
            row[col] = convert(e.get(key), kind, default)
        if field_project and e.get("project_name") is not None:
            row["project_name"] = e["project_name"]
        row.update(seen_in_model_count=0, seen_in_explore_count=0, total_times_used=0, seen_models=[],
                   seen_explores=[], explore_label=_text(doc, "label", ""),
                   explore_description=doc.get("description"), explore_group_label=doc.get("group_label"),
                   explore_hidden=explore_hidden, explore_connection=_text(doc, "connection_name", ""),
                   explore_view_name=_text(doc, "view_name", ""), extracted_at=extracted_at,
                   schema_version="1.1.0")
        out.append(row)
    return out


def field_rows(listing, responses, lenient=False, field_project=False, extracted_at="x"):
    out = []
    for (model, _), r in latest(listing, responses).items():
        reason, doc, elements = verdict(r, lenient, field_project)
        if reason is None:
            out.extend(rows_of(model, doc, elements, field_project, extracted_at))
    return out


def seen_in(rows):
    by_name = {}
    for r in rows:
        b = by_name.setdefault(r["field_name"], [set(), set(), 0])
        b[0].add(r["model_name"])
        b[1].add(r["model_name"] + "::" + r["explore_name"])
        b[2] += r["times_used"]
    return {
        n: {"seen_in_model_count": len(m), "seen_in_explore_count": len(e), "total_times_used": u,
            "seen_models": sorted(m), "seen_explores": sorted(e)}
        for n, (m, e, u) in by_name.items()
    }


def changed_fields(listing, responses):
    """The row-at-a-time answer: per pair, compare the two newest valid documents."""
    pairs = {(m["name"], e["name"]) for m in listing for e in (m["explores"] or [])}
    versions = {}
    for r in {r["response_id"]: r for r in responses}.values():
        key = (r["model_name"], r["explore_name"])
        reason, d, elements = verdict(r)
        if key in pairs and reason is None:
            names = {e.get("name") for e in elements if e.get("name") is not None}
            versions.setdefault(key, []).append(((r["fetched_at"], r["response_id"]), names))
    out = set()
    for key, vs in versions.items():
        if len(vs) < 2:
            continue
        vs.sort(key=lambda v: v[0])
        (p_key, before), (l_key, after) = vs[-2], vs[-1]
        for n in after - before:
            out.add((*key, n, "added", p_key[1], l_key[1]))
        for n in before - after:
            out.add((*key, n, "removed", p_key[1], l_key[1]))
    return out
