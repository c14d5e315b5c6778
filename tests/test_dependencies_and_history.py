"""What depends on columns and fields, how reach developed, overlapping explores, and documents held against the spec."""

from __future__ import annotations

import collections
import json
import os
import re
from datetime import timedelta

import brute
import pyarrow.parquet as pq
import pytest
from builders import T0, frames, listing_rows, response_rows

from fieldatlas.functions.contract import API_SPECS_SCHEMA
from fieldatlas.plans import jobs

ARRAYS = ("dimensions", "measures", "filters", "parameters")
MAPPED = {a[0] for a in brute.FIELD_ATTRS}


def field(name, **more):
    return {"name": name, "view": name.split(".")[0], "original_view": name.split(".")[0], **more}


def document(name, *fields, **more):
    return {"name": name, "project_name": "shop", "connection_name": "db", "fields": {"dimensions": list(fields)}, **more}


ORDERS = document(
    "orders",
    field("o.id", sql="${TABLE}.id", primary_key=True), field("o.day", sql='${TABLE}."the day" || ${TABLE}.id'),
    field("o.week", sql="trunc(${day}) + ${o.month}"), field("o.month", sql="${o.week} + ${TABLE}.`m`", times_used=2),
    field("o.a", sql="${b}"), field("o.b", sql="${o.a} ${gone.x} ${TABLE}"), field("o.b", sql="${TABLE}.b2"),
    field("o.joined"), field("o.hint"), field("o.filtered"), field("o.free", dynamic=True), field("plain"), field("o.null", sql=None),
    field("o.picks", times_used=1, suggest_dimension="o.hint", filters=[{"field": "o.filtered"}, {"field": None}, {}]),
    joins=[{"name": "x", "sql_on": "${o.joined} = ${x.id}"}, {"name": "y"}])
CATALOG = [
    listing_rows([("m1", "shop", ["orders", "small", "same", "none", "twice"]), ("m2", "shop", ["orders", "small"])]),
    response_rows([
        ("m1", "orders", 200, ORDERS), ("m2", "orders", 200, ORDERS), ("m1", "small", 200, document("small", field("o.id"), field("o.id"))),
        ("m2", "small", 200, document("small", field("o.id", times_used=4), field("o.a"))), ("m1", "none", 200, document("none")),
        ("m1", "same", 200, document("same", field("o.id"))), ("m1", "orders", 500, None), ("m1", "orders", 200, ORDERS),
        ("m1", "twice", 200, '{"name":"twice","fields":{"dimensions":[{"name":"t.x","hidden":1,"hidden":"true","new":1,"new":[2, {"b":"é\\n","a":null}]}]}}')]),
]
for at, row in enumerate(CATALOG[1]):
    row["fetched_at"] = T0 + timedelta(hours=10 * at)
CATALOG[1].append(CATALOG[1][0])


def spec(snapshot, day, **attributes):
    properties = {"ModelExplore": {"hidden": {"type": "boolean"}, "joins": {"type": "array", "items": {"type": "string"}}},
                  "ModelExploreFieldset": {"dimensions": {"type": "array", "items": {"$ref": "#/definitions/ModelExploreField"}}},
                  "ModelExploreField": attributes}
    text = json.dumps({"definitions": {"Named": {"type": "string"}, **{k: {"properties": v} for k, v in properties.items()}}})
    return {"snapshot_id": snapshot, "api_version": "4.0", "taken_at": T0 + timedelta(days=day), "spec_json": text}


SPECS = [spec("old", -2, name={"type": "string"}), spec("tie", 1, other={"type": "string"}), {**spec("broken", 0), "spec_json": "{"},
         spec("tip", 1, name={"$ref": "#/definitions/Named"}, new={"type": "array", "items": {"type": "integer"}},
              hidden={"type": "boolean"}, times_used={"type": "number"}, filters={"$ref": "#/definitions/Gone"})]


@pytest.fixture(scope="module", params=["made", "sf0.001", "odd"])
def folder(request, spark, tmp_path_factory):
    if request.param != "made":
        return os.path.join(request.getfixturevalue("data_dir"), request.param)
    path = str(tmp_path_factory.mktemp("catalog"))
    frames(spark, *CATALOG, folder=path)
    spark.createDataFrame(SPECS, API_SPECS_SCHEMA).write.parquet(f"{path}/api_specs.parquet")
    return path


def tables(folder, *names):
    return [pq.read_table(os.path.join(folder, f"{n}.parquet")).to_pylist() for n in names]


def documents(folder):
    """Rows and raw elements of each valid document."""
    for (model, _), r in brute.latest(*tables(folder, "model_listing", "explore_responses")).items():
        reason, doc, elements = brute.verdict(r)
        if reason is None:
            yield r, doc, elements, brute.rows_of(model, doc, elements)


def explore(row):
    return row["model_name"] + "::" + row["explore_name"]


def references(sql, view):
    names = [n for n in re.findall(r"\$\{([^{}]+)\}", sql or "") if n != "TABLE"]
    return {n if "." in n else f"{view}.{n}" for n in names}


def test_column_impact(spark, folder):
    want = collections.defaultdict(lambda: [set(), set(), set(), 0])
    for _, _, _, rows in documents(folder):
        by_name = collections.defaultdict(list)
        for i, r in enumerate(rows):
            by_name[r["field_name"]].append(i)
        for i, r in enumerate(rows):
            todo, seen, columns = [i], {i}, set()
            while todo:
                at = rows[todo.pop()]
                read = {c.strip('"`') for c in re.findall(r'\$\{TABLE\}\.([A-Za-z0-9_]+|"[^"]+"|`[^`]+`)', at["sql"] or "")}
                columns |= {(at["original_view"], c, at is r) for c in read}
                for name in references(at["sql"], at["view_name"]):
                    for j in set(by_name[name]) - seen:
                        seen.add(j)
                        todo.append(j)
            me = (r["model_name"], r["explore_name"], r["field_name"])
            for view, column in {c[:2] for c in columns}:
                found = want[r["explore_connection"], r["project_name"], view, column]
                if (view, column, True) in columns:
                    found[0].add(me)
                found[1].add(me)
                found[2].add(explore(r))
                found[3] += r["times_used"]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.column_impact(spark, folder).collect()}
    assert got == {k: (len(a), len(b), len(c), n) for k, (a, b, c, n) in want.items()} and got


def test_removable_fields(spark, folder):
    everything, needed, edges, exposed = [], set(), collections.defaultdict(set), collections.defaultdict(set)
    for r, doc, elements, rows in documents(folder):
        joined = {n for j in doc.get("joins") or [] for n in re.findall(r"\$\{([^{}]+)\}", j.get("sql_on") or "")}
        nodes = collections.defaultdict(set)
        for i, row in enumerate(rows):
            view, dot, short = row["field_name"].partition(".")
            known = dot and row["original_view"] and not row["dynamic"]
            row["node"] = (row["project_name"], row["original_view"], short) if known else (r["response_id"], i)
            nodes[row["field_name"]].add(row["node"])
            if known:
                exposed[row["node"]].add(explore(row))
            if row["times_used"] > 0 or row["primary_key"] or row["field_name"] in joined:
                needed.add(row["node"])
        for element, row in zip(elements, rows, strict=True):
            names = references(row["sql"], row["view_name"]) | {row["suggest_dimension"]}
            for name in names | {f.get("field") for f in element.get("filters") or []}:
                edges[row["node"]] |= nodes.get(name, set())
    todo = list(needed)
    while todo:
        for node in edges[todo.pop()] - needed:
            needed.add(node)
            todo.append(node)
    got = {tuple(r)[:3]: r.explore_count for r in jobs.removable_fields(spark, folder).collect()}
    assert got == {k: len(v) for k, v in exposed.items() if k not in needed}


def test_covered_explores(spark, folder):
    names, used = collections.defaultdict(set), collections.Counter()
    for _, _, _, rows in documents(folder):
        for r in rows:
            key = (r["project_name"], r["model_name"], r["explore_name"])
            names[key].add(r["field_name"])
            used[key] += r["times_used"]
    want = set()
    for key, own in names.items():
        covers = [k for k, other in names.items() if k != key and k[0] == key[0] and own <= other]
        if covers:
            closest = min(covers, key=lambda k: (len(names[k]), k[1].encode(), k[2].encode()))
            want.add((*key, len(own), used[key], len(covers), sum(names[k] == own for k in covers), *closest[1:]))
    got = jobs.covered_explores(spark, folder).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_seen_in_history(spark, folder):
    listing, responses = tables(folder, "model_listing", "explore_responses")
    want, before = {}, {}
    for day in sorted({r["fetched_at"].date() for r in responses}):
        now = brute.seen_in(brute.field_rows(listing, [r for r in responses if r["fetched_at"].date() <= day]))
        for name in now.keys() | before.keys():
            new, old = now.get(name), before.get(name)
            if new != old:
                entries, earlier = (set(s["seen_explores"]) if s else set() for s in (new, old))
                counts = [new[c] if new else 0 for c in ("seen_in_model_count", "seen_in_explore_count", "total_times_used")]
                want[name, day] = (*counts, len(entries - earlier), len(earlier - entries))
        before = now
    got = jobs.seen_in_history(spark, folder).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and len(got) == len(want)


def declared(specs):
    """Per parsed snapshot: api path to its type, and what definitions state."""
    for s in specs:
        definitions = (brute.parse(s["spec_json"]) or {}).get("definitions")
        if definitions is None:
            continue

        def name(p):
            return p["$ref"].rsplit("/", 1)[1] if "$ref" in p else p.get("type")

        def typed(p):
            return name(p) if name(p) != "array" or "items" not in p else f"array<{name(p['items'])}>"

        def properties(d, definitions=definitions):
            return definitions.get(d, {}).get("properties", {})

        types = {k: typed(p) for k, p in properties("ModelExplore").items()}
        for a in ARRAYS:
            if name(properties("ModelExploreFieldset").get(a, {}).get("items", {})) == "ModelExploreField":
                types.update({f"fields.{a}[].{k}": typed(p) for k, p in properties("ModelExploreField").items()})
        yield s, types, {k: d.get("type", "object") for k, d in definitions.items()}


def json_type(v):
    kinds = ((bool, "boolean"), (str, "string"), (int, "integer"), (float, "number"), (list, "array"), (dict, "object"))
    return next(name for kind, name in kinds if isinstance(v, kind))


def suits(v, want, stated):
    if want is None or v is None:
        return True
    if want.startswith("array<"):
        return isinstance(v, list) and all(suits(x, want[6:-1], stated) for x in v)
    want = want if want in ("string", "boolean", "integer", "number", "array", "object") else stated.get(want, "object")
    return json_type(v) == want or (json_type(v), want) == ("integer", "number")


def test_types_against_the_spec(spark, folder):
    listing, responses, specs = tables(folder, "model_listing", "explore_responses", "api_specs")
    values = []
    for pair, r in brute.latest(listing, responses).items():
        doc = brute.parse(r["body"]) if r["status"] and 200 <= r["status"] < 300 else None
        if isinstance(doc, dict):
            values += [(pair, k, v) for k, v in doc.items()]
            fields = doc.get("fields") if isinstance(doc.get("fields"), dict) else {}
            values += [(pair, f"fields.{a}[].{k}", v) for a in ARRAYS for e in fields.get(a) or [] if isinstance(e, dict) for k, v in e.items()]
    want = collections.defaultdict(list)
    for s, types, stated in declared(specs):
        for pair, path, v in values:
            if v is not None and not suits(v, types.get(path), stated):
                want[s["snapshot_id"], path, types[path], json_type(v)].append(pair)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.attribute_type_conflicts(spark, folder).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in want.items()} and got


def test_attributes_without_a_column(spark, folder):
    snapshots = sorted(declared(tables(folder, "api_specs")[0]), key=lambda s: (s[0]["taken_at"], s[0]["snapshot_id"]))
    want = collections.Counter()
    for r, doc, _, rows in documents(folder):
        known = [s for s in snapshots if s[0]["taken_at"] <= r["fetched_at"]]
        at = iter(rows)
        for a in ARRAYS if known else ():
            for e in (doc.get("fields") or {}).get(a) or []:
                row = next(at)
                for k, v in e.items():
                    if k not in MAPPED and v is not None and f"fields.{a}[].{k}" in known[-1][1]:
                        text = v if isinstance(v, str) else json.dumps(v, sort_keys=True, ensure_ascii=False, separators=(",", ":"))
                        want[known[-1][0]["snapshot_id"], row["project_name"], row["model_name"], row["explore_name"], row["field_name"], k, text] += 1
    assert collections.Counter(map(tuple, jobs.extract_unmapped_attributes(spark, folder).collect())) == want
    assert want
