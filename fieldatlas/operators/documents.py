"""Parse explore documents and decide, per explore, whether they are usable.

A response is usable when its status is 2xx, its body is one JSON object, and
every attribute the inventory reads has the kind the contract asks for.  The
decision is all or nothing per explore: one bad field sets the whole explore
aside, and the rest of the run goes on.  Documents that a VARIANT can't hold,
because they repeat a key or are very large, are read piece by piece instead.

The check runs as one projection per response.  The body is parsed once into a
VARIANT; the four field arrays are read as typed arrays of structs of VARIANTs
(one pass over each element, unknown keys skipped), and a higher-order
``exists`` over those arrays decides validity without a shuffle.  Error texts
are built only for explores that fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions import variants as V
from fieldatlas.functions.frames import keep
from fieldatlas.functions.contract import (
    CHECKED_EXPLORE_ATTRIBUTES,
    EXPLORE_ATTRIBUTES,
    FIELD_ARRAYS,
    FIELD_ATTRIBUTES,
    FIELD_PROJECT,
    Attribute,
)

HEADER_KEYS = ("id", "name", "model_name", "project_name", "label", "description", "group_label",
               "hidden", "connection_name", "view_name", "joins")
HEADER_TYPE = V.struct_of_variants(HEADER_KEYS)
ARRAYS_TYPE = "struct<" + ", ".join(f"{a}: {{0}}" for a in FIELD_ARRAYS) + ">"

ELEMENT_KEYS = tuple(a.api_name for a in FIELD_ATTRIBUTES) + (FIELD_PROJECT.api_name,)
ELEMENT_TYPE = V.struct_of_variants(ELEMENT_KEYS)
ELEMENTS_TYPE = f"array<{ELEMENT_TYPE}>"
# A document read piece by piece: its own attributes, and the elements of its field arrays.
PIECES_TYPE = f"{HEADER_TYPE[:-1]}, fields: {ARRAYS_TYPE.format(ELEMENTS_TYPE)}>"

_EXPLORE_BY_NAME = {a.api_name: a for a in EXPLORE_ATTRIBUTES}


def element_attributes(field_project: bool) -> tuple[Attribute, ...]:
    """Attributes validated on every field element."""
    return FIELD_ATTRIBUTES + ((FIELD_PROJECT,) if field_project else ())


def _by_kind(attrs):
    groups: dict[str, list[Attribute]] = {}
    for a in attrs:
        groups.setdefault(a.kind, []).append(a)
    return groups


def _element_is_bad(e: Column, attrs, lenient: bool) -> Column:
    bad = e.isNull()
    for group in _by_kind(attrs).values():
        bad = bad | V.group_is_bad([e[a.api_name] for a in group], group[0], lenient)
    return bad


def _element_problems(elements: Column, attrs, lenient: bool) -> Column:
    """Error texts for every rejected attribute of every element, by position."""

    def per_element(e, i):
        where = F.concat(F.lit("fields["), i.cast("string"), F.lit("]."))
        texts = [V.group_problems([(a.api_name, e[a.api_name]) for a in group], group[0], lenient, where)
                 for group in _by_kind(attrs).values()]
        return F.when(
            e.isNull(), F.array(F.concat(F.lit("fields["), i.cast("string"), F.lit("]: not an object")))
        ).otherwise(F.concat(*texts))

    return F.flatten(F.transform(elements, per_element))


_PREPARED: dict[tuple, list[list[Column]]] = {}


def _prepared(key_context, lenient: bool, field_project: bool) -> list[list[Column]]:
    """The check expressions, built once per Spark context and mode.

    Building them takes thousands of calls into the JVM; the unresolved
    expressions can be reused by every DataFrame of the same context.
    """
    key = (key_context, lenient, field_project)
    if key not in _PREPARED:
        _PREPARED[key] = _build_checks(lenient, field_project)
    return _PREPARED[key]


def check_documents(responses: DataFrame, lenient: bool = False, field_project: bool = False) -> DataFrame:
    """Add the verdict of each response and its parsed parts.

    Adds ``valid``, ``reason`` ('status', 'malformed', 'invalid' or null),
    ``errors`` (array of text, null when valid), the parsed document ``_doc``
    (VARIANT), its header ``_head`` (struct of VARIANTs) and ``_elements``,
    all field elements of the four arrays in order as structs of VARIANTs.  In
    lenient mode an explicit null counts as absent, for attributes and for the
    four arrays.
    """
    df = responses
    for stage in _prepared(id(responses.sparkSession.sparkContext._jsc), lenient, field_project):
        df = df.select("*", *stage)
    return df


def _build_checks(lenient: bool, field_project: bool) -> list[list[Column]]:
    attrs = element_attributes(field_project)
    stages: list[list[Column]] = [[V.parse_single("body").alias("_doc")]]
    # What no VARIANT can hold is read piece by piece; for all other documents this costs nothing.
    in_pieces = F.col("_doc").isNull() & F.col("body").isNotNull()

    def with_fields_text(doc):
        """The text of ``fields`` beside a document that lacks one of its arrays, to tell why it does."""
        untyped = sum((doc["fields"][a].isNull().cast("int") for a in FIELD_ARRAYS), F.lit(0)) > 0
        whole = V.read_object(F.col("body"), "struct<fields:string>")
        return F.struct(doc.alias("doc"), F.when(doc.isNotNull() & untyped, whole["fields"]).alias("fields_text"))

    read = F.get(F.transform(F.array(V.read_object(F.col("body"), PIECES_TYPE)), with_fields_text), 0)
    stages.append([F.when(in_pieces, read).alias("_pieces")])
    pieces = F.col("_pieces.doc")
    own = F.when(pieces.isNotNull(), F.struct(*[pieces[k].alias(k) for k in HEADER_KEYS]))
    stages.append(
        [F.coalesce(F.try_variant_get("_doc", "$", HEADER_TYPE), own).alias("_head")]
        + [F.coalesce(F.try_variant_get(F.col("_doc"), f"$.fields.{a}", ELEMENTS_TYPE), pieces["fields"][a]).alias(
            f"_arr_{a}") for a in FIELD_ARRAYS]
    )
    arr = {a: F.col(f"_arr_{a}") for a in FIELD_ARRAYS}
    any_typed = F.lit(False)
    for a in FIELD_ARRAYS:
        any_typed = any_typed | arr[a].isNotNull()

    # Raw reads are evaluated only when the typed read came back NULL.
    raw = {a: F.when(arr[a].isNull(), F.variant_get("_doc", f"$.fields.{a}", "variant")) for a in FIELD_ARRAYS}
    raw_fields = F.when(~any_typed, F.variant_get("_doc", "$.fields", "variant"))

    array_problems = []
    for a in FIELD_ARRAYS:
        r = raw[a]
        if lenient:
            bad = r.isNotNull() & ~F.is_variant_null(r)
        else:
            bad = r.isNotNull()
        array_problems.append(
            F.when(arr[a].isNull() & bad, F.concat(F.lit(f"fields.{a}: expected an array of objects, found "),
                                                   V.kind(r)))
        )
    # Of a document read in pieces, the arrays that have another type or an explicit null.
    fields_text = F.col("_pieces.fields_text")
    for a in FIELD_ARRAYS:
        bad = F.array_contains(F.json_object_keys(fields_text), a)
        if lenient:
            bad = bad & F.get_json_object(fields_text, f"$.{a}").isNotNull()
        array_problems.append(F.when(arr[a].isNull() & bad, F.lit(f"fields.{a}: expected an array of objects")))
    array_problems.append(F.when(fields_text.isNotNull() & F.json_object_keys(fields_text).isNull(),
                                 F.lit("fields: expected an object")))
    fields_bad = (~any_typed) & raw_fields.isNotNull() & ~F.is_variant_null(raw_fields) & ~F.startswith(
        V.kind(raw_fields), F.lit("OBJECT")
    )
    array_problems.append(F.when(fields_bad, F.concat(F.lit("fields: expected an object, found "),
                                                      V.kind(raw_fields))))

    empty = F.array().cast(ELEMENTS_TYPE)
    stages.append([F.concat(*[F.coalesce(arr[a], empty) for a in FIELD_ARRAYS]).alias("_elements")])
    elements = F.col("_elements")
    has_elements = F.size(elements) > 0

    header_bad = F.lit(False)
    header_problems = []
    for key in CHECKED_EXPLORE_ATTRIBUTES:
        attr = _EXPLORE_BY_NAME[key]
        v = F.col("_head")[key]
        header_bad = header_bad | V.is_bad(v, attr, lenient)
        header_problems.append(V.problem(v, attr, lenient, "explore."))

    arrays_bad = F.lit(False)
    for p in array_problems:
        arrays_bad = arrays_bad | p.isNotNull()

    elements_bad = F.exists(elements, lambda e: _element_is_bad(e, attrs, lenient))

    status_ok = F.col("status").between(200, 299) & F.col("status").isNotNull()
    malformed = F.col("_head").isNull()
    invalid = arrays_bad | (has_elements & header_bad) | elements_bad

    reason = (
        F.when(~status_ok, F.lit("status"))
        .when(malformed, F.lit("malformed"))
        .when(invalid, F.lit("invalid"))
    )
    stages.append([reason.alias("reason")])

    status_text = F.concat(F.lit("status "), F.coalesce(F.col("status").cast("string"), F.lit("missing")),
                           F.when(F.col("error").isNotNull(), F.concat(F.lit(": "), F.col("error"))).otherwise(
                               F.lit("")))
    malformed_text = F.when(F.col("body").isNull(), F.lit("body is missing")).when(
        F.col("_doc").isNull(), F.lit("body is not valid JSON")
    ).otherwise(F.lit("body is not a JSON object"))
    invalid_texts = F.concat(
        F.array_compact(F.array(*array_problems)),
        F.when(has_elements, F.array_compact(F.array(*header_problems))).otherwise(F.array().cast("array<string>")),
        _element_problems(F.col("_elements"), attrs, lenient),
    )
    errors = (
        F.when(F.col("reason") == "status", F.array(status_text))
        .when(F.col("reason") == "malformed", F.array(malformed_text))
        .when(F.col("reason") == "invalid", invalid_texts)
    )
    stages.append([F.col("reason").isNull().alias("valid"), errors.alias("errors")])
    return stages


def elements_as(checked: DataFrame, ddl: str) -> Column:
    """All elements of a checked document's four arrays in order, read anew as structs ``ddl`` of VARIANTs.

    For attributes that the inventory doesn't read.
    """
    pieces = V.read_object(F.col("body"), f"struct<fields: {ARRAYS_TYPE.format(f'array<{ddl}>')}>")["fields"]
    return F.when(F.col("_doc").isNotNull(), F.concat(*[F.coalesce(F.try_variant_get(
        F.col("_doc"), f"$.fields.{a}", f"array<{ddl}>"), F.array()) for a in FIELD_ARRAYS])).otherwise(
        F.get(F.transform(F.array(pieces), lambda p: F.concat(*[F.coalesce(p[a], F.array()) for a in FIELD_ARRAYS])), 0))


def document_sizes(responses: DataFrame) -> DataFrame:
    """Size and completeness of every answered document, whatever its size and whether or not it is listed.

    ``response_id, model_name, explore_name, body_bytes, whole`` (exactly one JSON object) and
    ``field_elements``, the elements of its four field arrays, null if it isn't whole.  Copies
    of a response count once; they are told by their ids, so no body is shuffled.
    """
    read = V.read_object(F.col("body"), f"struct<fields: {ARRAYS_TYPE.format('array<string>')}>")
    sizes = F.transform(F.array(read), lambda d: F.when(d.isNotNull(), sum(
        (F.coalesce(F.array_size(d["fields"][a]), F.lit(0)) for a in FIELD_ARRAYS), F.lit(0)).cast("bigint")))
    answered = responses.where("status BETWEEN 200 AND 299 AND body IS NOT NULL").select(
        "response_id", "model_name", "explore_name", F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.get(sizes, 0).alias("field_elements"))
    return answered.dropDuplicates(["response_id"]).select(
        "response_id", "model_name", "explore_name", "body_bytes", F.col("field_elements").isNotNull().alias("whole"),
        "field_elements")


def validate_explores(checked: DataFrame) -> DataFrame:
    """One verdict per response: ``model_name, explore_name, response_id, valid, reason, errors``."""
    return checked.select("model_name", "explore_name", "response_id", "valid", "reason", "errors")


def quarantine_explores(checked: DataFrame) -> DataFrame:
    """Responses set aside whole, with status, reason and errors."""
    return keep(checked, ~F.col("valid"), "model_name", "explore_name", "response_id", "status", "reason", "errors")


def explore_headers(checked: DataFrame) -> DataFrame:
    """Each valid document's own attributes and the sizes of its field arrays."""
    h = F.col("_head")

    def text(key, default=""):
        out = F.try_variant_get(h[key], "$", "string")
        return F.coalesce(out, F.lit(default)) if default is not None else out

    return keep(
        checked,
        "valid",
        "model_name",
        "explore_name",
        text("name").alias("document_name"),
        text("model_name", None).alias("document_model_name"),
        text("project_name").alias("project_name"),
        text("label").alias("label"),
        text("description", None).alias("description"),
        text("group_label", None).alias("group_label"),
        F.coalesce(F.try_variant_get(h["hidden"], "$", "boolean"), F.lit(False)).alias("hidden"),
        text("connection_name").alias("connection_name"),
        text("view_name").alias("view_name"),
        *[F.coalesce(F.array_size(F.col(f"_arr_{a}")), F.lit(0)).cast("int").alias(f"{a[:-1]}_count") for a in FIELD_ARRAYS],
        F.coalesce(F.array_size(F.try_variant_get(h["joins"], "$", "array<variant>")), F.lit(0)).cast("int").alias(
            "join_count"),
    )
