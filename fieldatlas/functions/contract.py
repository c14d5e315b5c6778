"""The output contract of the field inventory and the input schemas.

One row of the inventory describes one field (dimension, measure, filter or
parameter) of one explore of one model.  Its grain is
``(project_name, model_name, explore_name, field_name)``.

Everything that depends on the column layout is generated from the specs in
this module: the Spark schema, the default applied to an absent attribute, the
kind an attribute must have to pass validation, and the mapping from API
attribute names to output columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

SCHEMA_VERSION = "1.1.0"

GRAIN = ["project_name", "model_name", "explore_name", "field_name"]

# Kinds an attribute of a document may have.
STRING = "string"  # a JSON string; absent gives ''
OPTIONAL_STRING = "optional_string"  # a JSON string or null; absent gives null
BOOLEAN = "boolean"  # true/false, or the strings 'true'/'false' in any case
INTEGER = "integer"  # a JSON integer or a string of digits
STRING_LIST = "string_list"  # an array of JSON strings


@dataclass(frozen=True)
class Attribute:
    """One attribute read from an explore document or a field element."""

    api_name: str
    column: str
    kind: str
    default: object = None
    null_default: bool = False  # an explicit null also takes the default


# The 30 attributes read from each field element, in output order.
FIELD_ATTRIBUTES: tuple[Attribute, ...] = (
    Attribute("name", "field_name", STRING, ""),
    Attribute("category", "category", STRING, ""),
    Attribute("type", "field_type", STRING, ""),
    Attribute("is_numeric", "is_numeric", BOOLEAN, False),
    Attribute("is_timeframe", "is_timeframe", BOOLEAN, False),
    Attribute("is_fiscal", "is_fiscal", BOOLEAN, False),
    Attribute("is_filter", "is_filter", BOOLEAN, False),
    Attribute("dynamic", "dynamic", BOOLEAN, False),
    Attribute("label", "label", STRING, ""),
    Attribute("label_short", "label_short", STRING, ""),
    Attribute("description", "description", STRING, ""),
    Attribute("view", "view_name", STRING, ""),
    Attribute("view_label", "view_label", STRING, ""),
    Attribute("original_view", "original_view", STRING, ""),
    Attribute("field_group_label", "group_label", OPTIONAL_STRING, "", null_default=True),
    Attribute("hidden", "hidden", BOOLEAN, False),
    Attribute("sql", "sql", OPTIONAL_STRING, None),
    Attribute("source_file", "source_file", STRING, ""),
    Attribute("source_file_path", "source_file_path", STRING, ""),
    Attribute("dimension_group", "dimension_group", OPTIONAL_STRING, None),
    Attribute("scope", "scope", STRING, ""),
    Attribute("primary_key", "primary_key", BOOLEAN, False),
    Attribute("value_format", "value_format", OPTIONAL_STRING, None),
    Attribute("value_format_name", "value_format_name", OPTIONAL_STRING, None),
    Attribute("sortable", "sortable", BOOLEAN, True),
    Attribute("can_filter", "can_filter", BOOLEAN, True),
    Attribute("suggest_dimension", "suggest_dimension", STRING, ""),
    Attribute("suggest_explore", "suggest_explore", STRING, ""),
    Attribute("tags", "tags", STRING_LIST, ()),
    Attribute("times_used", "times_used", INTEGER, 0),
)

# A field may name its own project; only the field-project mode reads it.
FIELD_PROJECT = Attribute("project_name", "project_name", OPTIONAL_STRING, None)

# Attributes of the explore document copied onto each of its fields.
EXPLORE_ATTRIBUTES: tuple[Attribute, ...] = (
    Attribute("name", "explore_name", STRING, ""),
    Attribute("project_name", "project_name", STRING, ""),
    Attribute("label", "explore_label", STRING, ""),
    Attribute("description", "explore_description", OPTIONAL_STRING, None),
    Attribute("group_label", "explore_group_label", OPTIONAL_STRING, None),
    Attribute("hidden", "explore_hidden", BOOLEAN, False),
    Attribute("connection_name", "explore_connection", STRING, ""),
    Attribute("view_name", "explore_view_name", STRING, ""),
)

# Document attributes that must be present with the right kind, or absent,
# whenever the document has at least one field.
CHECKED_EXPLORE_ATTRIBUTES = ("name", "project_name", "label", "connection_name", "view_name", "hidden")

# The four arrays of ``fields``, in the order their rows are emitted.
FIELD_ARRAYS = ("dimensions", "measures", "filters", "parameters")

SEEN_IN_COLUMNS = (
    "seen_in_model_count",
    "seen_in_explore_count",
    "total_times_used",
    "seen_models",
    "seen_explores",
)

_SPARK_TYPES = {
    STRING: T.StringType(),
    OPTIONAL_STRING: T.StringType(),
    BOOLEAN: T.BooleanType(),
    INTEGER: T.LongType(),
    STRING_LIST: T.ArrayType(T.StringType(), True),
}


def _field(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


def _explore_field(column: str) -> T.StructField:
    attr = next(a for a in EXPLORE_ATTRIBUTES if a.column == column)
    return _field(column, _SPARK_TYPES[attr.kind])


def _field_field(column: str) -> T.StructField:
    attr = next(a for a in FIELD_ATTRIBUTES if a.column == column)
    return _field(column, _SPARK_TYPES[attr.kind])


# The 46 inventory columns, in contract order.
INVENTORY_SCHEMA = T.StructType(
    [
        _explore_field("project_name"),
        _field("model_name", T.StringType()),
        _explore_field("explore_name"),
        *[_field_field(a.column) for a in FIELD_ATTRIBUTES],
        _field("seen_in_model_count", T.LongType()),
        _field("seen_in_explore_count", T.LongType()),
        _field("total_times_used", T.LongType()),
        _field("seen_models", T.ArrayType(T.StringType(), True)),
        _field("seen_explores", T.ArrayType(T.StringType(), True)),
        *[
            _explore_field(c)
            for c in (
                "explore_label",
                "explore_description",
                "explore_group_label",
                "explore_hidden",
                "explore_connection",
                "explore_view_name",
            )
        ],
        _field("extracted_at", T.StringType()),
        _field("schema_version", T.StringType()),
    ]
)

INVENTORY_COLUMNS = [f.name for f in INVENTORY_SCHEMA.fields]
LIST_COLUMNS = [f.name for f in INVENTORY_SCHEMA.fields if isinstance(f.dataType, T.ArrayType)]

# Input tables.
MODEL_LISTING_SCHEMA = T.StructType(
    [
        _field("name", T.StringType()),
        _field("project_name", T.StringType()),
        _field("label", T.StringType()),
        _field(
            "explores",
            T.ArrayType(
                T.StructType(
                    [
                        _field("name", T.StringType()),
                        _field("label", T.StringType()),
                        _field("hidden", T.BooleanType()),
                        _field("group_label", T.StringType()),
                    ]
                ),
                True,
            ),
        ),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        _field("response_id", T.LongType()),
        _field("run_id", T.StringType()),
        _field("model_name", T.StringType()),
        _field("explore_name", T.StringType()),
        _field("status", T.IntegerType()),
        _field("body", T.StringType()),
        _field("error", T.StringType()),
        _field("fetched_at", T.TimestampType()),
    ]
)

REQUEST_TIMINGS_SCHEMA = T.StructType(
    [
        _field("response_id", T.LongType()),
        _field("started_at", T.TimestampType()),
        _field("duration_ms", T.LongType()),
    ]
)

STORED_FIELDS_SCHEMA = T.StructType(
    [
        *[_field(c, T.StringType()) for c in GRAIN],
        _field("category", T.StringType()),
        _field("field_type", T.StringType()),
        _field("view_name", T.StringType()),
        _field("original_view", T.StringType()),
        _field("hidden", T.BooleanType()),
        _field("primary_key", T.BooleanType()),
        _field("dimension_group", T.StringType()),
        _field("times_used", T.LongType()),
        _field("label", T.StringType()),
        _field("description", T.StringType()),
        _field("tags", T.ArrayType(T.StringType(), True)),
        _field("extracted_at", T.StringType()),
        _field("schema_version", T.StringType()),
    ]
)

LEGACY_FIELDS_SCHEMA = T.StructType([_field(c, T.StringType()) for c in GRAIN])

API_SPECS_SCHEMA = T.StructType(
    [
        _field("snapshot_id", T.StringType()),
        _field("taken_at", T.TimestampType()),
        _field("api_version", T.StringType()),
        _field("spec_json", T.StringType()),
    ]
)

REJECTS_SCHEMA = T.StructType(
    [
        _field("model_name", T.StringType()),
        _field("explore_name", T.StringType()),
        _field("response_id", T.LongType()),
        _field("status", T.IntegerType()),
        _field("reason", T.StringType()),
        _field("errors", T.ArrayType(T.StringType(), True)),
    ]
)
