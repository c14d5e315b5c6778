"""Unnest valid explore documents into one inventory row per field element.

The explode carries the explore's own columns with each element, so no join
is needed to attribute a field to its explore.  Values are read with built-in
variant expressions inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions import variants as V
from fieldatlas.functions.contract import (
    EXPLORE_ATTRIBUTES,
    FIELD_ATTRIBUTES,
    FIELD_PROJECT,
    INVENTORY_COLUMNS,
    INVENTORY_SCHEMA,
    SCHEMA_VERSION,
)

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def now_iso() -> str:
    """Current UTC time as ISO 8601 text, the default extraction timestamp."""
    return datetime.now(timezone.utc).isoformat(timespec="microseconds")


def iso_utc(ts: Column, session_time_zone: str) -> Column:
    """Render a timestamp as ISO 8601 UTC text whatever the session time zone."""
    wall = F.convert_timezone(F.lit(session_time_zone), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.concat(F.date_format(wall, ISO_FORMAT), F.lit("+00:00"))


def stamp(extracted_at: str | Column | None) -> Column:
    """The extraction timestamp column: one value for the whole run."""
    if extracted_at is None:
        return F.lit(now_iso())
    if isinstance(extracted_at, Column):
        return extracted_at
    return F.lit(str(extracted_at))


_PREPARED: dict[tuple, dict[str, Column]] = {}


def _value_columns(key_context, field_project: bool) -> dict[str, Column]:
    """Output expressions of every contract column but ``extracted_at``, built once per context."""
    key = (key_context, field_project)
    if key in _PREPARED:
        return _PREPARED[key]
    head = F.col("_head")
    f = F.col("_f")
    explore_values = {a.column: V.value(head[a.api_name], a) for a in EXPLORE_ATTRIBUTES}
    field_values = {a.column: V.value(f[a.api_name], a) for a in FIELD_ATTRIBUTES}
    if field_project:
        explore_values["project_name"] = F.coalesce(
            V.value(f[FIELD_PROJECT.api_name], FIELD_PROJECT),
            V.value(head["project_name"], EXPLORE_ATTRIBUTES[1]),
        )
    empty = F.array().cast("array<string>")
    values = {
        **explore_values,
        "model_name": F.col("model_name"),
        **field_values,
        "seen_in_model_count": F.lit(0).cast("bigint"),
        "seen_in_explore_count": F.lit(0).cast("bigint"),
        "total_times_used": F.lit(0).cast("bigint"),
        "seen_models": empty,
        "seen_explores": empty,
        "schema_version": F.lit(SCHEMA_VERSION),
    }
    types = {fld.name: fld.dataType for fld in INVENTORY_SCHEMA.fields}
    _PREPARED[key] = {c: v.cast(types[c]).alias(c) for c, v in values.items()}
    return _PREPARED[key]


def field_rows(checked: DataFrame, extracted_at: str | Column | None = None,
               field_project: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Inventory rows, before enrichment, of the valid documents in ``checked``.

    ``checked`` comes from :func:`fieldatlas.operators.documents.check_documents`.
    ``model_name`` is the requested model, never the document's.  Seen-in
    columns are 0 and empty lists.  ``keep`` names extra input columns to carry
    in front of the contract columns (the streaming job keeps ``response_id``).
    """
    exploded = checked.select(
        *keep, "model_name", "_head", F.explode(F.when(F.col("valid"), F.col("_elements"))).alias("_f")
    )
    values = field_values(exploded, extracted_at, field_project)
    return exploded.select(*keep, *[values[c] for c in INVENTORY_COLUMNS])


def field_values(exploded: DataFrame, extracted_at: str | Column | None, field_project: bool) -> dict[str, Column]:
    """The 46 output expressions over rows holding ``model_name``, ``_head`` and one element ``_f``."""
    values = dict(_value_columns(id(exploded.sparkSession.sparkContext._jsc), field_project))
    values["extracted_at"] = stamp(extracted_at).cast("string").alias("extracted_at")
    return values
