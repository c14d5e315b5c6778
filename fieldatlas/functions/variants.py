"""Column expressions over VARIANT values parsed from explore documents.

Documents arrive as JSON text.  ``try_parse_json`` turns each one into a
VARIANT, which keeps the three states an attribute can be in apart:

* absent: ``variant_get`` returns SQL NULL;
* explicit JSON null: a variant null (``schema_of_variant`` is ``VOID``);
* present: a value whose JSON kind ``schema_of_variant`` reports.

The helpers here check an attribute's kind against the contract and turn it
into its output value with the contract's default.  They are built-in Spark
expressions, so they stay in the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldatlas.functions.contract import (
    BOOLEAN,
    INTEGER,
    OPTIONAL_STRING,
    STRING,
    STRING_LIST,
    Attribute,
)

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# Marks the end of a document that is read inside another one.  It is drawn anew in every
# process, so no text can hold it and close what surrounds it.
_END = uuid.uuid4().hex


def parse_single(text: str) -> Column:
    """Column ``text`` as a VARIANT if it is exactly one JSON value, else NULL.

    The parser stops after the first value, so the text is read as the first of two items of
    an array; anything after the value changes the items.  Also NULL for what a VARIANT can't
    hold: objects that repeat a key, and texts beyond about 100 MB.  See ``read_object``.
    """
    items = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(f',"{_END}"]')))
    alone = (F.try_variant_get(items, "$[1]", "string") == _END) & F.variant_get(items, "$[2]", "variant").isNull()
    return F.when(alone, F.variant_get(items, "$[0]", "variant"))


def read_object(text: Column, ddl: str) -> Column:
    """``text`` as the struct ``ddl`` if it is exactly one JSON object, else NULL.

    The text is read piece by piece into the struct's fields, so there is no limit to its size,
    and of a repeated key the last value counts.  A field is null if its value has another type.
    """
    read = F.from_json(F.concat(F.lit('{"doc":'), text, F.lit(f',"end":"{_END}"}}')), f"struct<doc:{ddl},`end`:string>")
    return F.get(F.transform(F.array(read), lambda r: F.when(r["end"] == _END, r["doc"])), 0)


def struct_of_variants(names) -> str:
    """DDL of a struct whose fields are VARIANTs, for one-pass attribute reads."""
    return "struct<" + ", ".join(f"`{n}`: variant" for n in names) + ">"


def kind(v: Column) -> Column:
    """JSON kind of a variant value: STRING, BOOLEAN, BIGINT, VOID, ARRAY<..>, OBJECT<..>."""
    return F.schema_of_variant(v)


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def kind_ok(v: Column, attr: Attribute, lenient: bool) -> Column:
    """True when the present value ``v`` has a kind the attribute accepts.

    ``v`` must not be SQL NULL (absent); callers test presence first so that
    the cheap test short-circuits the common case.
    """
    k = kind(v)
    if attr.kind == STRING:
        ok = k == "STRING"
    elif attr.kind == OPTIONAL_STRING:
        ok = k.isin("STRING", "VOID")
    elif attr.kind == BOOLEAN:
        ok = (k == "BOOLEAN") | ((k == "STRING") & F.lower(_text(v)).isin("true", "false"))
    elif attr.kind == INTEGER:
        digits = _text(v)
        ok = k.isin(*INTEGER_KINDS) | (
            (k == "STRING") & digits.rlike("^[0-9]+$") & F.try_variant_get(v, "$", "bigint").isNotNull()
        )
    elif attr.kind == STRING_LIST:
        items = F.try_variant_get(v, "$", "array<string>")
        ok = k.isin("ARRAY<STRING>", "ARRAY<VOID>") & (F.size(F.array_compact(items)) == F.size(items))
    else:
        raise ValueError(f"unknown kind {attr.kind}")
    if lenient and attr.kind != OPTIONAL_STRING:
        ok = ok | (k == "VOID")
    return ok


def is_bad(v: Column, attr: Attribute, lenient: bool) -> Column:
    """True when the attribute is present with a value the contract rejects."""
    return v.isNotNull() & ~kind_ok(v, attr, lenient)


def problem(v: Column, attr: Attribute, lenient: bool, where: Column | str) -> Column:
    """A readable error for a rejected attribute, else NULL."""
    prefix = F.lit(where) if isinstance(where, str) else where
    return F.when(
        is_bad(v, attr, lenient),
        F.concat(prefix, F.lit(f"{attr.api_name}: expected {attr.kind}, found "), kind(v)),
    )


def group_is_bad(values: list[Column], attr: Attribute, lenient: bool) -> Column:
    """True when any of ``values`` (attributes of one kind) is present and rejected.

    One lambda over an array of the values keeps the expression small however
    many attributes share the kind.
    """
    if len(values) == 1:
        return is_bad(values[0], attr, lenient)
    return F.exists(F.array(*values), lambda v: is_bad(v, attr, lenient))


def group_problems(named: list[tuple[str, Column]], attr: Attribute, lenient: bool, prefix: Column) -> Column:
    """Error texts for the rejected attributes among ``named`` (name, value) pairs."""
    pairs = F.array(*[F.struct(F.lit(n).alias("k"), v.alias("v")) for n, v in named])
    texts = F.transform(
        pairs,
        lambda p: F.when(
            is_bad(p["v"], attr, lenient),
            F.concat(prefix, p["k"], F.lit(f": expected {attr.kind}, found "), kind(p["v"])),
        ),
    )
    return F.array_compact(texts)


def value(v: Column, attr: Attribute) -> Column:
    """The output value of an attribute: the converted value, or its default.

    Absent keys take the default.  An explicit null takes it too for
    attributes whose default is not null, which is what lenient reading needs;
    in strict reading such documents never get here.
    """
    if attr.kind in (STRING, OPTIONAL_STRING):
        out = _text(v)
    elif attr.kind == BOOLEAN:
        out = F.try_variant_get(v, "$", "boolean")
    elif attr.kind == INTEGER:
        out = F.try_variant_get(v, "$", "bigint")
    elif attr.kind == STRING_LIST:
        out = F.try_variant_get(v, "$", "array<string>")
    else:
        raise ValueError(f"unknown kind {attr.kind}")
    if attr.kind == STRING_LIST:
        return F.coalesce(out, F.array().cast("array<string>"))
    if attr.default is None:
        return out
    return F.coalesce(out, F.lit(attr.default))
