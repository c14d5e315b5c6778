"""What fields depend on: database columns, and other fields of their explore.

A field's SQL reads a column of its view as ``${TABLE}.column`` and another field as
``${view.field}``, or ``${field}`` within its own view.  References form a graph, in which
dependencies are followed level by level: each level joins what was newly reached with the
references and is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions import variants as V
from fieldatlas.functions.frames import staged
from fieldatlas.operators.documents import elements_as
from fieldatlas.operators.enrich import explore_key
from fieldatlas.operators.flatten import field_values

COLUMN = r'\$\{TABLE\}\.([A-Za-z0-9_]+|"[^"]+"|`[^`]+`)'
REFERENCE = r"\$\{([^{}]+)\}"


def columns_read(sql: Column) -> Column:
    """The distinct columns of its own view that a field's SQL reads."""
    names = F.regexp_extract_all(sql, F.lit(COLUMN), 1)
    return F.array_distinct(F.transform(names, lambda c: F.regexp_replace(c, '^["`]|["`]$', "")))


def fields_named(sql: Column, view: Column | None = None) -> Column:
    """The full names of the fields that SQL refers to; short names belong to ``view``, or count as none."""
    names = F.filter(F.regexp_extract_all(sql, F.lit(REFERENCE), 1), lambda n: n != "TABLE")
    if view is None:
        return F.array_distinct(F.filter(names, lambda n: F.contains(n, F.lit("."))))
    return F.array_distinct(F.transform(names, lambda n: F.when(F.contains(n, F.lit(".")), n).otherwise(
        F.concat(view, F.lit("."), n))))


def reached(start: DataFrame, edges: DataFrame) -> DataFrame:
    """``start`` and every row it leads to: along ``edges`` (node, next), all columns but ``node`` stay."""
    edges, level = staged(edges.where("node != next").distinct(), "edges"), staged(start.distinct(), "reached")
    found = level
    while not level.isEmpty():
        onward = level.join(edges, "node").drop("node").withColumnRenamed("next", "node").select(*start.columns).distinct()
        level = staged(onward.join(found, start.columns, "left_anti"), "reached")
        found = found.unionAll(level)
    return found


def column_impact(fields: DataFrame) -> DataFrame:
    """Per database column: the fields and explores that depend on it, directly or through other fields, and their usage.

    ``fields`` are field rows with their document's ``response_id``.  A column belongs to the
    view that defines the field reading it.  Rows that repeat a name all count.
    """
    rows = staged(fields.select(
        "response_id", "explore_connection", "project_name", "model_name", "explore_name", "field_name", "times_used",
        F.transform(columns_read(F.col("sql")), lambda c: F.struct(F.col("original_view"), c.alias("column_name"))).alias("reads"),
        fields_named(F.col("sql"), F.col("view_name")).alias("refers"), F.monotonically_increasing_id().alias("row")), "fields")

    def node(name):
        return F.struct("response_id", F.col(name).alias("name"))

    direct = rows.select("row", node("field_name").alias("node"), F.explode("reads").alias("read"))
    references = rows.select("row", "response_id", "field_name", F.explode("refers").alias("name")).select(
        "row", node("name").alias("node"), node("field_name").alias("next"))
    by_name = reached(direct.select("node", "read"), references.select("node", "next"))
    through = references.join(by_name, "node").select("row", "read", F.lit(False).alias("direct"))
    depends = direct.select("row", "read", F.lit(True).alias("direct")).unionAll(through).groupBy("row", "read").agg(
        F.bool_or("direct").alias("direct"))
    field = F.struct("model_name", "explore_name", "field_name")
    return depends.join(rows, "row").groupBy("explore_connection", "project_name", "read").agg(
        F.count_distinct(F.when(F.col("direct"), field)).alias("direct_fields"),
        F.count_distinct(field).alias("dependent_fields"), F.count_distinct(explore_key()).alias("explore_count"),
        F.sum("times_used").alias("total_times_used")).select(
        "explore_connection", "project_name", "read.*", "direct_fields", "dependent_fields", "explore_count", "total_times_used")


def removable_fields(checked: DataFrame) -> DataFrame:
    """Field definitions that nothing needs: ``project_name, original_view, short_name, explore_count``.

    A definition is shared by all explores that expose its view.  It is needed if one of its
    fields is used, is a primary key or joins explores, or if a needed field refers to it in
    SQL, as a filter or for suggestions.  Unused definitions that only need each other go too.
    """
    def texts(values, path):
        return F.array_compact(F.transform(F.coalesce(F.try_variant_get(values, "$", "array<variant>"), F.array()),
                                           lambda v: F.try_variant_get(v, path, "string")))

    more = elements_as(checked, V.struct_of_variants(["filters"]))
    joined = F.flatten(F.transform(texts(F.col("_head.joins"), "$.sql_on"), lambda sql: fields_named(sql)))
    both = F.zip_with("_elements", more, lambda f, m: F.struct(f.alias("f"), m["filters"].alias("filters")))
    elements = checked.select("response_id", "model_name", "_head", F.when(F.col("valid"), joined).alias("joined"),
                              F.explode(F.when(F.col("valid"), both)).alias("e")).select(
        "response_id", "model_name", "_head", "joined", F.col("e.f").alias("_f"), F.col("e.filters").alias("filters"))
    values = field_values(elements, "", field_project=False)
    read = elements.select("response_id", "joined", texts(F.col("filters"), "$.field").alias("filtered"), *[values[c] for c in (
        "project_name", "model_name", "explore_name", "field_name", "view_name", "original_view", "dynamic", "times_used",
        "primary_key", "sql", "suggest_dimension")])
    defined = ~F.col("dynamic") & F.contains("field_name", F.lit(".")) & (F.col("original_view") != "")
    rows = staged(read.select(
        "response_id", "project_name", "model_name", "explore_name", "field_name", "original_view", defined.alias("defined"),
        F.expr("substring(field_name, instr(field_name, '.') + 1)").alias("short_name"),
        ((F.col("times_used") > 0) | F.col("primary_key") | F.array_contains("joined", F.col("field_name"))).alias("needed"),
        F.concat(F.coalesce(fields_named(F.col("sql"), F.col("view_name")), F.array()), "filtered", F.array("suggest_dimension")).alias(
            "refers"), F.monotonically_increasing_id().alias("row")), "fields")
    # Fields without a definition stand for themselves.
    none = F.lit("")
    rows = rows.withColumn("node", F.when(F.col("defined"), F.struct(
        "project_name", "original_view", "short_name", F.lit(-1).cast("bigint").alias("row"))).otherwise(F.struct(
            none.alias("project_name"), none.alias("original_view"), none.alias("short_name"), "row")))
    references = rows.select("response_id", "node", F.explode(F.array_distinct("refers")).alias("field_name"))
    edges = references.join(rows.select("response_id", "field_name", F.col("node").alias("next")), ["response_id", "field_name"])
    needed = reached(rows.where("needed").select("node"), edges.select("node", "next"))
    return rows.where("defined").join(needed, "node", "left_anti").groupBy("project_name", "original_view", "short_name").agg(
        F.count_distinct(explore_key()).alias("explore_count"))
