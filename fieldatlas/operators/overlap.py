"""Explores that add no field of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.frames import staged


def covered_explores(fields: DataFrame) -> DataFrame:
    """Explores whose fields another explore of the project has too, with the smallest explore that does.

    Explores with equal fields are compared once.  An explore can only be covered by explores
    that have its rarest field, so it is compared with those alone and never with all of its project.
    """
    own = ["project_name", "model_name", "explore_name"]
    explores = staged(fields.groupBy(*own).agg(
        F.sort_array(F.collect_set("field_name")).alias("names"), F.sum("times_used").alias("total_times_used")).withColumn(
        "alike", F.sha2(F.to_json("names"), 256)), "explores")
    group, member = ["project_name", "alike"], F.struct("model_name", "explore_name")
    first = explores.groupBy(*group).agg(F.count("*").alias("members"), F.min(member).alias("first"),
                                         F.any_value("names").alias("names"))
    second = explores.join(first.select(*group, "first"), group).where(member != F.col("first")).groupBy(*group).agg(
        F.min(member).alias("second"))
    sets = staged(first.join(second, group, "left").withColumn("size", F.size("names").cast("bigint")), "field-sets")

    fields_of = sets.select(*group, "size", F.explode("names").alias("name"))
    spread = fields_of.groupBy("project_name", "name").agg(F.count("*").alias("n"))
    rarest = fields_of.join(spread, ["project_name", "name"]).groupBy(*group, "size").agg(F.min(F.struct("n", "name"))["name"].alias("name"))
    wider = fields_of.select("project_name", "name", F.col("alike").alias("wider"), F.col("size").alias("wider_size"))
    pairs = rarest.join(wider, ["project_name", "name"]).where("wider_size > size").select(*group, "wider")
    others = sets.select("project_name", F.col("alike").alias("wider"), F.col("names").alias("wider_names"), "members",
                         F.struct("size", "first").alias("closest"))
    covers = pairs.join(sets.select(*group, "names"), group).join(others, ["project_name", "wider"]).where(
        F.size(F.array_except("names", "wider_names")) == 0).groupBy(*group).agg(
        F.sum("members").alias("wider"), F.min("closest")["first"].alias("closest"))

    equal = F.col("members") - 1
    twin = F.when(member == F.col("first"), F.col("second")).otherwise(F.col("first"))
    found = explores.drop("names").join(sets.drop("names"), group).join(covers, group, "left").select(
        *own, F.col("size").alias("field_count"), "total_times_used",
        (equal + F.coalesce("wider", F.lit(0))).alias("covering_explores"), equal.alias("equal_explores"),
        F.when(equal > 0, twin).otherwise(F.col("closest")).alias("closest"))
    return found.where("covering_explores > 0").select(
        *[c for c in found.columns if c != "closest"], F.col("closest.model_name").alias("closest_model_name"),
        F.col("closest.explore_name").alias("closest_explore_name"))
