"""The extraction job: listing and landed responses to a validated, enriched inventory.

Steps, in order:

1. check the output format, before any work;
2. build the work list from the listing and apply the model and explore
   filters, before any document is read;
3. pick the latest landed response per listed pair;
4. parse and check every document once, and stage both outcomes in one
   written table under the shared checkpoint folder: the unenriched field
   rows of valid explores and one reject row per explore set aside;
5. write the rejects to their own table;
6. compute seen-in over the staged rows (so counts cover only the chosen
   scope), stamp it on every row, and write the inventory, replacing the
   target.

Staging cuts the lineage: the rejects, the seen-in summary and the enriched
rows all read the staged table, so the JSON is parsed once and a lost
executor only costs a re-read of staged files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldatlas.functions.contract import INVENTORY_COLUMNS, INVENTORY_SCHEMA, REJECTS_SCHEMA
from fieldatlas.operators.documents import check_documents
from fieldatlas.operators.enrich import enrich_widely_seen, seen_in_summary
from fieldatlas.operators.flatten import field_rows, field_values, now_iso
from fieldatlas.session import scratch_dir
from fieldatlas.sinks.inventory import check_format, read_inventory, write_inventory
from fieldatlas.sources.listing import work_list
from fieldatlas.sources.responses import latest_responses

REJECT_COLUMNS = [f.name for f in REJECTS_SCHEMA.fields]
STAGED_SCHEMA = T.StructType(
    list(INVENTORY_SCHEMA.fields)
    + [T.StructField(f"_r_{f.name}", f.dataType, True) for f in REJECTS_SCHEMA.fields]
    + [T.StructField("_part", T.StringType(), True)]
)


@dataclass
class ExtractionOptions:
    """Scope and reading rules of one extraction."""

    model_filter: str | None = None
    explore_filter: str | None = None
    lenient: bool = False
    field_project: bool = False
    extracted_at: str | Column | None = None
    broadcast_rows: int | None = None


@dataclass
class Extraction:
    """What one run wrote: the inventory and the rejects, read back."""

    inventory: DataFrame
    rejects: DataFrame
    written: bool
    staging: str


def checked_latest(listing: DataFrame, responses: DataFrame, options: ExtractionOptions) -> DataFrame:
    """The latest response of every pair in scope, parsed and checked."""
    pairs = work_list(listing, options.model_filter, options.explore_filter)
    latest = latest_responses(responses, pairs, options.broadcast_rows)
    return check_documents(latest, lenient=options.lenient, field_project=options.field_project)


def unenriched_rows(listing: DataFrame, responses: DataFrame, options: ExtractionOptions) -> DataFrame:
    """Field rows of every valid document in scope, seen-in columns still zero."""
    checked = checked_latest(listing, responses, options)
    return field_rows(checked, options.extracted_at, field_project=options.field_project)


def stage(checked: DataFrame, options: ExtractionOptions, path: str, carry: tuple[str, ...] = (),
          mode: str = "errorifexists") -> None:
    """Write the field rows and the reject rows of one parse into ``path``, told apart by ``_part``.

    One outer explode gives every valid document's elements and exactly one
    element-less row per rejected document, so each body is parsed once.  Both kinds share their
    files: a folder for each would have every task sort its rows first.
    """
    extracted_at = options.extracted_at if options.extracted_at is not None else now_iso()
    items = checked.select(
        *carry, "model_name", "_head", "valid", *[F.col(c).alias(f"_r_{c}") for c in REJECT_COLUMNS],
        F.explode_outer(F.when(F.col("valid"), F.col("_elements"))).alias("_f"),
    ).where(F.col("_f").isNotNull() | ~F.col("valid"))
    values = field_values(items, extracted_at, options.field_project)
    is_reject = ~F.col("valid")
    staged = items.select(
        *carry,
        *[F.when(~is_reject, values[c]).alias(c) for c in INVENTORY_COLUMNS],
        *[F.when(is_reject, F.col(f"_r_{c}")).alias(f"_r_{c}") for c in REJECT_COLUMNS],
        F.when(is_reject, F.lit("reject")).otherwise(F.lit("field")).alias("_part"),
    )
    staged.write.mode(mode).parquet(path)


def read_staged(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The field rows and the reject rows that :func:`stage` wrote to ``path``."""
    staged = spark.read.schema(STAGED_SCHEMA).parquet(path)
    rejects = staged.where(F.col("_part") == "reject").select(*[F.col(f"_r_{c}").alias(c) for c in REJECT_COLUMNS])
    return staged.where(F.col("_part") == "field").select(*INVENTORY_COLUMNS), rejects


def extract_inventory(
    listing: DataFrame,
    responses: DataFrame,
    fmt: str,
    target: str,
    rejects_target: str,
    options: ExtractionOptions | None = None,
    partition_by_model: bool = False,
    staging: str | None = None,
    compression: str | None = None,
) -> Extraction:
    """Run one extraction and write its inventory and rejects.

    ``fmt`` is jsonl, csv, parquet or table (any case); ``target`` is a folder,
    or a table name for ``table``.  Rejects are written as Parquet to
    ``rejects_target``.  ``compression`` is the codec of the inventory's files.  ``staging`` defaults to a new folder under the
    session's checkpoint folder.
    """
    sink = check_format(fmt)
    options = options or ExtractionOptions()
    spark: SparkSession = listing.sparkSession
    staging = staging or scratch_dir(spark, "extraction-staging")
    stage(checked_latest(listing, responses, options), options, staging)

    fields, rejects = read_staged(spark, staging)
    rejects.write.mode("overwrite").parquet(rejects_target)

    summary_path = scratch_dir(spark, "seen-in")
    summary = seen_in_summary(fields)
    summary.write.parquet(summary_path)
    enriched = enrich_widely_seen(fields, spark.read.schema(summary.schema).parquet(summary_path),
                                  by="model_name" if partition_by_model else None)
    written = write_inventory(enriched, sink, target, partition_by_model=partition_by_model,
                              has_rows=not fields.isEmpty(), compression=compression)
    inventory = read_inventory(spark, sink, target) if written or sink not in ("parquet", "table") else (
        spark.createDataFrame([], INVENTORY_SCHEMA)
    )
    return Extraction(inventory=inventory, rejects=spark.read.schema(REJECTS_SCHEMA).parquet(rejects_target),
                      written=written, staging=staging)
