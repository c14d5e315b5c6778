"""Structured Streaming jobs over the landing folder of API responses.

Responses are read as a file stream with an explicit schema; the listing is a
static table joined to every micro-batch.  Progress lives in the query's
checkpoint folder, so a restart after a stop neither repeats nor loses work:

* :func:`stream_fields` appends field rows and quarantined responses.  Exact
  duplicate landings are dropped by ``response_id``, against the ids of earlier
  batches kept beside the output; bodies are not shuffled for it.  Every other
  response counts, and rows from a response never change once written.  Each micro-batch writes into its own folder
  (``batch=<id>``), replaced if the batch runs again, which makes the write
  idempotent.
* :func:`stream_seen_in` keeps, per listed pair, only the latest response
  in streaming state (late, older landings never replace a newer one) and
  rewrites the seen-in summary after every micro-batch.
* :func:`stream_fetch_progress` keeps per-(run, pair) counts in streaming
  state and rolls them up per run after every micro-batch.

Seen-in cannot be stamped on rows as they arrive (a new explore changes the
values of rows already written), so the field stream stays unenriched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldatlas.functions import variants as V
from fieldatlas.functions.contract import EXPLORE_ATTRIBUTES, FIELD_ATTRIBUTES, INVENTORY_COLUMNS, RESPONSES_SCHEMA
from fieldatlas.functions.sizing import fits
from fieldatlas.operators.documents import check_documents
from fieldatlas.operators.enrich import seen_in_summary
from fieldatlas.operators.flatten import now_iso
from fieldatlas.operators.runs import response_keys, rollup_runs, run_pair_counts
from fieldatlas.plans.extraction import STAGED_SCHEMA, ExtractionOptions, stage
from fieldatlas.sinks.versions import drop_version, latest_version
from fieldatlas.sources.listing import work_list

PAIR = ["model_name", "explore_name"]
SEEN = "_seen"  # Spark's readers skip folders with such names
QUARANTINE_COLUMNS = ["response_id", "model_name", "explore_name", "status", "reason"]


def read_response_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses as a stream; ``file_glob`` picks files within ``folder``."""
    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def response_stream_at(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses at ``path`` as a stream: a folder of files, or one file.

    A file stream watches a folder, so a single file is read as its folder with
    a filter on the file's name.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return read_response_stream(spark, hpath.getParent().toString(), hpath.getName(), max_files_per_trigger)
    return read_response_stream(spark, path, None, max_files_per_trigger)


def _listed(stream: DataFrame, listing: DataFrame) -> DataFrame:
    pairs = work_list(listing)
    return stream.join(F.broadcast(pairs) if fits(pairs) else pairs, PAIR, "left_semi")


def stream_fields(spark: SparkSession, listing: DataFrame, responses: DataFrame, sink: str, checkpoint: str,
                  available_now: bool = True):
    """Start the field-row stream; returns the streaming query.

    ``sink`` receives ``batch=<id>`` folders in the staged
    layout (see :func:`read_streamed_fields` and :func:`read_streamed_quarantine`).
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    listed = _listed(responses.select("*", *place), listing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("response_id").agg(F.min(F.struct("_file", "_row")).alias("_first"))
        earlier = _seen_ids(spark, sink, batch_id)
        if earlier is not None:
            first = first.join(earlier, "response_id", "left_anti")
        seen = f"{sink}/{SEEN}/batch={batch_id}"
        first.write.mode("overwrite").parquet(seen)
        new = spark.read.parquet(seen).select("_first.*")
        once = batch.join(F.broadcast(new) if fits(new) else new, ["_file", "_row"], "left_semi").drop("_file", "_row")
        stage(check_documents(once), ExtractionOptions(extracted_at=now_iso()), f"{sink}/batch={batch_id}",
              carry=("response_id",), mode="overwrite")

    writer = listed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _seen_ids(spark: SparkSession, sink: str, batch_id: int) -> DataFrame | None:
    """The ids of the responses that batches before ``batch_id`` have written."""
    if not batch_id:
        return None
    seen = spark.read.schema("response_id bigint, batch bigint").option("basePath", f"{sink}/{SEEN}").parquet(f"{sink}/{SEEN}/batch=*")
    return seen.where(F.col("batch") < batch_id).select("response_id")


def _keep_newest(spark: SparkSession, roots: list[str], written: list[int], batch_id: int) -> None:
    """Drops what this run has written before its last two batches; readers may still be at the last but one."""
    written.append(batch_id)
    while len(written) > 2:
        old = written.pop(0)
        for root in roots:
            drop_version(spark, root, old)


def _staged(spark: SparkSession, sink: str) -> DataFrame:
    schema = T.StructType([T.StructField("response_id", T.LongType(), True), *STAGED_SCHEMA.fields,
                           T.StructField("batch", T.LongType(), True)])
    return spark.read.schema(schema).option("basePath", sink).parquet(sink)


def read_streamed_fields(spark: SparkSession, sink: str) -> DataFrame:
    """``response_id`` and the 46 contract columns of every row the stream wrote."""
    return _staged(spark, sink).where(F.col("_part") == "field").select("response_id", *INVENTORY_COLUMNS)


def read_streamed_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    """One row per quarantined response the stream wrote."""
    return _staged(spark, sink).where(F.col("_part") == "reject").select(
        *[F.col(f"_r_{c}").alias(c) for c in QUARANTINE_COLUMNS]
    )


def _contributions() -> Column:
    """Per checked response: ``array<struct<explore_name, field_name, times_used>>`` of its field rows.

    Built with ``transform`` over the elements, so one response stays one row;
    an invalid response contributes an empty array, which still shadows an
    older valid one of the same pair.
    """
    by_column = {a.column: a for a in FIELD_ATTRIBUTES}
    name, used = by_column["field_name"], by_column["times_used"]
    explore = next(a for a in EXPLORE_ATTRIBUTES if a.column == "explore_name")
    doc_explore = V.value(F.col("_head")[explore.api_name], explore).cast("string")

    def row(e: Column) -> Column:
        return F.struct(doc_explore.alias("explore_name"),
                        V.value(e[name.api_name], name).cast("string").alias("field_name"),
                        V.value(e[used.api_name], used).cast("bigint").alias("times_used"))

    empty = F.array().cast("array<struct<explore_name:string,field_name:string,times_used:bigint>>")
    return F.when(F.col("valid"), F.transform("_elements", row)).otherwise(empty)


def stream_seen_in(spark: SparkSession, listing: DataFrame, responses: DataFrame, sink: str, checkpoint: str,
                   available_now: bool = True):
    """Start the stream that keeps the seen-in summary current; returns the streaming query.

    A streaming aggregation keeps, per listed pair, the largest
    ``(fetched_at, response_id)`` with that response's field contributions,
    so a late, older response never replaces a newer one and copies of one
    response change nothing.  The state lives in the checkpoint.  In complete
    mode every micro-batch receives the whole per-pair table: it is written to
    ``sink/pairs/v=<id>`` and the summary built from it to
    ``sink/summary/v=<id>``; a batch that runs again rewrites both.
    """
    checked = check_documents(_listed(responses, listing))
    latest = checked.select(
        *PAIR, F.struct("fetched_at", "response_id", _contributions().alias("fields")).alias("_v")
    ).groupBy(*PAIR).agg(F.max("_v").alias("latest"))
    written: list[int] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        pairs_path = f"{sink}/pairs/v={batch_id}"
        batch.write.mode("overwrite").parquet(pairs_path)
        rows = spark.read.parquet(pairs_path).select(F.col("model_name"), F.explode("latest.fields").alias("f"))
        contributions = rows.select("model_name", "f.explore_name", "f.field_name", "f.times_used")
        seen_in_summary(contributions).write.mode("overwrite").parquet(f"{sink}/summary/v={batch_id}")
        _keep_newest(spark, [f"{sink}/pairs", f"{sink}/summary"], written, batch_id)

    writer = (latest.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


SUMMARY_SCHEMA = T.StructType([
    T.StructField("field_name", T.StringType(), True),
    T.StructField("seen_in_model_count", T.LongType(), True),
    T.StructField("seen_in_explore_count", T.LongType(), True),
    T.StructField("total_times_used", T.LongType(), True),
    T.StructField("seen_models", T.ArrayType(T.StringType(), True), True),
    T.StructField("seen_explores", T.ArrayType(T.StringType(), True), True),
])


def read_streamed_seen_in(spark: SparkSession, sink: str) -> DataFrame:
    """The seen-in summary after the newest completed micro-batch."""
    version = latest_version(spark, f"{sink}/summary")
    if version is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{sink}/summary/v={version}")


def stream_fetch_progress(spark: SparkSession, responses: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = True):
    """Start the per-run progress stream; returns the streaming query.

    Counts per (run, pair) live in streaming state after the duplicate
    landings are dropped.  Each micro-batch receives the whole per-(run, pair)
    table, writes it to ``sink/pairs/v=<id>`` and its per-run roll-up to
    ``sink/runs/v=<id>``; the roll-up reads the written table, so it never
    re-runs the stateful plan.
    """
    per_pair = run_pair_counts(response_keys(responses))
    written: list[int] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        pairs_path = f"{sink}/pairs/v={batch_id}"
        batch.write.mode("overwrite").parquet(pairs_path)
        rollup_runs(spark.read.parquet(pairs_path)).write.mode("overwrite").parquet(f"{sink}/runs/v={batch_id}")
        _keep_newest(spark, [f"{sink}/pairs", f"{sink}/runs"], written, batch_id)

    writer = (per_pair.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


PROGRESS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), True),
    T.StructField("requests", T.LongType(), True),
    T.StructField("pairs", T.LongType(), True),
    T.StructField("ok", T.LongType(), True),
    T.StructField("not_found", T.LongType(), True),
    T.StructField("other_failed", T.LongType(), True),
    T.StructField("repeated_pairs", T.LongType(), True),
    T.StructField("first_fetched_at", T.TimestampType(), True),
    T.StructField("last_fetched_at", T.TimestampType(), True),
])


def read_fetch_progress(spark: SparkSession, sink: str) -> DataFrame:
    """The per-run counts after the newest completed micro-batch."""
    version = latest_version(spark, f"{sink}/runs")
    if version is None:
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).parquet(f"{sink}/runs/v={version}")
