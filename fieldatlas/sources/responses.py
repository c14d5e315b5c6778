"""Landed API responses and the choice of the one response that counts per pair.

The responses table is the largest input: bodies run to several MB.  Picking
the latest response per (model, explore) is therefore done in two passes:

1. a pass over the narrow key columns (pair, fetched_at, response_id, and the
   row's place in its file) finds the winning row per pair with a partially
   aggregated ``max``.  Exact duplicate landings share fetched_at and
   response_id, so the place in the file picks one copy;
2. the bodies are filtered by a semi-join with the winners on that place.
   When the work list is small enough (checked with a count), the winners are
   broadcast, so bodies that lose are dropped where they are read and no body
   is ever shuffled; beyond that size it is an ordinary shuffle join.

Inputs that are not files (no row positions) fall back to a semi-join on the
keys followed by removing duplicate landings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from fieldatlas.functions.contract import RESPONSES_SCHEMA
from fieldatlas.functions.sizing import fits

PAIR = ["model_name", "explore_name"]


def read_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed responses with an explicit schema."""
    return spark.read.schema(RESPONSES_SCHEMA).format(fmt).load(path)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Responses with exact duplicate landings (same response_id) counted once."""
    return responses.dropDuplicates(["response_id"])


def latest_response_ids(responses: DataFrame, pairs: DataFrame, small: bool = False) -> DataFrame:
    """``model_name, explore_name, response_id`` of the latest response per listed pair.

    Latest is the largest ``fetched_at``, ties broken by the larger
    ``response_id``.  Responses of unlisted pairs are ignored.  ``small``
    says the work list was counted and may be broadcast.
    """
    keys = responses.select(*PAIR, "fetched_at", "response_id")
    listed = keys.join(F.broadcast(pairs) if small else pairs, PAIR, "left_semi")
    return listed.groupBy(*PAIR).agg(F.max(F.struct("fetched_at", "response_id")).alias("_w")).select(
        *PAIR, F.col("_w.response_id").alias("response_id")
    )


def _has_row_positions(df: DataFrame) -> bool:
    try:
        df.select("_metadata.file_path", "_metadata.row_index").schema
        return True
    except AnalysisException:
        return False


def latest_responses(responses: DataFrame, pairs: DataFrame, broadcast_rows: int | None = None) -> DataFrame:
    """The one landed response per listed pair that counts: the latest.

    Pairs without responses are left out.  Columns are those of the responses
    table.
    """
    columns = [f.name for f in RESPONSES_SCHEMA.fields]
    small = fits(pairs, broadcast_rows)
    if not _has_row_positions(responses):
        winners = latest_response_ids(responses, pairs, small)
        keys = [*PAIR, "response_id"]
        chosen = responses.join(F.broadcast(winners) if small else winners, keys, "left_semi")
        return chosen.dropDuplicates(keys).select(*columns)

    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    keys = responses.select(*PAIR, "fetched_at", "response_id", *place)
    listed = keys.join(F.broadcast(pairs) if small else pairs, PAIR, "left_semi")
    winners = listed.groupBy(*PAIR).agg(
        F.max(F.struct("fetched_at", "response_id", "_file", "_row")).alias("_w")
    ).select("_w._file", "_w._row")
    # At most one winner per listed pair, so the work list's count bounds it.
    bodies = responses.select(*columns, *place)
    chosen = bodies.join(F.broadcast(winners) if small else winners, ["_file", "_row"], "left_semi").select(*columns)
    return balance(chosen, responses)


def balance(chosen: DataFrame, source: DataFrame) -> DataFrame:
    """Spread the chosen rows over all cores when the source scan has fewer splits than cores.

    A small file of compressed bodies expands into a lot of JSON to parse; on
    a cluster the scan yields many more splits than cores and this adds
    nothing.
    """
    cores = source.sparkSession.sparkContext.defaultParallelism
    if source.rdd.getNumPartitions() < cores:
        # Hash on the id rather than round robin: round robin sorts every row
        # (bodies included) first to stay deterministic on retry.
        return chosen.repartition(cores, "response_id")
    return chosen
