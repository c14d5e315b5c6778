"""How long requests took and how many were in flight, from the client's timing log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.ranking import running_total


def _timed(responses: DataFrame, timings: DataFrame, *columns) -> DataFrame:
    """One row per request with ``columns``, ``began`` (microseconds) and ``duration_ms``, null if not timed."""
    requests = responses.select("response_id", *columns).dropDuplicates(["response_id"])
    measured = timings.where(F.col("duration_ms").isNotNull()).select(
        "response_id", F.unix_micros("started_at").alias("began"), "duration_ms").dropDuplicates(["response_id"])
    return requests.join(measured, "response_id", "left")


def latency_per_run(responses: DataFrame, timings: DataFrame) -> DataFrame:
    """Typical and slowest requests of each run, summed request time, and the most requests in flight at once.

    ``median_ms`` and ``p95_ms`` are the smallest durations that half, or 95 %, of the run's
    timed requests don't exceed.  A request is in flight from its start up to but not including
    its end; the peak is found by sorting all starts and ends and adding them up.  A run's
    requests all end, so one running total over all runs serves each of them, and no task needs
    a whole run.
    """
    requests = _timed(responses, timings, "run_id")
    timed = requests.where("duration_ms IS NOT NULL")

    changes = timed.select("run_id", F.explode(F.array(
        F.struct(F.col("began").alias("at"), F.lit(1).alias("change")),
        F.struct((F.col("began") + 1000 * F.col("duration_ms")).alias("at"), F.lit(-1).alias("change")))).alias("e")).groupBy(
        "run_id", "e.at", "e.change").agg(F.sum("e.change").alias("n"))
    flying = running_total(changes, [F.col(c) for c in ("run_id", "at", "change")], F.col("n"), "before")
    peaks = flying.groupBy("run_id").agg(F.max(F.col("before") + F.col("n")).alias("peak"))

    counts = timed.groupBy("run_id", "duration_ms").agg(F.count("*").alias("n"))
    ranked = running_total(counts, [F.col("run_id"), F.col("duration_ms")], F.col("n"), "before")
    runs = ranked.groupBy("run_id").agg(F.min("before").alias("first"), F.sum("n").alias("timed"))
    within = F.col("before") + F.col("n") - F.col("first")
    quantiles = ranked.join(runs, "run_id").groupBy("run_id").agg(*[
        F.min(F.when(100 * within >= percent * F.col("timed"), F.col("duration_ms"))).alias(name)
        for percent, name in ((50, "median_ms"), (95, "p95_ms"))])

    totals = requests.groupBy("run_id").agg(
        F.count("*").alias("requests"), F.count("duration_ms").alias("timed_requests"), F.sum("duration_ms").alias("total_ms"),
        F.max("duration_ms").alias("max_ms"))
    return totals.join(quantiles, "run_id", "left").join(peaks, "run_id", "left").select(
        "run_id", "requests", "timed_requests", "total_ms", "median_ms", "p95_ms", "max_ms",
        F.greatest(F.coalesce("peak", F.lit(0)), F.lit(0)).cast("bigint").alias("peak_in_flight"))


def latency_per_explore(responses: DataFrame, timings: DataFrame) -> DataFrame:
    """How long each requested explore took over all runs, with the size of its largest answer."""
    requests = _timed(responses, timings, "model_name", "explore_name", F.octet_length("body").cast("bigint").alias("bytes"))
    return requests.groupBy("model_name", "explore_name").agg(
        F.count("*").alias("requests"), F.count("duration_ms").alias("timed_requests"), F.avg("duration_ms").alias("average_ms"),
        F.max("duration_ms").alias("max_ms"), F.max("bytes").alias("largest_body_bytes"))
