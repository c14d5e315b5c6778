"""Check a stored inventory against fresh rows, and find listed explores without rows.

``verify_inventory`` compares the two sides on the grain.  Both sides are
first aggregated per grain (partial aggregation, so a repeated grain never
piles up in one task); the full outer join then runs on those one-row-per-
grain tables, which share their partitioning, so the join adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.contract import GRAIN
from fieldatlas.functions.frames import keep
from fieldatlas.operators.flatten import field_rows

PAIR = ["model_name", "explore_name"]

# Columns compared by default: the critical, run-independent ones.
COMPARED_COLUMNS = (
    "category",
    "field_type",
    "view_name",
    "original_view",
    "hidden",
    "primary_key",
    "dimension_group",
    "times_used",
)


def _per_grain(df: DataFrame, columns) -> DataFrame:
    return df.groupBy(*GRAIN).agg(
        F.count("*").cast("bigint").alias("n"),
        F.struct(*[F.first(c, ignorenulls=False).alias(c) for c in columns]).alias("v"),
    )


def verify_inventory(stored: DataFrame, fresh: DataFrame, columns=COMPARED_COLUMNS) -> DataFrame:
    """Differences between ``stored`` and ``fresh`` rows, one row per finding.

    Only explores present in ``fresh`` are compared.  Kinds: ``duplicate_stored``
    and ``duplicate_fresh`` (the grain repeats on that side; ``stored`` and
    ``fresh`` hold both sides' counts), ``missing`` (fresh only), ``extra``
    (stored only) and ``mismatch`` (one row per differing column, compared
    null-safe, values rendered as text).
    """
    compared = fresh.select(*PAIR).distinct()
    return differences(stored.join(compared, PAIR, "left_semi"), fresh, columns)


def verify_explore(stored: DataFrame, checked: DataFrame, model: str, explore: str,
                   columns=COMPARED_COLUMNS) -> DataFrame:
    """Differences between the ``stored`` rows of one explore and its latest document.

    ``checked`` holds that document (see :func:`fieldatlas.operators.documents.check_documents`).
    Findings are those of :func:`verify_inventory`, also if one side has no rows; no findings
    mean that the stored explore is right.  Without a valid document the only row has kind
    ``no_document``.
    """
    own = stored.where((F.col("model_name") == F.lit(model)) & (F.col("explore_name") == F.lit(explore)))
    found = differences(own, field_rows(checked), columns)
    if checked.where("valid").isEmpty():
        missing = {"model_name": F.lit(model), "explore_name": F.lit(explore), "kind": F.lit("no_document")}
        return checked.sparkSession.range(1).select(
            *[missing.get(c, F.lit(None).cast("string")).alias(c) for c in found.columns])
    return found


def differences(stored: DataFrame, fresh: DataFrame, columns=COMPARED_COLUMNS) -> DataFrame:
    """All findings of :func:`verify_inventory`, for every explore of either side."""
    s = _per_grain(stored, columns).alias("s")
    f = _per_grain(fresh, columns).alias("f")
    j = s.join(f, GRAIN, "full_outer")
    ns = F.coalesce(F.col("s.n"), F.lit(0))
    nf = F.coalesce(F.col("f.n"), F.lit(0))
    null = F.lit(None).cast("string")

    def finding(kind, column=null, stored_text=null, fresh_text=null):
        return F.struct(F.lit(kind).alias("kind"), column.alias("column_name"), stored_text.alias("stored"),
                        fresh_text.alias("fresh"))

    duplicated = (ns > 1) | (nf > 1)
    mismatches = [
        F.when(~F.col(f"s.v.{c}").eqNullSafe(F.col(f"f.v.{c}")),
               finding("mismatch", F.lit(c), F.col(f"s.v.{c}").cast("string"), F.col(f"f.v.{c}").cast("string")))
        for c in columns
    ]
    findings = (
        F.when(duplicated, F.array_compact(F.array(
            F.when(ns > 1, finding("duplicate_stored", null, ns.cast("string"), nf.cast("string"))),
            F.when(nf > 1, finding("duplicate_fresh", null, ns.cast("string"), nf.cast("string"))),
        )))
        .when(ns == 0, F.array(finding("missing")))
        .when(nf == 0, F.array(finding("extra")))
        .otherwise(F.array_compact(F.array(*mismatches)))
    )
    return j.select(*GRAIN, F.explode(findings).alias("d")).select(*GRAIN, "d.*")


def verify_explore_verdicts(diff: DataFrame, fresh: DataFrame) -> DataFrame:
    """Pass or fail per compared explore, with counts of each kind of difference."""
    counts = diff.groupBy(*PAIR).agg(
        F.count_if(F.col("kind") == "missing").cast("bigint").alias("missing"),
        F.count_if(F.col("kind") == "extra").cast("bigint").alias("extra"),
        F.count_if(F.col("kind") == "mismatch").cast("bigint").alias("mismatches"),
        F.count_if(F.col("kind").startswith("duplicate")).cast("bigint").alias("duplicates"),
    )
    zero = F.lit(0).cast("bigint")
    out = fresh.select(*PAIR).distinct().join(counts, PAIR, "left")
    kinds = ["missing", "extra", "mismatches", "duplicates"]
    out = out.select(*PAIR, *[F.coalesce(F.col(k), zero).alias(k) for k in kinds])
    passed = F.lit(True)
    for k in kinds:
        passed = passed & (F.col(k) == 0)
    return out.withColumn("passed", passed)


def reconcile_counts(checked: DataFrame, stored: DataFrame) -> DataFrame:
    """Expected rows per explore (the fresh document's four array sizes) against stored rows."""
    expected = keep(checked, "valid", *PAIR, F.size("_elements").cast("bigint").alias("expected"))
    actual = stored.groupBy(*PAIR).agg(F.count("*").cast("bigint").alias("actual"))
    return expected.join(actual, PAIR, "full_outer").select(
        *PAIR,
        "expected",
        F.coalesce("actual", F.lit(0).cast("bigint")).alias("actual"),
        F.coalesce(F.col("expected") == F.coalesce("actual", F.lit(0)), F.lit(False)).alias("matches"),
    )


def explore_coverage(pairs: DataFrame, checked: DataFrame) -> DataFrame:
    """Listed explores that yield no field rows, with the reason and the latest status."""
    verdicts = checked.select(*PAIR, "status", "reason", F.size("_elements").alias("_n"),
                              F.lit(True).alias("_landed"))
    joined = pairs.join(verdicts, PAIR, "left")
    reason = (
        F.when(F.col("_landed").isNull(), F.lit("never_fetched"))
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("_n") == 0, F.lit("empty"))
    )
    return joined.select(*PAIR, reason.alias("reason"), "status").where(F.col("reason").isNotNull())
