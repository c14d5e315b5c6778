"""How explores change between fetches: fields added and removed.

A pair fetched more than once has several versions: every valid document
landed for it (strict checks), each once however often it landed.  For every
pair with at least two versions, the job compares the field names of the
latest version with those of the version before it (order by fetched_at, ties
by the larger response_id) and reports each name that appeared or went away.

The documents are parsed once into one narrow row per version holding its
sorted set of field names; that set is bounded by one document's size, not by
the data.  Callers stage those rows (see :func:`field_versions`) because the
comparison reads them several times.  Picking the latest and previous
versions are partially aggregated ``max`` over keys, with no window, so a pair
with very many versions is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.sizing import fits
from fieldatlas.operators.documents import check_documents
from fieldatlas.operators.flatten import field_values
from fieldatlas.sources.responses import balance

PAIR = ["model_name", "explore_name"]


def field_versions(responses: DataFrame, pairs: DataFrame, broadcast_rows: int | None = None) -> DataFrame:
    """One row per valid document of a listed pair: ``model_name, explore_name, response_id, fetched_at, names``.

    ``names`` holds the document's distinct field names, sorted; a valid
    document without fields has an empty list.  Copies of one landed response
    give one row.
    """
    listed = responses.where(F.col("status").between(200, 299)).join(
        F.broadcast(pairs) if fits(pairs, broadcast_rows) else pairs, PAIR, "left_semi"
    )
    checked = check_documents(balance(listed, responses))
    # A null placeholder after the elements gives every valid document, even
    # one without fields, at least one row, and invalid ones none.  Filtering
    # on ``valid`` instead would be pushed below the checks and run them twice.
    elements = F.when(F.col("valid"), F.array_append("_elements", F.lit(None)))
    items = checked.select(*PAIR, "response_id", "fetched_at", "_head", F.explode(elements).alias("_f"))
    name = field_values(items, "", field_project=False)["field_name"]
    return items.select(*PAIR, "response_id", "fetched_at", F.when(F.col("_f").isNotNull(), name).alias("_name")) \
        .groupBy(*PAIR, "response_id", "fetched_at") \
        .agg(F.sort_array(F.collect_set("_name")).alias("names"))


def field_changes(versions: DataFrame) -> DataFrame:
    """Fields added and removed between each pair's previous and latest version.

    Columns: ``model_name, explore_name, field_name, change`` ('added' or
    'removed'), ``previous_response_id, latest_response_id,
    previous_fetched_at, latest_fetched_at``.
    """
    order = F.struct("fetched_at", "response_id")
    latest = versions.groupBy(*PAIR).agg(F.max(order).alias("_l"))
    previous = versions.join(latest, PAIR).where(order < F.col("_l")).groupBy(*PAIR).agg(F.max(order).alias("_p"))
    compared = latest.join(previous, PAIR).select(
        *PAIR,
        F.col("_p.response_id").alias("previous_response_id"), F.col("_l.response_id").alias("latest_response_id"),
        F.col("_p.fetched_at").alias("previous_fetched_at"), F.col("_l.fetched_at").alias("latest_fetched_at"),
    )

    def names_of(id_col: str, flag: str) -> DataFrame:
        chosen = versions.withColumnRenamed("response_id", id_col).join(compared.select(*PAIR, id_col),
                                                                         [*PAIR, id_col])
        return chosen.select(*PAIR, F.explode("names").alias("field_name"), F.lit(True).alias(flag))

    before, after = names_of("previous_response_id", "_before"), names_of("latest_response_id", "_after")
    diff = before.join(after, [*PAIR, "field_name"], "full_outer").where(
        F.col("_before").isNull() | F.col("_after").isNull()
    )
    return diff.join(compared, PAIR).select(
        *PAIR, "field_name",
        F.when(F.col("_after"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        "previous_response_id", "latest_response_id", "previous_fetched_at", "latest_fetched_at",
    )
