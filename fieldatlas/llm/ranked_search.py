"""Ranks all documents for each of a set of query texts, scoring equal bags of words once.

Documents are cut down to how often they hold each word of the queries.  A score depends on
that bag and on the document's length only through one number m, so documents with the same
bag and m form a class: they are found by a hash and told apart by the bag itself.  Every
class is scored once, for all queries at a time, and each task keeps only the best classes of
each query.  The members of the winning classes then take the ranks, in the order of their ids.

Queries are taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldatlas.llm.tables import read_table, staged

# Letters, digits and everything beyond ASCII make up terms, A-Z as a-z.
_FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
BLOCK_ITEMS, BLOCK_CHARACTERS = 1000, 4_000_000
SALTS = 32
CLASS = ["digest", "m", "bag"]


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED).split()


def term_bags(docs: DataFrame, vocabulary: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n, bag`` of each row: its number of terms, and its counts of those in ``vocabulary``.

    A bag is pairs of a term's number and its count, in ascending order, as 32-bit integers.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = known.value.get
        for batch in batches:
            sizes, bags = [], []
            for value in batch["text"]:
                found = terms(value)
                counts = Counter(map(number, found))
                counts.pop(None, None)
                sizes.append(len(found))
                bags.append(np.array(sorted(counts.items()), "<u4").tobytes())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": sizes, "bag": bags})

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    return rows.mapInPandas(run, "doc_id bigint, n bigint, bag binary")


def document_frequencies(bags: DataFrame, size: int) -> np.ndarray:
    """In how many bags each of ``size`` terms occurs; every task sends one sum per term."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["bag"]), "<u4")[::2], minlength=size)
        yield pd.DataFrame({"term": np.arange(size), "n": total})

    sums = bags.select("bag").mapInPandas(run, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size, np.int64)
    out[sums["term"]] = sums["n"]
    return out


def _first(rows: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)


def _best_classes(postings, k: int):
    """Scores classes for all items; a task gives the ``k`` best of each item."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts, item_of, weight, items = postings.value
        held, least = [], np.ones(items, np.int64)

        def kept():
            rows = pd.concat(held).sort_values(["score", "first"], ascending=[False, True]).groupby("item").head(k)
            full = rows.groupby("item")["score"].agg(["size", "min"])
            full = full[full["size"] == k]
            least[full.index] = full["min"]
            return rows

        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.iloc[at : at + 256]
                pairs = [np.frombuffer(bag, "<u4").reshape(-1, 2) for bag in rows["bag"]]
                owner = np.repeat(np.arange(len(rows)), [len(p) for p in pairs])
                term, times = np.concatenate(pairs).astype(np.int64).T
                part = 1_000_000_000 * times // (1000 * times + 12 * rows["m"].to_numpy()[owner])
                sizes = starts[term + 1] - starts[term]
                place = np.arange(sizes.sum()) + np.repeat(starts[term] - np.cumsum(sizes) + sizes, sizes)
                scores = np.zeros(len(rows) * items, np.int64)
                np.add.at(scores, np.repeat(owner * items, sizes) + item_of[place], np.repeat(part, sizes) * weight[place])
                row, item = np.nonzero(scores.reshape(-1, items) >= least)
                held.append(rows.iloc[row].assign(item=item, score=scores[row * items + item]))
                if sum(map(len, held)) > 4 * k * items:
                    held = [kept()]
        if held:
            yield kept()[["item", "score", "first", *CLASS]]

    return run


def _search_block(docs: DataFrame, items: list, k: int, doc_id: str, text: str) -> DataFrame | None:
    """``item, rank, doc_id, score`` for a list of item texts, ``item`` being the place in it."""
    counts = [Counter(terms(t)) for t in items]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
    bags = staged(term_bags(docs, vocabulary, doc_id, text), "bags")
    n_docs, n_terms = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not n_docs or not vocabulary:
        return None
    rarity = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in document_frequencies(bags, len(vocabulary))]
    listed = np.array(sorted((vocabulary[t], i, n * rarity[vocabulary[t]]) for i, c in enumerate(counts) for t, n in c.items()), np.int64)
    starts = np.searchsorted(listed[:, 0], np.arange(len(vocabulary) + 1))
    postings = docs.sparkSession.sparkContext.broadcast((starts, listed[:, 1].copy(), listed[:, 2].copy(), len(items)))

    m = F.expr(f"75 + (25 * n * {n_docs}) div {n_terms}")
    usable = bags.where(F.length("bag") > 0).select("doc_id", F.xxhash64("bag").alias("digest"), m.alias("m"), "bag")
    classes = usable.groupBy(*CLASS).agg(F.min("doc_id").alias("first"))
    best = classes.mapInPandas(_best_classes(postings, k), "item int, score bigint, first bigint, digest bigint, m bigint, bag binary")
    order = [F.desc("score"), F.col("first")]
    # In two steps, so that no task gets what all others have kept for an item.
    best = _first(best.withColumn("salt", F.pmod("digest", F.lit(SALTS))), ["item", "salt"], order, k).drop("rank")
    winners = staged(_first(best, ["item"], order, k).select("item", "score", *CLASS), "winners")
    # At most k winners an item, so their digests are few.  The join on the bag itself follows.
    near = usable.join(F.broadcast(winners.select("digest").distinct()), "digest", "left_semi")
    members = _first(near, CLASS, [F.col("doc_id")], k).drop("rank")
    return _first(winners.join(members, CLASS), ["item"], [F.desc("score"), F.col("doc_id")], k).select("item", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20, item_id: str = "item_id", doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each row of ``items``.

    Only scores above 0 count; equal ones are ranked by ascending ``doc_id``.  Items without
    terms find nothing, and neither do null texts.  Repeated items are answered one by one, and
    rows of ``docs`` with a null id are left out, as nothing could name them.
    """
    spark = docs.sparkSession
    queries = staged(items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).where("text IS NOT NULL"), "items")
    count, characters = queries.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // BLOCK_ITEMS), -(-characters // BLOCK_CHARACTERS))
    out = spark.createDataFrame([], f"item_id {dict(queries.dtypes)['item_id']}, rank int, doc_id bigint, score bigint")
    for block in range(blocks if count else 0):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = _search_block(docs, [r["text"] for r in rows], k, doc_id, text)
        if found is not None:
            names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                          f"item int, item_id {dict(queries.dtypes)['item_id']}")
            out = out.unionByName(staged(found.join(F.broadcast(names), "item").drop("item"), "ranked"))
    return out


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
