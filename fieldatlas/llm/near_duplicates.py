"""Near-duplicate documents: MinHash candidates, sequential Bayesian verification, exact sets.

1. Every text becomes a set of word shingles and a MinHash signature.  Texts with equal
   sets are one from here on.
2. Bands of the signature are hashed.  Sets that share a band are candidates, and
   candidates hang together in families.
3. Within a family, signatures are compared a batch of hashes at a time.  A pair is given up
   as soon as the posterior chance that it is similar enough falls below ``miss``.
   Survivors are compared on their full sets.  Large families are cut into blocks, and each
   task compares two of them; it reports only links that join what it has not joined yet,
   so the output grows with the documents and not with the pairs.
4. Links and equal sets together give the groups.

Null and empty texts, and texts without words, belong to no group.  A row with a null
``doc_id`` is kept and links with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.llm.components import connected_components
from fieldatlas.llm.hash_filters import hash_filter, passes
from fieldatlas.llm.shingles import MinHash, shingle_set
from fieldatlas.llm.tables import read_table, staged

HASHES, BATCH, BLOCK = 320, 32, 512
MISS = 1e-6


def band_rows(similarity: float, missed: float = 1e-5) -> int:
    """The most rows a band may have for similar pairs to share one with chance ``1 - missed``."""
    return max(r for r in range(1, 17) if r == 1 or (1 - similarity**r) ** (HASHES // r) <= missed)


def least_matches(similarity: float, miss: float = MISS) -> list[int]:
    """For each batch, the fewest equal hashes so far at which a pair may still be similar.

    With a uniform prior, the chance that the similarity is at least s after m of n equal
    hashes is that of at most m successes in n + 1 trials of chance s.
    """
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return out


def _signatures(text: str, words: int, rows: int):
    columns = ["doc_id", "n_shingles", "set_id", "bands"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        minhash = MinHash(HASHES)
        for batch in batches:
            out = []
            for doc_id, t in zip(batch["doc_id"], batch[text], strict=True):
                shingles = shingle_set(t, words)
                if not len(shingles):
                    out.append((doc_id, 0, None, None))
                    continue
                low = minhash(shingles)
                bands = [int.from_bytes(hashlib.blake2b(low[i : i + rows].tobytes() + bytes([i // rows]), digest_size=8)
                                        .digest(), "little", signed=True) for i in range(0, HASHES - rows + 1, rows)]
                out.append((doc_id, len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), bands))
            yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})

    return run


def _links(percent: int, similarity: float):
    """Compares the sets of one block with each other, or with those of a second one."""
    least = least_matches(similarity)

    def compare(ids, blocks, signatures, sets):
        label = np.arange(len(ids))
        sizes = np.array([len(s) for s in sets])
        for i in range(len(ids)):
            open_ = np.flatnonzero((label != label[i]) & (np.arange(len(ids)) > i) & (
                (blocks != blocks[i]) | (blocks[0] == blocks[-1])) & (
                100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
            matches = np.zeros(len(open_), np.int64)
            for k, fewest in enumerate(least):
                if not len(open_):
                    break
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches = matches + (signatures[open_, part] == signatures[i, part]).sum(1)
                open_, matches = open_[matches >= fewest], matches[matches >= fewest]
            for j in open_[np.argsort(-matches, kind="stable")].tolist():
                if label[j] != label[i]:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                        yield ids[i], ids[j]
                        label[label == label[j]] = label[i]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted, so that those of a pair of blocks stand together."""
        held, key = [], None

        def linked():
            rows = sorted(held, key=lambda r: (r.block, r.id))
            pairs = compare([r.id for r in rows], np.array([r.block for r in rows]),
                            np.stack([np.frombuffer(r.signature, np.uint8) for r in rows]),
                            [np.frombuffer(r.shingles, np.uint64) for r in rows])
            return pd.DataFrame(list(pairs), columns=["a", "b"], dtype="int64")

        for batch in batches:
            for row in batch.itertuples(index=False):
                if key != (row.family, row.one, row.two):
                    if len(held) > 1:
                        yield linked()
                    held, key = [], (row.family, row.one, row.two)
                held.append(row)
        if len(held) > 1:
            yield linked()

    return run


def full_sets(docs: DataFrame, ids: DataFrame, words: int, text: str) -> DataFrame:
    """``id, signature, shingles`` of the documents in ``ids``, and of a few others.

    A filter of fixed size picks the documents where their texts are read, so no other text
    is shuffled.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(hash_filter(ids.select(F.xxhash64("id").alias("hash"))))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        minhash = MinHash(HASHES)
        for batch in batches:
            chosen = batch[passes(wanted.value, batch["hash"].to_numpy())]
            for at in range(0, len(chosen), 500):
                some = chosen.iloc[at : at + 500]
                sets = [shingle_set(t, words) for t in some["text"]]
                yield pd.DataFrame({"id": some["id"].to_numpy(), "shingles": [s.tobytes() for s in sets],
                                    "signature": [minhash(s).astype(np.uint8).tobytes() for s in sets]})

    return (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("id"), F.col(text).alias("text"))
            .withColumn("hash", F.xxhash64("id")).mapInPandas(run, "id bigint, shingles binary, signature binary"))


def similar_links(docs: DataFrame, sets: DataFrame, percent: int, words: int, text: str = "text") -> DataFrame:
    """Links ``a, b`` between similar sets that join all of them into their groups.

    ``sets`` has ``id, bands``, one row per distinct set.
    """
    # Dealt out once, for the count and for the join.
    bands = sets.select("id", F.explode("bands").alias("band")).repartition("band")
    lowest = bands.groupBy("band").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    near = bands.join(lowest.hint("merge"), "band").select(F.col("id").alias("a"), "b")
    families = staged(connected_components(near).withColumnRenamed("component", "family"), "families")
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = families.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    full = full_sets(docs, families, words, text).join(placed, "id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = full.select("*", other.alias("other")).select(
        "family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "id",
        "signature", "shingles")
    place = ["family", "one", "two"]
    return pairs.repartition(*place).sortWithinPartitions(*place).mapInPandas(
        _links(percent, percent / 100), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5, text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Documents are linked if their sets of ``words``-word shingles have at least ``percent`` %
    of their union in common.  ``component_id`` is the smallest doc_id reachable over links,
    and ``kept`` marks the document that has it.
    """
    signed = staged(docs.select("doc_id", text).mapInPandas(
        _signatures(text, words, band_rows(percent / 100)),
        "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>"), "signatures")
    usable = signed.where("set_id IS NOT NULL AND doc_id IS NOT NULL")
    same = usable.groupBy("set_id").agg(F.min("doc_id").alias("id"))
    members = staged(usable.select("doc_id", "set_id").join(same, "set_id").select("doc_id", "id"), "members")
    sets = usable.join(members.where("doc_id = id").select("doc_id"), "doc_id", "left_semi").select(
        F.col("doc_id").alias("id"), "bands")
    groups = connected_components(similar_links(docs, sets, percent, words, text))
    component = members.join(groups, "id", "left").select(
        "doc_id", F.coalesce("component", "id").alias("component_id")).distinct()
    return signed.select("doc_id", "n_shingles").join(component, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85, words=3)
