"""Token-id files: documents' ids packed into 64-bit words with Simple-8b.

The files are Parquet, so that Spark writes, commits and reads them in any store.  A row
is a block of consecutive documents in ascending order of ``doc_id``:

- ``part``, ``block``: the block's place;
- ``doc_ids``, ``lengths``: its documents and their numbers of ids;
- ``words``: little-endian 64-bit words of a 4-bit selector and 60 bits of data;
- ``offsets``: for each document the index of its first word, so that a reader can decode
  some of the documents alone.

Selector s stands for ``COUNTS[s]`` values of ``60 // COUNTS[s]`` bits.  Selector 15 is an
escape: the next word is one value of up to 64 bits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldatlas.llm.tables import read_table, staged
from fieldatlas.llm.tokens import shared_token_ids, tokenizer_path
from fieldatlas.session import scratch_dir

COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
LARGEST = np.array([(1 << 60 // count) - 1 for count in COUNTS], np.uint64)
NARROWEST = np.searchsorted(LARGEST, np.arange(1 << 16, dtype=np.uint64)).astype(np.uint8)  # selectors of small values
ESCAPE = 15
BLOCK_IDS = 200_000
BLOCK = "part int, block int, doc_ids array<bigint>, lengths array<bigint>, offsets array<bigint>, words binary"


def encode(values: np.ndarray) -> np.ndarray:
    """Values (unsigned, up to 64 bits) as Simple-8b words; each word takes as many as fit."""
    return encode_runs(values, np.array([len(values)]))[0]


def encode_runs(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of values as Simple-8b words, none of which crosses runs, and the index of each run's first word."""
    values, ends = np.asarray(values, np.uint64), np.cumsum(lengths)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(lengths), np.int64)
    longest = min(COUNTS[0], n)
    room = np.minimum(np.repeat(ends, lengths) - np.arange(n), longest).astype(np.uint8)  # values left in the run
    small = values.max() < len(NARROWEST)
    need = NARROWEST[values] if small else np.searchsorted(LARGEST, values).astype(np.uint8)  # the narrowest selector for each value
    choice, widest, count = np.full(n, ESCAPE, np.uint8), need, 1
    for selector in range(len(COUNTS) - 1, -1, -1):
        if COUNTS[selector] > longest:
            break
        while count < COUNTS[selector]:
            widest, count = np.maximum(widest[:-1], need[count:]), count + 1
        fits = (widest <= selector) & (room[: n - count + 1] >= count)
        if not fits.any():
            break
        choice[: n - count + 1][fits] = selector
    step, starts, at = np.array([*COUNTS, 0, 1], np.uint8)[choice].tobytes(), [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts)
    chosen = choice[starts].astype(np.uint64)
    escaped = chosen == ESCAPE
    place = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(starts) + int(escaped.sum()), np.uint64)
    words[place] = chosen << np.uint64(60)
    words[place[escaped] + 1] = values[starts[escaped]]
    for selector in np.unique(chosen[~escaped]):
        of = np.flatnonzero(chosen == selector)
        first, packed, count = starts[of], selector << np.uint64(60), COUNTS[int(selector)]
        for k in range(count):
            packed = packed | values[first + k] << np.uint64(k * (60 // count))
        words[place[of]] = packed
    return words, np.append(place, len(words))[np.searchsorted(starts, ends - lengths)]


def decode(words: np.ndarray) -> np.ndarray:
    """The values of whole Simple-8b words, decoded selector by selector."""
    words = np.asarray(words, np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selectors == ESCAPE).tolist():  # a raw word may look like an escape itself
        if not raw[at]:
            raw[at + 1] = True
    counts = np.array([*COUNTS, 0, 0])[selectors]
    counts[raw] = 1
    counts[(selectors == ESCAPE) & ~raw] = 0
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    starts = ends - counts
    out[starts[raw]] = words[raw]
    for selector in np.unique(selectors[~raw]):
        if selector != ESCAPE:
            of, count = np.flatnonzero((selectors == selector) & ~raw), COUNTS[selector]
            first, packed = starts[of], words[of]
            for k in range(count):
                out[first + k] = (packed >> np.uint64(k * (60 // count))) & np.uint64((1 << 60 // count) - 1)
    return out


def _blocks(path: str, end_id: int, text: str, block_ids: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, held, size, number, part = shared_token_ids(path), [], 0, 0, 0

        def block():
            lengths = np.array([len(ids) for _, ids in held])
            words, offsets = encode_runs(np.concatenate([ids for _, ids in held]), lengths)
            return pd.DataFrame({"part": [part], "block": [number], "doc_ids": [[i for i, _ in held]], "lengths": [lengths],
                                 "offsets": [offsets], "words": [words.astype("<u8").tobytes()]})

        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else part
            for start in range(0, len(batch), 256):
                rows = batch.iloc[start : start + 256]
                texts = [t if isinstance(t, str) else "" for t in rows[text]]
                for doc_id, ids in zip(rows["doc_id"], encoder(texts), strict=True):
                    held.append((doc_id, np.append(ids, np.uint32(end_id))))
                    size += len(ids) + 1
                    if size >= block_ids:
                        yield block()
                        held, size, number = [], 0, number + 1
        if held:
            yield block()

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2, text: str = "text",
                      block_ids: int = BLOCK_IDS) -> None:
    """Writes the ids of every text, ``end_id`` after each document, to the new ``folder``.

    Documents are dealt out by ranges of ``doc_id`` and sorted in each, so files and blocks
    ascend with it.  Null texts have no ids but the end id.  Null doc_ids come first.
    """
    ordered = (docs.select("doc_id", text).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .withColumn("part", F.spark_partition_id()))
    ordered.mapInPandas(_blocks(tokenizer_file, end_id, text, block_ids), BLOCK).write.parquet(folder)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            ids = decode(np.frombuffer(row.words, "<u8")).astype("<u4")
            ends = np.cumsum(row.lengths)
            yield pd.DataFrame({
                "doc_id": row.doc_ids, "start": row.before + ends - row.lengths, "n_tokens": row.lengths,
                "ids_crc32": [zlib.crc32(ids[end - n : end]) for n, end in zip(row.lengths, ends, strict=True)]})


def read_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, decoded from the files.

    ``start`` counts the ids of all documents before it.
    """
    blocks = spark.read.schema(BLOCK).parquet(folder)
    size = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda total, n: total + n)
    sizes = staged(blocks.select("part", "block", size.alias("ids")), "block-sizes")
    parts = sizes.groupBy("part").agg(F.sum("ids").alias("ids"))  # a row per written partition
    before_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    in_part = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(parts.select("part", F.sum("ids").over(before_part).alias("earlier")), "part").select(
        "part", "block", (F.coalesce("earlier", F.lit(0)) + F.coalesce(F.sum("ids").over(in_part), F.lit(0))).alias("before"))
    return blocks.join(starts, ["part", "block"]).mapInPandas(
        _digests, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files, and what is read back from them."""
    folder = f"{scratch_dir(spark, 'token-files')}/ids"
    write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_path())
    return read_token_digests(spark, folder)
