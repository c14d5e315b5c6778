"""Packs documents into as few training sequences of a fixed length as it can.

Documents longer than a sequence are cut into full ones; what is left over, and every
shorter document, is packed by best-fit decreasing, one partition of pieces at a time.
Dual-feasible functions give a lower bound on the sequences that a partition needs.  A
partition that meets its bound is certified and final.  The others keep their full
sequences, hand the pieces of the rest to each other, and pack again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.llm.tables import read_table, staged
from fieldatlas.llm.tokens import shared_token_ids, tokenizer_path

SEQUENCE = 2048
PARTITION_PIECES = 20_000
ROUNDS = 3
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The most sequences that any dual-feasible function of a family proves necessary.

    For each threshold k up to half the capacity: pieces longer than capacity - k count as
    whole sequences, pieces shorter than k as nothing, the others by their length.  A second
    family counts how many pieces of more than capacity / (m + 1) fit beside each other.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    weight = np.cumsum(count * np.arange(capacity + 1))
    number = np.cumsum(count)
    k = np.arange(capacity // 2 + 1)
    large = number[capacity] - number[capacity - k]
    middle = weight[capacity - k] - np.where(k > 0, weight[np.maximum(k - 1, 0)], 0)
    best = int(np.max(large + -(-middle // capacity)))
    for m in range(1, 8):
        best = max(best, -(-int((lengths * (m + 1) // (capacity + 1)).sum()) // m))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each piece's sequence and offset in it, and the sequences' free room.

    Sequences with equal room are kept together, so a piece finds the fullest one that
    takes it by a search over at most ``capacity`` rooms.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some sequence has room r
    free: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = at, capacity - room
        free[at] = room - size
        with_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return sequence, offset, np.array(free, np.int64)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = SEQUENCE,
                 text: str = "text") -> DataFrame:
    """Every document's ids and the end id, cut from the end into pieces of ``capacity``.

    The first piece may be shorter.  Null texts have only the end id.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_token_ids(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows, out = batch.iloc[at : at + 256], []
                texts = [t if isinstance(t, str) else "" for t in rows[text]]
                for doc_id, ids in zip(rows["doc_id"], encoder(texts), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    if len(ids) < capacity:
                        cuts = [0, len(ids)]
                    out += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", text).mapInPandas(run, PIECES)


def _packed(capacity: int, round_number: int):
    """Packs the pieces of each partition; ``final`` is false for those to hand on."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame()])
        if not len(rows):
            return
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = rows["length"].to_numpy(np.int64)
        sequence, offset, free = best_fit_decreasing(lengths, capacity)
        certified = len(free) == lower_bound(lengths, capacity)
        base = (round_number << 56) + (int(rows["part"].iloc[0]) << 24)
        yield rows.drop(columns="part").assign(sequence_id=base + sequence, offset=offset,
                                               final=certified | (free[sequence] == 0))

    return run


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE, partition_pieces: int = PARTITION_PIECES,
                rounds: int = ROUNDS) -> DataFrame:
    """``pieces`` (see ``token_pieces``) with ``sequence_id`` and ``offset``.

    The partitions' number follows the number of pieces, so each packs about
    ``partition_pieces`` in memory.
    """
    todo, done = staged(pieces, "pieces"), None
    for number in range(rounds):
        count = todo.count()
        parts = max(1, -(-count // partition_pieces))
        dealt = todo.repartition(parts, F.xxhash64("doc_id", "piece", F.lit(number))).withColumn(
            "part", F.spark_partition_id())
        packed = staged(dealt.mapInPandas(_packed(capacity, number), f"{PIECES}, sequence_id bigint, offset bigint, final boolean"),
                        "packed")
        last = number == rounds - 1
        kept = (packed if last else packed.where("final")).drop("final")
        done = kept if done is None else done.unionByName(kept)
        todo = packed.where("NOT final").drop("sequence_id", "offset", "final")
        if not last and (parts == 1 or todo.isEmpty()):
            return done.unionByName(packed.where("NOT final").drop("final"))
    return done


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE) -> DataFrame:
    """One row per piece of every document: its ids' place and digest, its sequence and place there."""
    return pack_pieces(token_pieces(docs, tokenizer_file, capacity=capacity), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())
