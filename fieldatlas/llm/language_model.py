"""Scores texts by how well a model of the corpus predicts them.

The model is prediction by partial matching over a trie of byte contexts.  Contexts of two
bytes cover all 256 byte values and fit in every task.  Longer contexts grow with the corpus:
where a word begins, the three words before it and the gaps between them are looked up, and
one edge of the trie holds the gap and the whole next word.  What a context hasn't seen costs
an escape: from three words to the word alone, from there to its bytes, and among bytes to
shorter contexts, where symbols already ruled out no longer count.

Counts come from all training texts.  Texts are put together in blocks.  A block counts its own
words and contexts first, then sends each of them once, as a hash, to the bucket that adds up
all blocks.  Buckets send the totals back.  Their number grows with the texts, so no task
holds more than its share, however frequent a word or passage is.

Letters A-Z count as lower case, and null texts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.llm.learning import fold
from fieldatlas.llm.shingles import hash_words, mixed
from fieldatlas.llm.tables import read_table, staged

SYMBOLS = 256
END = 255  # ends each text and stands before it; no byte of UTF-8 has this value
BLOCK_BYTES = 2_000_000
WORDS_BEFORE = 3
WORD, CONTEXT, FOLLOWED = range(3)  # what is counted: a word, a context, a context with the word after it
COUNTS = "kind int, bucket bigint, block bigint, size bigint, items binary, n binary"


def _joined(texts: list[str | None]) -> np.ndarray:
    """The bytes of all texts in a row, each with an end."""
    return np.frombuffer(b"".join((t or "").encode("utf-8", "surrogatepass").lower() + b"\xff" for t in texts), np.uint8)


def _byte_contexts(data: np.ndarray) -> np.ndarray:
    """For each byte: the two before it in its text and its own, as one number."""
    own = np.concatenate([np.full(2, END, np.uint32), data])
    return np.where(own[1:-1] == END, END, own[:-2]) << np.uint32(16) | own[1:-1] << np.uint32(8) | own[2:]


class Words:
    """The words of joined texts, ends included: their hashes, contexts and places."""

    def __init__(self, data: np.ndarray):
        ends_text = data == END
        inside = ~np.isin(data, np.array([9, 10, 11, 12, 13, 32], np.uint8))
        before = np.concatenate([[True], ~inside[:-1] | ends_text[:-1]])
        after = np.concatenate([~inside[1:] | ends_text[1:], [True]])
        self.start = np.flatnonzero(inside & (before | ends_text))
        self.end = np.flatnonzero(inside & (after | ends_text)) + 1
        self.gap_start = np.concatenate([[0], self.end[:-1]])
        last = np.flatnonzero(ends_text[self.start])
        self.first = np.concatenate([[0], last[:-1] + 1])  # each text's first word
        self.sizes = last - self.first + 1
        words = hash_words(data, inside, self.end - self.start)
        gaps = self.start - self.gap_start
        pieces = words.copy()
        pieces[gaps > 0] ^= hash_words(data, ~inside, gaps[gaps > 0])
        place = np.arange(len(words)) - np.repeat(self.first, self.sizes)
        context = np.full(len(words), WORDS_BEFORE, np.uint64)
        for back in range(WORDS_BEFORE, 0, -1):
            earlier = np.concatenate([np.zeros(back, np.uint64), pieces])[: len(words)]
            context = _chained(context, np.where(place >= back, earlier, 0))
        self.items = {WORD: words, CONTEXT: context, FOLLOWED: _chained(context, pieces)}


def _chained(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    return mixed(hashes * np.uint64(0xD6E8FEB86659FD93) + more.astype(np.uint64))


def _kept(kind: int, bucket_bits: int) -> int:
    """How many bits of a hash tell items of a kind apart."""
    return 64 if kind == WORD else min(64, bucket_bits + 34)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers in as few bytes as the largest needs, all lowest bytes first, so that zeros stand together."""
    numbers = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _unpacked(data: bytes, size: int) -> np.ndarray:
    columns = np.frombuffer(data, np.uint8).reshape(-1, size)
    return np.ascontiguousarray(columns.T).view(f"u{len(columns)}").ravel().astype(np.uint64)


def _text_bytes(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size, codec="zstd"), np.uint8)


def text_blocks(rows: DataFrame) -> DataFrame:
    """Rows of ``doc_id`` (a string), ``text, asked, learned`` in blocks of about ``BLOCK_BYTES``, texts compressed."""
    def block(held: list[tuple]) -> pd.DataFrame:
        ids, texts, asked, learned = map(list, zip(*held, strict=True))
        data = _joined(texts)
        return pd.DataFrame([[ids, asked, learned, len(data), pa.compress(data, codec="zstd", asbytes=True)]],
                            columns=["doc_id", "asked", "learned", "size", "data"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                held.append(row)
                size += len(row[1] or "") + 1
                if size >= BLOCK_BYTES:
                    yield block(held)
                    held, size = [], 0
        if held:
            yield block(held)

    blocks = rows.select("doc_id", "text", "asked", "learned").mapInPandas(
        run, "doc_id array<string>, asked array<boolean>, learned array<boolean>, size bigint, data binary")
    return blocks.withColumn("block", F.monotonically_increasing_id())


def block_counts(blocks: DataFrame, bucket_bits: int) -> DataFrame:
    """Each block's distinct items by bucket, in order, and how often its learned texts hold them.

    Words keep 64 bits of their hash.  Contexts keep 34 beyond those that name the bucket, so about one
    lookup in ten thousand may meet another context's count, however large the corpus.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = np.arange(2**bucket_bits, dtype=np.uint64)
        for batch in batches:
            for block, data, size, learned in zip(*(batch[c] for c in ("block", "data", "size", "learned")), strict=True):
                words, out = Words(_text_bytes(data, size)), []
                weights = np.repeat(np.asarray(learned, bool), words.sizes)
                for kind, hashes in words.items.items():
                    kept = _kept(kind, bucket_bits)
                    items, place = np.unique(hashes >> np.uint64(64 - kept), return_inverse=True)
                    n = np.bincount(place, weights, len(items)).astype(np.int64)
                    starts = buckets << np.uint64(kept - bucket_bits) if bucket_bits else buckets
                    cuts = np.append(np.searchsorted(items, starts), len(items))
                    for bucket, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        if b > a:
                            steps = np.diff(items[a:b], prepend=starts[bucket])
                            out.append((kind, bucket, block, b - a, _packed(steps), _packed(n[a:b])))
                yield pd.DataFrame(out, columns=["kind", "bucket", "block", "size", "items", "n"])

    return blocks.select("block", "data", "size", "learned").mapInPandas(run, COUNTS)


def total_counts(counts: DataFrame) -> DataFrame:
    """The same rows with the counts of all blocks; ``total`` and ``known`` add up to a kind's occurrences and items."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        items = [np.cumsum(_unpacked(i, size)) for i, size in zip(rows["items"], rows["size"], strict=True)]
        own = [_unpacked(n, size) for n, size in zip(rows["n"], rows["size"], strict=True)]
        _, place = np.unique(np.concatenate(items), return_inverse=True)
        n = np.bincount(place, np.concatenate(own)).astype(np.int64)
        parts = np.split(n[place], np.cumsum(rows["size"])[:-1])
        first = np.arange(len(rows)) == 0
        return rows[["kind", "bucket", "block", "size"]].assign(
            n=[_packed(p) for p in parts], total=first * n.sum(), known=first * (n > 0).sum())

    return counts.groupBy("kind", "bucket").applyInPandas(
        run, "kind int, bucket bigint, block bigint, size bigint, n binary, total bigint, known bigint")


def context_counts(blocks: DataFrame) -> DataFrame:
    """``context, n``: how often each byte follows each two bytes in the learned texts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for data, size, learned in zip(batch["data"], batch["size"], batch["learned"], strict=True):
                data = _text_bytes(data, size)
                ends = np.flatnonzero(data == END)
                of_learned = np.repeat(np.asarray(learned, bool), np.diff(ends, prepend=-1))
                total += np.bincount(_byte_contexts(data)[of_learned], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"context": seen, "n": total[seen]})

    found = blocks.select("data", "size", "learned").mapInPandas(run, "context bigint, n bigint")
    return found.groupBy("context").agg(F.sum("n").alias("n"))


def log_chances(contexts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 of each byte's chance after each two bytes, for all 256**3 of them."""
    longest = np.zeros(SYMBOLS**3, np.float32)
    longest[contexts] = counts
    levels = [longest.reshape(-1, SYMBOLS)]
    while len(levels[0]) > 1:
        levels.insert(0, levels[0].reshape(SYMBOLS, -1, SYMBOLS).sum(0))
    levels[0] = levels[0] + 1  # without any context every symbol has been seen
    rest = None  # chances after an escape from a context, by that context
    for shorter, longer in zip(levels, levels[1:], strict=False):
        rest = _after_escape(shorter, longer, rest)
    out = levels[-1]
    for at in range(0, len(out), 1024):
        part = slice(at, at + 1024)
        out[part] = np.log10(_blended(out[part], rest[part]))
    return out.ravel()


def _blended(counts: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Chances from a context's counts, with ``rest`` for the symbols it hasn't seen."""
    distinct = (counts > 0).sum(1, keepdims=True)
    total = np.maximum(counts.sum(1, keepdims=True) + distinct, 1)
    escape = np.where(distinct > 0, distinct / total, 1).astype(np.float32)
    return np.where(counts > 0, counts / total, escape * rest)


def _after_escape(shorter: np.ndarray, longer: np.ndarray, rest: np.ndarray | None) -> np.ndarray:
    """Chances of symbols by the shorter context, given that the longer one hasn't seen them."""
    out = np.empty_like(longer)
    step = len(shorter)
    for at in range(0, len(longer), step):
        allowed = np.where(longer[at : at + step] > 0, 0, shorter)
        if rest is None:
            out[at : at + step] = allowed / np.maximum(allowed.sum(1, keepdims=True), 1)
        else:
            out[at : at + step] = _blended(allowed, rest)
    return np.maximum(out, 1e-12)


def score_texts(docs: DataFrame, training: DataFrame | Column, bucket_words: int = 2_000_000) -> DataFrame:
    """Scores ``docs`` (doc_id, text) by what ``training`` holds: texts, or a condition on ``docs``.

    Gives ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are words and
    one end.  ``base_score`` adds log10((c + 1) / (N + V + 1)) over tokens; ``score`` is the log10
    probability of the text and its end under the context model.  ``bucket_words`` is about how
    many distinct words or contexts a task adds up at once; it doesn't change the result.
    """
    spark = docs.sparkSession
    learned = F.coalesce(training, F.lit(False)) if isinstance(training, Column) else F.lit(False)
    rows = docs.select(F.col("doc_id").cast("string"), "text", F.lit(True).alias("asked"), learned.alias("learned"))
    if isinstance(training, DataFrame):
        rows = rows.unionAll(training.select(F.lit(None), "text", F.lit(False), F.lit(True)))
    blocks = staged(text_blocks(rows), "blocks")
    size = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bits = max(0, int(np.ceil(np.log2(max(size / 6 / bucket_words, 1)))))
    counts = staged(total_counts(block_counts(blocks, bits)), "counts")
    tokens, distinct = counts.where(F.col("kind") == WORD).agg(
        F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    contexts = context_counts(blocks).toPandas()
    of_bytes = spark.sparkContext.broadcast(
        log_chances(contexts["context"].to_numpy(np.int64), contexts["n"].to_numpy(np.float32)))
    all_words, new_word = np.log10(max(tokens + distinct, 1)), np.log10(max(distinct, 1))

    def run(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        data = _text_bytes(block["data"][0], block["size"][0])
        words = Words(data)
        found, n = found.sort_values(["kind", "bucket"]), {}
        for kind, hashes in words.items.items():
            of_kind = found[found["kind"] == kind]
            totals = np.concatenate([_unpacked(c, size) for c, size in zip(of_kind["n"], of_kind["size"], strict=True)])
            n[kind] = totals[np.unique(hashes >> np.uint64(64 - _kept(kind, bits)), return_inverse=True)[1]].astype(np.float64)
        spelt = np.concatenate([[0], np.cumsum(of_bytes.value[_byte_contexts(data)], dtype=np.float64)])
        gap, letters = spelt[words.start] - spelt[words.gap_start], spelt[words.end] - spelt[words.start]
        alone = gap - all_words + np.where(n[WORD] > 0, np.log10(np.maximum(n[WORD], 1)), new_word + letters)
        score = np.where(n[FOLLOWED] > 0, np.log10(np.maximum(n[FOLLOWED], 1)), alone) - np.log10(n[CONTEXT] + 1)
        out = pd.DataFrame({
            "doc_id": block["doc_id"][0],
            "n_tokens": words.sizes, "n_known": np.add.reduceat((n[WORD] > 0).astype(np.int64), words.first),
            "train_tokens": tokens,
            "base_score": np.add.reduceat(np.log10(n[WORD] + 1), words.first) - words.sizes * np.log10(tokens + distinct + 1),
            "score": np.add.reduceat(score, words.first)})
        return out[np.asarray(block["asked"][0], bool)]

    scored = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(
        run, "doc_id string, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    return scored.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored by a model of six folds in seven; the last is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, fold("doc_id", 7) != 2)
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
