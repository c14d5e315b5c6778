"""Finds the phrases whose words belong together, for each language.

Which phrases are frequent is found by partitioning.  The documents are dealt into a few
shards, and a phrase becomes a candidate where it is frequent in one shard; the support asked
for is lowered to the shard's share of the language's words.  A phrase that is frequent overall
reaches that support in one shard at least, so no phrase is missed.  A candidate's counts in all
shards add up to its exact count.

The number of shards is fixed, and each is counted by many tasks, so that the support stays
well above one however large the corpus is.  Longer phrases are only counted where all their
pairs of words are frequent.  Phrases are counted as hashes.  Only those found frequent are
spelled out, most of them from a small part of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldatlas.functions.sizing import fits
from fieldatlas.llm.shingles import hash_words, mixed
from fieldatlas.llm.tables import read_table, staged

SHARDS, LONGEST = 2, 4
FILTER_BITS = 27
CHUNK, HELD = 1_000_000, 3_000_000  # characters worked on at once; hashes held before they are counted
SPELLED_FROM, SENT_BITS = 8, 20  # one document in so many spells most phrases; phrases a task remembers
SALTS = 32
_ENDS, _BLANK = np.zeros(256, bool), np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_BLANK[list(b" \t.,;:!?\n\x0b\x0c\r")] = True


def _language_code(lang: str) -> np.uint64:
    name = np.frombuffer(f"{lang}|".encode("utf-8", "surrogatepass"), np.uint8)
    return hash_words(name, np.ones(len(name), bool), np.array([len(name)]))[0]


def _chunks(texts: pd.Series) -> Iterator[bytes]:
    """The texts joined by line breaks, in parts of about ``CHUNK`` characters; longer texts are cut at phrase ends."""
    held, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        while len(data) > CHUNK:
            cut = max(data.rfind(end, 0, CHUNK) for end in (b".", b",", b"\n")) + 1
            if not cut:
                break
            yield data[:cut]
            data = data[cut:]
        held.append(data)
        size += len(data)
        if size > CHUNK:
            yield b"\n".join(held)
            held, size = [], 0
    if held:
        yield b"\n".join(held)


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of a text begin and end, their hashes, and the number of phrase ends before each."""
    inside = np.concatenate([[False], ~_BLANK[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, hash_words(data, inside[1:-1], ends - starts), np.cumsum(_ENDS[data], dtype=np.int32)[starts]


def _phrases(words: np.ndarray, piece: np.ndarray, code: np.uint64, pairs: np.ndarray | None = None) -> Iterator[tuple]:
    """``length, place, hash`` of all phrases of one to four words; with ``pairs``, of those whose pairs pass it."""
    rest = np.zeros(LONGEST, np.int32)
    place, hashes = np.arange(len(words)), words
    words, piece = np.concatenate([words, rest.astype(np.uint64)]), np.concatenate([piece, rest - 1])
    frequent = None
    yield 1, place, hashes ^ code
    for length in range(2, LONGEST + 1):
        fits = piece[place] == piece[place + length - 1]
        if frequent is not None:
            fits &= frequent[place + length - 2]
        place = place[fits]
        hashes = mixed(hashes[fits] * np.uint64(0xD6E8FEB86659FD93) + words[place + length - 1])
        if length == 2 and pairs is not None:
            known = _passes(pairs, hashes ^ code)
            place, hashes, frequent = place[known], hashes[known], np.zeros(len(words), bool)
            frequent[place] = True
        yield length, place, hashes ^ code


def wanted_bits(hashes: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A filter of ``2**bits`` bits, whatever the input, set for the leading bits of the column ``hash``."""
    place = F.shiftrightunsigned("hash", 64 - bits) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(2**bits // 8, np.uint8)
    for row in parts.toLocalIterator():
        out[(row["part"] - 1) * 4096 : row["part"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return out


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    leading = hashes >> np.uint64(64 - (len(bits) * 8).bit_length() + 1)
    return (bits[leading >> np.uint64(3)] >> (leading & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def word_totals(docs: DataFrame) -> DataFrame:
    """``shard, lang, words`` of ``docs`` (shard, lang, text)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for (shard, lang), texts in batch.groupby(["shard", "lang"])["text"]:
                for chunk in _chunks(texts):
                    blank = np.concatenate([[True], _BLANK[np.frombuffer(chunk, np.uint8)]])
                    out.append((shard, lang, int((blank[:-1] & ~blank[1:]).sum())))
            yield pd.DataFrame(out, columns=["shard", "lang", "words"])

    return docs.mapInPandas(run, "shard int, lang string, words bigint").groupBy("shard", "lang").agg(
        F.sum("words").alias("words"))


def shard_counts(docs: DataFrame, lengths: tuple[int, ...], pairs=None) -> DataFrame:
    """``lang, hash, n``: how often each phrase of these ``lengths`` occurs, as a list with each shard's count.

    ``pairs`` is a broadcast filter of the pairs of words that longer phrases may hold.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = {}, 0

        def counted():
            for (shard, lang), found in held.items():
                hashes, n = np.unique(np.concatenate(found), return_counts=True)
                for at in range(0, len(n), 500_000):
                    part = slice(at, at + 500_000)
                    yield pd.DataFrame({"shard": shard, "lang": lang, "hash": hashes[part].view(np.int64), "n": n[part]})

        for batch in batches:
            for group, texts in batch.groupby(["shard", "lang"])["text"]:
                for chunk in _chunks(texts):
                    _, _, words, piece = _words(np.frombuffer(chunk, np.uint8))
                    for length, _, hashes in _phrases(words, piece, _language_code(group[1]), pairs and pairs.value):
                        if length in lengths:
                            held.setdefault(group, []).append(hashes)
                            size += len(hashes)
                        if length == max(lengths):
                            break
                    if size > HELD:
                        yield from counted()
                        held, size = {}, 0
        yield from counted()

    # A task's rows are counts already, so they are dealt out before they are added up.
    counts = docs.mapInPandas(run, "shard int, lang string, hash bigint, n bigint").repartition("lang", "hash")
    in_shards = [F.sum(F.when(F.col("shard") == shard, F.col("n")).otherwise(0)).alias(f"n{shard}") for shard in range(SHARDS)]
    return counts.groupBy("lang", "hash").agg(*in_shards).select("lang", "hash", F.array(*[f"n{i}" for i in range(SHARDS)]).alias("n"))


def spelled(docs: DataFrame, wanted) -> DataFrame:
    """``hash, lang, length, phrase`` of the phrases in ``docs`` that pass the broadcast filter, and of a few others."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent = np.zeros(2**SENT_BITS, np.uint64)  # a phrase may take another's place, which is then given again
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for chunk in _chunks(texts):
                    starts, ends, words, piece = _words(np.frombuffer(chunk, np.uint8))
                    for length, place, hashes in _phrases(words, piece, _language_code(lang)):
                        keep = np.flatnonzero(_passes(wanted.value, hashes))
                        keep = keep[sent[hashes[keep] & np.uint64(len(sent) - 1)] != hashes[keep]]
                        if not len(keep):
                            continue
                        found, first = np.unique(hashes[keep], return_index=True)
                        sent[found & np.uint64(len(sent) - 1)] = found
                        at = place[keep[first]]
                        yield pd.DataFrame({"hash": found.view(np.int64), "lang": lang, "length": length, "phrase": [
                            b" ".join(chunk[a:b].split()).decode("utf-8", "replace")
                            for a, b in zip(starts[at].tolist(), ends[at + length - 1].tolist(), strict=True)]})

    return docs.mapInPandas(run, "hash bigint, lang string, length int, phrase string").distinct()


def frequent_phrases(docs: DataFrame, support: int) -> tuple[DataFrame, DataFrame]:
    """The phrases of one to four words that occur ``support`` times or more, and each language's number of words.

    ``docs`` has ``shard, lang, text``.  Gives ``lang, phrase, length, f`` and ``lang, n``.
    """
    totals = staged(word_totals(docs), "word-totals")
    by_language = totals.groupBy("lang").agg(F.sum("words").alias("n"))
    share = F.struct("shard", F.expr(f"({support} * words + n - 1) div n"))
    shares = totals.where("words > 0").join(by_language, "lang").groupBy("lang").agg(
        F.map_from_entries(F.collect_list(share)).alias("least"))
    shares = F.broadcast(shares) if fits(shares) else shares
    broadcast = docs.sparkSession.sparkContext.broadcast

    def mined(lengths, pairs=None):
        candidates = shard_counts(docs, lengths, pairs).join(shares, "lang").where(
            "exists(sequence(0, size(n) - 1), shard -> n[shard] >= try_element_at(least, shard))")
        exact = candidates.select("hash", F.expr("aggregate(n, 0L, (a, b) -> a + b)").alias("f"))
        return staged(exact.where(F.col("f") >= support), "frequent")

    short = mined((1, 2))
    frequent = short.unionByName(mined((3, 4), broadcast(wanted_bits(short))))
    few = F.pmod(F.xxhash64("text"), F.lit(SPELLED_FROM)) == 0
    most = staged(spelled(docs.where(few), broadcast(wanted_bits(frequent))), "spelled")
    rest = staged(frequent.join(most, "hash", "left_anti"), "unspelled")
    if not rest.isEmpty():
        most = most.unionByName(spelled(docs.where(~few), broadcast(wanted_bits(rest))).join(rest, "hash", "left_semi"))
    return staged(frequent.join(most, "hash").select("lang", "phrase", "length", "f"), "phrases"), by_language


def _scored(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, length, a, score, k, l, r``: every phrase of two words or more at its weakest cut."""
    cuts = phrases.where("length > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "length", F.col("f").alias("a"), "k",
        F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - length)").alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    # In decimals, since the product may exceed 64 bits.
    score = F.expr("cast(a AS decimal(20, 0)) * 2000000 div (cast(l AS decimal(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "length", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "length", "a", "cut.*")


def _covered(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, longer``: how often the most frequent longer phrase around a phrase occurs."""
    inner = F.expr("""flatten(transform(sequence(2, length - 1), size -> transform(sequence(1, length - size + 1),
        start -> array_join(slice(split(phrase, ' '), start, size), ' '))))""")
    return phrases.where("length > 2").select("lang", "f", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("f").alias("longer"))


def collocations(docs: DataFrame, support: int = 30, top: int = 2000, key: str = "doc_id", text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of two to four words.

    A phrase lies within a line and between the marks ``. , ; : ! ?``.  ``a`` is how often it
    occurs, at least ``support`` times, ``l`` and ``r`` how often its two parts do at the cut
    where they hold together least, and ``score`` is 2,000,000 a / (l + r), rounded down.  A
    phrase is left out if four fifths of it or more lie inside one longer phrase.  Equal scores
    are ranked by ``a``, then by the phrase.  A-Z count as a-z, texts without a language as
    ``und``, null texts as empty; every repeated row counts.
    """
    rows = docs.select(F.pmod(F.xxhash64(key), F.lit(SHARDS)).cast("int").alias("shard"),
                       F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    phrases, by_language = frequent_phrases(rows, support)
    kept = _scored(phrases).join(_covered(phrases), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (5 * F.col("longer") < 4 * F.col("a")))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    kept = kept.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    for group in (["lang", "salt"], ["lang"]):  # in two steps, so that no task gets a whole language
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return kept.join(by_language, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language in all documents whose words belong together most."""
    return collocations(read_table(spark, tables_dir, "documents"))
