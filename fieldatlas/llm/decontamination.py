"""Finds benchmark passages in documents, also with other numbers, names or units.

Texts become templates: a number, a unit after a number, and a name (a capitalised word
inside a sentence) are replaced by placeholders of their type.  Windows of eight template
tokens are joined by hash.  Where a document follows a passage word for word, the values in
the slots are compared.  Windows with the same values always count.  Changed values must be
changed alike: a window doesn't count if one of its values becomes different ones in that
stretch.  What is left is a copy, or the same question with other parameters.

Windows in which fewer than half of the tokens are ordinary words keep their values, so that
tables of numbers don't match each other.  A passage of fewer than eight tokens is one window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.llm.hash_filters import hash_filter, passes
from fieldatlas.llm.tables import read_table, staged

WINDOW = 8
# Common units of measure and money, matched without regard to case.
UNITS = frozenset("""mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l gal ms s sec min h hr hrs day days week weeks
month months year years hz khz mhz ghz w kw kwh v a ma b kb mb gb tb c f k pa kpa bar j kj cal kcal percent usd eur gbp
dollars euros pounds meters metres kilometers kilometres miles feet inches grams kilograms liters litres hours minutes
seconds degrees""".split())
NUMBER = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*(?:%|[a-zA-Z]{1,3})?")
EDGES = " .,;:!?\"'()[]{}«»¿¡"
WORD, NUM, UNIT, NAME = range(4)
WINDOWS = "id bigint, window bigint, place int, slots array<string>, windows int"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Templates:
    """Turns texts into template tokens; each distinct word is looked at once (see ``learn``)."""

    def __init__(self, max_cached: int = 1_000_000):
        self.max_cached = max_cached
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.codes, self.kinds = np.zeros(0, np.uint64), np.zeros(0, np.int8)
        self.capital, self.stops = np.zeros(0, bool), np.zeros(0, bool)

    def learn(self, texts: list[list[str]]) -> None:
        """Looks at the new words of some texts' tokens."""
        distinct = set().union(*texts)
        new = distinct.difference(self.numbers)
        if len(self.numbers) + len(new) > self.max_cached:
            self.forget()
            new = distinct
        if new:
            self._learn(list(new))

    def _learn(self, new: list[str]) -> None:
        bare = [w.strip(EDGES) or w for w in new]
        codes = pd.util.hash_array(np.array([w.lower() for w in bare], object), categorize=False)
        kinds = [NUM if NUMBER.fullmatch(w) else UNIT if w.lower() in UNITS else WORD for w in bare]
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
        self.codes = np.concatenate([self.codes, codes])
        self.kinds = np.concatenate([self.kinds, np.array(kinds, np.int8)])
        self.capital = np.concatenate([self.capital, [w[0].isupper() and not w.isupper() for w in bare]])
        self.stops = np.concatenate([self.stops, [w.rstrip("\"')]»")[-1:] in (".", "!", "?") for w in new]])

    def windows(self, tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of the windows of a text's tokens, all of them learned, and the tokens' kinds."""
        if not tokens:
            return np.zeros(0, np.uint64), np.zeros(0, np.int8)
        at = np.fromiter(map(self.numbers.__getitem__, tokens), np.int64, len(tokens))
        codes, kinds, after = self.codes[at], self.kinds[at].copy(), np.ones(len(at), bool)
        after[1:] = self.stops[at[:-1]]
        number_before = np.concatenate([[False], kinds[:-1] == NUM])
        kinds[(kinds == UNIT) & ~number_before] = WORD
        kinds[(kinds == WORD) & self.capital[at] & ~after] = NAME
        typed = np.where(kinds == WORD, codes, kinds.astype(np.uint64))
        width = min(WINDOW, len(at))
        count = len(at) - width + 1
        words = np.convolve(kinds == WORD, np.ones(width, int), "valid")
        template, literal = np.full(count, width, np.uint64), np.full(count, width + 100, np.uint64)
        for i in range(width):
            template = _mixed(template * np.uint64(0x9E3779B97F4A7C15) + typed[i : i + count])
        few = np.flatnonzero(2 * words < width)
        for i in range(width if len(few) else 0):
            literal[few] = _mixed(literal[few] * np.uint64(0x9E3779B97F4A7C15) + codes[few + i])
        template[few] = literal[few]
        return template, kinds


def template_windows(texts: DataFrame, id_column: str, text: str = "text", wanted=None) -> DataFrame:
    """The windows of every text: ``id, window, place, slots, windows`` (how many the text has).

    ``wanted`` is a broadcast hash filter; windows that it rules out are left out.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = Templates()
        for batch in batches:
            out = []
            for at in range(0, len(batch), 500):
                some = batch.iloc[at : at + 500]
                texts = [text.split() for text in some["text"]]
                templates.learn(texts)
                for key, tokens in zip(some["id"], texts, strict=True):
                    found, kinds = templates.windows(tokens)
                    keep = np.arange(len(found))
                    if wanted is not None:
                        keep = np.flatnonzero(passes(wanted.value, found.view(np.int64)))
                    for i in keep.tolist():
                        slots = [tokens[k].strip(EDGES) for k in range(i, min(i + WINDOW, len(tokens))) if kinds[k] != WORD]
                        out.append((key, int(found[i].view(np.int64)), i, slots, len(found)))
            yield pd.DataFrame(out, columns=["id", "window", "place", "slots", "windows"])

    chosen = texts.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
    return chosen.where("id IS NOT NULL AND text IS NOT NULL").mapInPandas(run, WINDOWS)


def _changed_alike(found: Column, changes: Column) -> Column:
    """The places of the windows in ``found`` none of whose values has two different ones in ``changes``."""
    def add(acc, change):
        again = F.when(change["slots"] == acc["last"], F.array(change["slots"])).otherwise(none)
        return F.struct(change["slots"].alias("last"), F.concat(acc["split"], again).alias("split"))

    none = F.array().cast("array<string>")
    start = F.struct(F.lit(None).cast("string").alias("last"), none.alias("split"))
    split = F.aggregate(F.array_sort(changes), start, add, lambda acc: acc["split"])
    # Inside transform, the values are looked for once and not for every window.
    return F.get(F.transform(F.array(split), lambda values: F.transform(
        F.filter(found, lambda w: ~F.exists(w["changes"], lambda c: F.array_contains(values, c["slots"]))),
        lambda w: w["place"])), 0)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.4, doc_id: str = "doc_id",
               item_id: str = "item_id") -> DataFrame:
    """One row for each document and benchmark passage found in it.

    ``doc_id, item_id``, ``share`` (of the passage's windows that the document has, at least
    ``min_share``) and ``same_values`` (false if numbers, names or units were changed).
    Null texts and ids match nothing.
    """
    items = staged(template_windows(benchmark, item_id), "benchmark-windows")
    wanted = docs.sparkSession.sparkContext.broadcast(
        hash_filter(items.select(F.col("window").alias("hash"))))
    found = template_windows(docs, doc_id, wanted=wanted).select(
        F.col("id").alias(doc_id), "window", F.col("place").alias("at"), F.col("slots").alias("values"))
    changes = F.filter(F.arrays_zip("slots", "values"), lambda s: s["slots"] != s["values"])
    pairs = found.join(items.withColumnRenamed("id", item_id), "window").where("size(slots) = size(values)")
    # Windows of one verbatim stretch have the same distance between their places.
    stretch = pairs.withColumn("changes", changes).groupBy(
        doc_id, item_id, (F.col("at") - F.col("place")).alias("shift")).agg(
        F.collect_list(F.struct("place", "changes")).alias("found"), F.max("windows").alias("windows"),
        F.array_distinct(F.flatten(F.collect_list("changes"))).alias("changes"))
    places = stretch.select(
        doc_id, item_id, "windows", F.transform("found", lambda w: w["place"]).alias("all"),
        F.transform(F.filter("found", lambda w: F.size(w["changes"]) == 0), lambda w: w["place"]).alias("same"),
        _changed_alike(F.col("found"), F.col("changes")).alias("counted"))
    every, same, counted = (F.flatten(F.collect_list(c)) for c in ("all", "same", "counted"))
    shares = places.groupBy(doc_id, item_id).agg(
        (F.size(F.array_distinct(counted)) / F.max("windows")).alias("share"),
        (F.size(F.array_except(every, same)) == 0).alias("same_values"))
    return shares.where(F.col("share") >= min_share)


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage in every document."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
