"""Ranked search, sharding and phrase mining against brute-force versions.

The texts of ``odd_rows`` are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldatlas.llm import phrases, ranked_search, sharding

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, rank string, shard string, n string"
WORDS = "River stone window GARDEN letter summer bridge market éclair naïve winter forest candle harbor x9 2024".split()


def odd_rows():
    draw = random.Random(5)
    out = [None, "", " \n ", "One", "one TWO", "a" * 5000, "x9\tx9  x9,x9\x0bx9", "ß ß É é 😀 😀", "river " * 4000]
    for _ in range(60):
        out.append(" ".join(draw.choice(WORDS) + draw.choice(["", "", "", ",", ". ", "\n"]) for _ in range(draw.choice([3, 40, 300]))))
    return [(i, t, draw.choice(["en", "fr", None]), draw.choice(["a", "b", None]), None if t is None else len(t), "x", "y", "z", "n")
            for i, t in enumerate(out + out[9:30] + out[9:12] * 30)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd and repeated texts, with columns whose names the operators use themselves."""
    return spark.createDataFrame(odd_rows(), SCHEMA).cache()


@pytest.fixture(scope="module", params=["made up", "sf0.001"])
def table(request, spark, docs):
    return docs if request.param == "made up" else spark.read.parquet(
        f"{request.getfixturevalue('data_dir')}/{request.param}/documents.parquet")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_ranks(docs, items, k):
    bags = {i: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(t))) for i, t in docs}
    size = sum(1 for b in bags.values() if b)
    total = sum(b.total() for b in bags.values())
    df = Counter(t for b in bags.values() for t in b)
    for item, text in items:
        wanted = Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text)))
        scores = []
        for i, bag in bags.items():
            m = 75 + 25 * bag.total() * size // total
            scores.append((-sum(n * math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1))) *
                                (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * m)) for t, n in wanted.items() if bag[t]), i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score)


def test_ranks_match_scoring_every_document(spark, table):
    texts = [(r.doc_id, r.text) for r in table.collect()]
    items = [(i, t) for i, t in texts[9:40]] + [(-1, "nowhere-to-be-found"), (-2, None), (-3, ""), (-4, "river River RIVER x9")]
    queries = spark.createDataFrame(items, "item_id int, text string")
    got = ranked_search.ranked_documents(table, queries, k=7).collect()
    assert sorted(map(tuple, got)) == sorted(brute_ranks(texts, items, 7))


def test_ranks_do_not_depend_on_blocks(spark, docs, monkeypatch):
    queries = docs.where("doc_id BETWEEN 10 AND 20").select(F.col("doc_id").alias("item_id"), "text")
    whole = sorted(map(tuple, ranked_search.ranked_documents(docs, queries).collect()))
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 4)
    assert sorted(map(tuple, ranked_search.ranked_documents(docs, queries).collect())) == whole


def test_the_curve_visits_every_cell_by_single_steps():
    for sides, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.indices([2**bits] * sides).reshape(sides, -1)
        index = sharding.hilbert_index(list(cells), bits)
        path = cells[:, np.argsort(index)]
        assert sorted(index) == list(range(cells.shape[1]))
        assert (np.abs(np.diff(path)).sum(0) == 1).all()


def test_shards_are_even_and_narrow(spark, table, tmp_path):
    texts = {r.doc_id: r for r in table.collect()}
    placed = sharding.shard_documents(table).cache()
    rows, slots = placed.collect(), defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(16))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1

    sharding.write_shards(table, placed, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert written.count() == len(texts)
    shards_of = written.groupBy("lang").agg(F.count_distinct("shard").alias("n")).collect()
    assert np.mean([r.n for r in shards_of]) < 0.8 * 16


def brute_phrases(docs, support, top):
    counts, total = Counter(), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                counts.update((lang or "und", tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    frequent = {k: a for k, a in counts.items() if a >= support and len(k[1]) > 1}
    covered = {(lang, words[i:j]) for (lang, words), a in frequent.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
               if j - i < len(words) and 100 * a >= 80 * counts[lang, words[i:j]]}
    rows = defaultdict(list)
    for (lang, words), a in frequent.items():
        if (lang, words) not in covered:
            score, _, left, right = min((2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k, counts[lang, words[:k]],
                                         counts[lang, words[k:]]) for k in range(1, len(words)))
            rows[lang].append((-score, -a, " ".join(words).encode(), left, right))
    for lang, found in rows.items():
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


def test_phrases_match_counting_everything(table, monkeypatch):
    texts = [(r.text, r.lang) for r in table.collect()]
    for support, top, chunk in ((30, 2000, 2_000_000), (5, 9, 500)):
        monkeypatch.setattr(phrases, "CHUNK", chunk)
        got = phrases.collocations(table, support, top).collect()
        wanted = sorted(brute_phrases(texts, support, top))
        assert wanted and sorted(map(tuple, got)) == wanted


def test_phrases_found_in_copies_of_one_text_only(spark):
    # Made-up texts, each copied 30 times, so that most of them lie outside the part read first for spelling.
    texts = [(f"alpha{i} beta{i} gamma{i}", "en") for i in range(12) for _ in range(30)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(map(tuple, phrases.collocations(table).collect())) == sorted(brute_phrases(texts, 30, 2000))


def test_empty_tables(spark, docs):
    none, queries = docs.limit(0), docs.limit(12).select(F.col("doc_id").alias("item_id"), "text")
    for result in (ranked_search.ranked_documents(none, queries), ranked_search.ranked_documents(docs, queries.limit(0)),
                   sharding.shard_documents(none), phrases.collocations(none)):
        assert result.count() == 0
