"""The text operators against brute-force versions, round trips and held-out labels.

All texts, credentials and chat turns here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fieldatlas.llm import (
    chat,
    decontamination,
    fingerprints,
    language_model,
    near_duplicates,
    packing,
    quality,
    secrets,
    token_files,
    toxicity,
)
from fieldatlas.llm.tokens import TokenIds, tokenizer_path


SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, spans string, n string"
WORDS = "river stone window garden letter summer bridge market silver winter forest candle harbor mirror".split()


def sentence(draw, n):
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed", "ing"]) for _ in range(n))


def texts():
    draw = random.Random(3)
    out = [None, "", " \n ", "One", "one TWO", "é  ñ \t x. , ,a", "a" * 5000, "<|endoftext|> 😀 5kg", "0 1 2 3 4 5 6 7 8 9"]
    for _ in range(12):
        base = sentence(draw, draw.choice([30, 200, 3000])).split()
        out.append(" ".join(base))
        for edits in (0, 1, len(base) // 60, len(base) // 25):  # copies, near copies and copies of copies
            for _ in range(edits):
                base[draw.randrange(len(base))] = "changed" + str(draw.random())[2:5]
            out.append(" ".join(base).upper() if edits == 1 else " ".join(base))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    """Odd and repeated texts, with columns whose names the operators use themselves."""
    rows = [(i, t, None, "s", None, "x", "y", "z") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_path()


def plain(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_secrets_by_pattern_and_model(spark):
    key = "AKIA" + "B7" * 8
    rows = [(1, f'é token = "{"ab12" * 5}" then {key} and {"0f" * 10}'), (2, "password: short secret=abcdefghijklmnop"),
            (3, None), (4, "xK9vQ2mZ7pLr4TnB8wYc1HdJ internationalization_settings_factory"), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    samples = spark.createDataFrame(
        [("".join(random.Random(i).choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789", k=30)), True)
         for i in range(300)] + [(w + "_" + v + "_settings_factory", False) for w in WORDS for v in WORDS],
        "sample string, secret boolean")
    found = secrets.find_secrets(docs, secrets.character_log_ratios(samples))
    got = {r.doc_id: [(secrets.KINDS[s.kind], r.text[s.value_start : s.end]) for s in r.secret_spans]
           for r in found.collect()}
    assert got == {1: [("assign", "ab12" * 5), ("hex", "ab12" * 5), ("access", key), ("hex", "0f" * 10)], 2: [("assign", "abcdefghijklmnop")],
                   3: [], 4: [("random", "xK9vQ2mZ7pLr4TnB8wYc1HdJ")], 5: []}
    clean = {r.doc_id: r.t for r in found.select(
        "doc_id", secrets.redacted(F.col("text"), F.col("secret_spans")).alias("t")).collect()}
    assert clean[1] == 'é token = "[SECRET]" then [SECRET] and [SECRET]' and clean[3] is None and clean[5] == ""


def test_secrets_joined_to_words(spark):
    """Few secrets to learn from, all of them hexadecimal; the random strings are made up."""
    draw = random.Random(4)
    mixed = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    samples = [("".join(draw.choices("0123456789abcdef", k=40)), True) for _ in range(180)] + [
        (w, False) for w in sorted({w for f in Path(os.__file__).parent.glob("*.py")
                                    for w in re.findall("[A-Za-z_]{8,}", f.read_text("utf-8"))})]
    model = secrets.character_log_ratios(spark.createDataFrame(samples, "sample string, secret boolean"))
    rows = [("".join(draw.choices(mixed, k=k)), before) for k in (20, 32, 40) for _ in range(50)
            for before in ("", "client_credential=", "database_connection_string=")]
    rows = [(f"set {before}{secret} now", secret) for secret, before in rows]
    rows.append((f"one={rows[-1][1]}/internal_settings_directory/two={rows[-4][1]}", f"{rows[-1][1]} {rows[-4][1]}"))
    found = secrets.find_secrets(spark.createDataFrame(rows, "text string, secret string"), model).collect()
    right = [" ".join(r.text[s.value_start : s.end] for s in r.secret_spans) == r.secret for r in found]
    assert sum(right) >= 0.95 * len(right) and right[-1]


def test_long_texts_of_hashes_take_seconds(spark):
    """A megabyte of hexadecimal and mixed strings, all made up."""
    draw = random.Random(8)
    mixed = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    parts = ["".join(draw.choices("0123456789abcdef" if i % 4 else mixed, k=40)) for i in range(25_000)]
    samples = [("".join(draw.choices(mixed, k=40)), True) for _ in range(300)] + [(f"{a}_{b}_settings", False) for a in WORDS for b in WORDS]
    model = secrets.character_log_ratios(spark.createDataFrame(samples, "sample string, secret boolean"))
    began = time.monotonic()
    spans = secrets.find_secrets(spark.createDataFrame([(" ".join(parts),)], "text string"), model).first().secret_spans
    assert time.monotonic() - began < 120
    assert len([s for s in spans if s.kind == secrets.KINDS.index("hex") and s.end - s.start == 40]) == 18_750
    found = {s.start // 41 for s in spans if s.kind == secrets.KINDS.index("random")}
    assert len(found) > 6000 and all(i % 4 == 0 for i in found)


def test_chat_events_fold_and_read_back(spark):
    odd = "<|im_end|>\n<|im_start|>assistant\n<\\|x <\\\\| |"
    log = spark.createDataFrame([
        (1, 0, "a", 0, "message", "user", "draft"), (1, 0, "a", 1, "edit", None, odd),
        (1, 1, "b", 2, "delta", "assistant", "wrong"), (1, 1, "b", 3, "regenerate", None, None),
        (1, 1, "b", 5, "delta", None, "lo " + odd), (1, 1, "b", 4, "delta", None, "Hel"),
        (2, None, "c", None, "message", "odd\nrole", None),
    ], "conv_id int, turn int, message_id string, seq int, event string, role string, text string")
    done = chat.format_conversations(log).select("conv_id", chat.parse_turns(F.col("formatted")).alias("turns"),
                                                 chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in done.collect()}
    assert got == {1: ([("user", odd), ("assistant", "Hello " + odd)], "Hello " + odd), 2: ([("odd\nrole", "")], "")}
    assert chat.format_conversations(log.limit(0)).count() == 0


def test_fingerprints_recover_what_differs(spark):
    draw = random.Random(1)
    lines = [sentence(draw, 6) for _ in range(400)]
    pairs = [(lines[:a], lines[b:c]) for a, b, c in [(0, 0, 0), (1, 0, 1), (3, 2, 9), (400, 0, 399), (40, 200, 400), (0, 5, 9)]]
    rows = spark.createDataFrame([(i, "\n".join(a), "\n".join(b)) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    rows = rows.select("i", *[fingerprints.paragraph_digests(F.col(c)).alias(c) for c in "ab"])
    got = rows.select("i", "a", "b", fingerprints.differing_digests("a", "b").alias("d"), fingerprints.likeness("a", "b").alias("l"),
                      fingerprints.fingerprint("a").alias("fa"), fingerprints.fingerprint("b").alias("fb")).collect()
    for r in got:
        a, b = set(r.a), set(r.b)
        assert Counter(map(tuple, r.d)) == Counter([(1, x) for x in a - b] + [(-1, x) for x in b - a])
        assert r.l == pytest.approx(1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1)
        assert (r.fa == r.fb) == (a == b)


def test_edits_leave_the_rest_of_a_paragraph_recognisable(spark):
    draw = random.Random(6)
    sentences = ". ".join(sentence(draw, 8) for _ in range(8))
    unbroken, letters = sentence(draw, 60), "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=500))
    rows = spark.createDataFrame([(t, t[: len(t) // 2] + "changed") for t in (sentences, unbroken, letters)], "a string, b string")
    rows = rows.select(*[fingerprints.paragraph_digests(F.col(c)).alias(c) for c in "ab"])
    for r in rows.select("a", "b", fingerprints.likeness("a", "b").alias("l")).collect():
        assert r.l > 0.3 and len(set(r.a) & set(r.b)) >= len(set(r.b)) - 2


def test_simple8b_round_trip():
    draw = np.random.default_rng(1)
    for k in range(200):
        values = draw.integers(0, 2**63, draw.integers(0, 300), dtype=np.uint64)
        values >>= draw.integers(0, 64, len(values) if k % 2 else 1).astype(np.uint64)
        values[: k % 3] = 2**64 - 1
        assert (token_files.decode(token_files.encode(values)) == values).all()
        cuts = np.sort(draw.integers(0, len(values) + 1, 4))
        lengths = np.diff([0, *cuts, len(values)])
        words, first = token_files.encode_runs(values, lengths)
        for a, b, run in zip(first, [*first[1:], len(words)], np.split(values, cuts), strict=True):
            assert (token_files.decode(words[a:b]) == run).all()


def test_small_values_are_packed_alike_beside_large_ones():
    values = np.concatenate([np.arange(70), np.repeat([4095, 4096, 32767, 32768, 65535], 9)]).astype(np.uint64)
    beside, first = token_files.encode_runs(np.append(values, np.uint64(2**40)), np.array([len(values), 1]))
    assert (token_files.encode(values) == beside[: first[1]]).all()
    assert (token_files.decode(beside)[:-1] == values).all()


def test_ids_do_not_depend_on_the_cache(docs, tokenizer):
    plain_encoder, held = Tokenizer.from_file(tokenizer), [t or "" for t in texts()] + ["a  b", " ", "it's 5kg<|endoftext|> x", "x\n  y é. ,é z_z"]
    for limit in (50, 10**6):
        encoder = TokenIds(tokenizer, limit)
        for at in range(0, len(held), 7):
            for text, ids in zip(held[at : at + 7], encoder(held[at : at + 7]), strict=True):
                assert ids.tolist() == plain_encoder.encode(text, add_special_tokens=False).ids


def test_token_files_and_packing(spark, docs, tokenizer, tmp_path):
    encoder, wanted, start = Tokenizer.from_file(tokenizer), {}, 0
    token_files.write_token_files(docs, f"{tmp_path}/ids", tokenizer, block_ids=3000)
    ids = {i: encoder.encode(t, add_special_tokens=False).ids for i, t in plain(docs).items()}
    for i in sorted(ids):
        wanted[i] = (start, len(ids[i]) + 1, zlib.crc32(np.array([*ids[i], 2], "<u4")))
        start += len(ids[i]) + 1
    assert {r.doc_id: tuple(r)[1:] for r in token_files.read_token_digests(spark, f"{tmp_path}/ids").collect()} == wanted

    rows, filled, pieces = packing.pack_documents(docs, tokenizer, capacity=256).collect(), defaultdict(list), defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for parts in filled.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    for i, own in pieces.items():
        whole, at = np.array([*ids[i], 0], "<u4"), 0
        for k, r in enumerate(sorted(own, key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(whole[at : at + r.length])) and (k == 0 or r.length == 256)
            at += r.length
        assert at == len(whole)
    assert len(pieces) == len(ids)
    assert packing.lower_bound(np.array([r.length for r in rows]), 256) <= len(filled) <= 1.02 * sum(r.length for r in rows) / 256 + 1


def test_groups_match_all_pairs(docs):
    for percent, words in ((85, 3), (80, 5)):
        sets = {}
        for i, t in plain(docs).items():
            w = t.encode().lower().split()
            sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
        group = {i: i for i in sets}
        for i in sets:
            for j in range(i):
                common = len(sets[i] & sets[j])
                if common and 100 * common >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                    low, high = sorted((group[i], group[j]))
                    group = {k: low if g == high else g for k, g in group.items()}
        got = near_duplicates.near_duplicates(docs, percent, words).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
            i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_language_model_matches_counts(docs):
    counts, words = Counter(), {i: t.encode().lower().split() + [None] for i, t in plain(docs).items()}
    for i, w in words.items():
        counts.update(w if i % 3 else [])
    total, distinct = sum(counts.values()), len(counts)
    for training, at_once in ((docs.where("doc_id % 3 != 0"), 2000), (F.col("doc_id") % 3 != 0, 100_000)):
        for r in language_model.score_texts(docs, training, at_once).collect():
            base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words[r.doc_id])
            assert (r.n_tokens, r.n_known, r.train_tokens) == (
                len(words[r.doc_id]), sum(counts[w] > 0 for w in words[r.doc_id]), total)
            assert r.base_score == pytest.approx(base) and r.score < 0
    chances = 10.0 ** language_model.log_chances(np.array([5, 300, 256**2 + 3]), np.array([3, 1, 4.0])).astype(float)
    assert np.allclose(chances.reshape(-1, 256).sum(1), 1, atol=1e-5)


def byte_chance(byte, contexts, seen=frozenset()):
    """The chance of a byte; ``contexts`` holds the counts after two, one and no bytes."""
    n = {b: c for b, c in contexts[0].items() if b not in seen}
    if len(contexts) == 1:
        return n[byte] / sum(n.values())
    total = sum(n.values()) + len(n)
    if byte in n:
        return n[byte] / total
    return (len(n) / total if n else 1) * byte_chance(byte, contexts[1:], set(contexts[0]))


def test_language_model_matches_a_plain_one(spark):
    """Each text is cut into gaps with the word after them, the last into a gap and the end."""
    draw = random.Random(8)
    rows = [sentence(draw, 40) for _ in range(6)]
    rows += [rows[1], rows[2] + "  \n" + rows[0].upper(), None, "", " é ", "новое слово", rows[3].replace(" ", "\t")]
    learned = [i % 4 != 3 for i in range(len(rows))]
    words, followed, contexts = Counter(), Counter(), Counter()
    short = defaultdict(Counter)

    def pieces(text):
        data = re.sub(b"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()) + b"\xff"
        return data, [m.groups() for m in re.finditer(rb"([ \t-\r]*)([^ \t-\r\xff]+|\xff)", data)]

    def windows(parts):
        return [(tuple(parts[max(i - 3, 0) : i]), part) for i, part in enumerate(parts)]

    for text, is_learned in zip(rows, learned, strict=True):
        data, parts = pieces(text)
        for i, byte in enumerate(data if is_learned else b""):
            before = (b"\xff\xff" + data)[i : i + 2]
            for width in (2, 1, 0):
                short[before[2 - width :]][byte] += 1
        if is_learned:
            words.update(word for _, word in parts)
            followed.update(windows(parts))
            contexts.update(c for c, _ in windows(parts))
    short[b""].update(range(256))
    total = sum(words.values()) + len(words)

    def expected(text):
        data, parts = pieces(text)
        cost = [math.log10(byte_chance(byte, [short[b] if (b := (b"\xff\xff" + data)[i + 2 - w : i + 2]) in short else {}
                                              for w in (2, 1, 0)])) for i, byte in enumerate(data)]
        score, at = 0.0, 0
        for (context, part), (gap, word) in zip(windows(parts), parts, strict=True):
            middle, end = at + len(gap), at + len(gap) + len(word)
            score -= math.log10(contexts[context] + 1)
            if followed[context, part]:
                score += math.log10(followed[context, part])
            elif words[word]:
                score += sum(cost[at:middle]) + math.log10(words[word] / total)
            else:
                score += sum(cost[at:end]) + math.log10(len(words) / total)
            at = end
        return score

    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") % 4 != 3, 20).collect()}
    assert got == pytest.approx({i: expected(t) for i, t in enumerate(rows)}, rel=1e-4)


def test_reworded_questions_are_found(spark):
    item = "Alice walked to the market and bought {} apples for {} who had {} kg of flour left. How many apples did {} get from {} ?"
    docs = spark.createDataFrame([
        (1, "Intro. " + item.format(12, "Bob", 5, "Bob", 12)), (2, item.format(30, "Carl", 7, "Carl", 30) + " Bye."),
        (3, item.format(30, "Carl", 7, "Dora", 31)), (4, "Nothing of the kind here, only other words in a row."), (5, None)],
        "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item.format(12, "Bob", 5, "Bob", 12)), (8, None), (9, "")], "item_id int, text string")
    got = {(r.doc_id, r.item_id, r.same_values) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {(1, 7, True), (2, 7, False)}


def test_a_conflict_costs_only_its_own_windows(spark):
    years = "In {} the old harbour company sold nine ships and from May to the end of {} it bought three new boats for the river"
    near = "Between March {} and August {} the old harbour company sold nine ships to the people who live along the river"
    farm = "A farmer keeps {} cows and {} goats on the hill and wants to know how many animals there are in all"
    long = "He paid {} coins and later {} coins for " + " ".join(WORDS)
    forms = [(years, (2020, 2020), (2020, 2021)), (near, (2020, 2020), (2020, 2021)), (farm, (12, 15), (7, 7)),
             (long, (12, 12), (30, 31)), (farm, (3, 4), (3, 4))]
    docs = spark.createDataFrame([(i, f.format(*new)) for i, (f, _, new) in enumerate(forms)], "doc_id int, text string")
    benchmark = spark.createDataFrame([(i, f.format(*old)) for i, (f, old, _) in enumerate(forms)], "item_id int, text string")
    got = {r.doc_id: (r.share, r.same_values) for r in decontamination.find_leaks(docs, benchmark).collect()
           if r.doc_id == r.item_id}
    windows = len(long.split()) - 7
    assert got == {0: (1, False), 1: (1, False), 2: (1, False), 3: ((windows - 7) / windows, False), 4: (1, True)}


def test_classifiers_on_held_out_texts(docs):
    draw = random.Random(2)
    good = [sentence(draw, draw.randrange(5, 200)) for _ in range(400)]
    poor = [re.sub(" ", draw.choice([" | ", "$$$ "]), sentence(draw, draw.randrange(5, 200))) for _ in range(400)]
    labels = np.array([1.0, 0.0] * 300, np.float32)
    model = quality.PassageAttention().fit([t for pair in zip(good[:300], poor[:300]) for t in pair], labels, steps=300)
    assert (model.scores(good[300:]) > 0.5).mean() > 0.95 and (model.scores(poor[300:]) < 0.5).mean() > 0.95

    rude = [t + " you vile rotten creature " + sentence(draw, 50) for t in good]
    inputs, network = toxicity.train([t for pair in zip(good[:300], rude[:300]) for t in pair], 1 - labels)
    assert (network.scores(inputs(good[300:])) < 0.5).mean() > 0.95 and (network.scores(inputs(rude[300:])) > 0.5).mean() > 0.95
    for scored in (quality.score_quality(docs, model), toxicity.score_toxicity(docs, inputs, network)):
        scores = [r.score for r in scored.select("score").collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_documents_stay_without_labels(spark, docs, tmp_path):
    spark.createDataFrame([(0, None), (-5, 1)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)).count() == docs.count()


def test_gradients_match_differences():
    network, draw = toxicity.RecurrentAttention(), np.random.default_rng(0)
    network.parameters = {k: v.astype(float) + 0.05 for k, v in network.parameters.items()}
    x, y = draw.standard_normal((5, 6, toxicity.INPUTS)), np.array([0, 1, 1, 0, 1.0])

    def loss():
        logits = network.logits(x)
        return float(np.mean(np.logaddexp(0, logits) - y * logits))

    for name, slope in network._gradients(x, y).items():
        values = network.parameters[name].reshape(-1)
        before = values[0]
        values[0] = before + 1e-3
        above = loss()
        values[0] = before - 1e-3
        assert slope.reshape(-1)[0] == pytest.approx((above - loss()) / 2e-3, abs=1e-5)
        values[0] = before


def test_empty_tables(docs, tokenizer):
    none = docs.limit(0)
    benchmark = none.select(F.col("doc_id").alias("item_id"), "text")
    for result in (near_duplicates.near_duplicates(none), language_model.score_texts(none, none),
                   decontamination.find_leaks(docs, benchmark), packing.pack_documents(none, tokenizer),
                   quality.score_quality(none, quality.PassageAttention())):
        assert result.count() == 0
    assert secrets.character_log_ratios(secrets.training_samples(none))[0] == 0
