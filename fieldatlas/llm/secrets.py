"""Finds secrets in texts: fixed patterns, and character models for random strings.

Three patterns find assignments (``token = ...``), access keys and long hex runs.
Beyond them, two first-order Markov models over characters, one of random strings
and one of ordinary identifiers, score every other long string; a stretch of it counts
as a secret when the log-likelihood ratio of the models is high there, whatever words are
joined to it.  Everything runs as Spark SQL expressions.

A span is ``struct<start, kind, end, value_start>``: code points, end exclusive, kind
as an index into ``KINDS``.  ``value_start`` is where the secret itself begins, after
``token = ``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.llm.tables import read_table

ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
SHORTEST_RUN = 16
BLOCK = 200
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{SHORTEST_RUN},}}"
IDENTIFIER = r"[A-Za-z_]{8,}"
KINDS = ("assign", "access", "hex", "random")

SPANS = "array<struct<start:bigint,kind:int,end:bigint,value_start:bigint>>"
# Characters a model tells apart: ASCII by code, everything else as code 0.
SYMBOLS = 128
RANDOM_CHARACTERS = 64
SEPARATORS, SEPARATED = "+/_=-", -1.5


def _spans(text: Column, pattern: str, kind: str, value_group: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern`` in ``text``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))

    def add(acc, part):
        start = acc["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        value = F.regexp_extract(part["match"], pattern, value_group) if value_group else part["match"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        (end - F.length(value)).alias("value_start"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    def add_block(acc, block):
        first = F.struct(acc["at"].alias("at"), none.alias("spans"))
        return F.aggregate(block, first, add, lambda own: F.struct(
            own["at"].alias("at"), F.concat(acc["spans"], own["spans"]).alias("spans")))

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    matches = F.filter(parts, lambda part: part["match"].isNotNull())
    # In blocks, because a list that grows is copied at each step.
    blocks = F.transform(F.sequence(F.lit(1), F.size(found), F.lit(BLOCK)), lambda i: F.slice(matches, i, BLOCK))
    return F.when(text.rlike(pattern), F.aggregate(blocks, start, add_block, lambda acc: acc["spans"])).otherwise(none)


def pattern_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by start, then kind.  An assigned value needs 12 characters."""
    assigned = F.filter(_spans(text, ASSIGN, "assign", 2), lambda s: s["end"] - s["value_start"] >= 12)
    return F.array_sort(F.concat(assigned, _spans(text, ACCESS, "access"), _spans(text, HEX, "hex")))


def _span_text(text: Column, span: Column) -> Column:
    return F.substring(text, (span["value_start"] + 1).cast("int"), (span["end"] - span["value_start"]).cast("int"))


def training_samples(docs: DataFrame, text: str = "text", max_samples: int = 20_000) -> DataFrame:
    """Labelled samples ``(sample, secret)`` out of texts in which a fixed pattern finds a secret.

    The secrets are what the patterns match, the ordinary identifiers the long words
    around them.  At most ``max_samples`` are kept of each label, chosen by hash.
    """
    found = docs.where(F.col(text).rlike(ASSIGN) | F.col(text).rlike(ACCESS)).select(
        F.col(text).alias("t"), pattern_spans(F.col(text)).alias("spans"))
    secrets = found.select(F.explode(F.transform("spans", lambda s: _span_text(F.col("t"), s))).alias("sample"))
    words = found.select(F.explode(F.regexp_extract_all("t", F.lit(IDENTIFIER), F.lit(0))).alias("sample"))

    def bounded(samples, label):
        return (samples.distinct().orderBy(F.xxhash64("sample"), "sample").limit(max_samples)
                .withColumn("secret", F.lit(label)))

    return bounded(secrets, True).unionByName(bounded(words, False))


def _codes(sample: Column) -> Column:
    """The model's symbols of a string: ASCII codes, 0 for any other character."""
    return F.transform(F.split(sample, ""), lambda c: F.when(F.ascii(c) < SYMBOLS, F.ascii(c)).otherwise(0))


def character_log_ratios(samples: DataFrame) -> list[float]:
    """log P(next | character) under random strings minus that under identifiers, for each pair.

    ``samples`` has ``sample`` and ``secret``.  Counts get one added, so a model without
    samples is uniform.  Half of the random strings' chances is spread over all characters of
    such strings, because samples can be few or all of one kind.  Identifiers also count in
    capitals and in camel case, and pairs they don't have are as likely as the second character
    is common.  Separators join words and secrets alike and cost a little, so that a stretch
    doesn't begin in the word before.  The result has SYMBOLS * SYMBOLS entries whatever the
    input.
    """
    forms = F.when(F.col("secret"), F.array("sample")).otherwise(
        F.array(F.concat("sample", F.initcap("sample")), F.upper("sample")))
    codes = samples.where(F.length("sample") > 1).select("secret", F.explode(forms).alias("sample")).select(
        "secret", _codes(F.col("sample")).alias("codes"))
    pairs = codes.select("secret", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("codes") - 1),
        lambda i: F.element_at("codes", i) * SYMBOLS + F.element_at("codes", i + 1))).alias("pair"))
    counts = {(r["secret"], r["pair"]): r["count"] for r in pairs.groupBy("secret", "pair").count().collect()}

    letters = [sum(counts.get((False, first * SYMBOLS + second), 0) for first in range(SYMBOLS)) + 1
               for second in range(SYMBOLS)]
    usual = [n / sum(letters) for n in letters]

    def chances(secret: bool, first: int) -> list[float]:
        row = [counts.get((secret, first * SYMBOLS + second), 0) + 1 + (0 if secret else SYMBOLS * usual[second])
               for second in range(SYMBOLS)]
        return [n / sum(row) for n in row]

    out = []
    for first in range(SYMBOLS):
        random, ordinary = chances(True, first), chances(False, first)
        for second in range(SYMBOLS):
            pair = chr(first) + chr(second)
            out.append(math.log((random[second] + 1 / RANDOM_CHARACTERS) / 2 / ordinary[second]) if pair.isalnum()
                       else SEPARATED if set(pair) & set(SEPARATORS) else 0.0)
    return out


def _stretches(scores: Column, floor: Column) -> Column:
    """``struct<start, end>`` of the stretches whose scores add up to ``floor`` or more.

    ``scores`` holds one score for each pair of neighbouring characters.  A stretch ends where
    its sum is highest, and the next one begins once the sum has fallen to 0 or by ``floor``.
    """
    def with_best(acc, best, end):
        return F.when(best >= floor, F.concat(acc["found"], F.array(F.struct(
            acc["start"].alias("start"), end.alias("end"))))).otherwise(acc["found"])

    def add(acc, score):
        total, at = acc["total"] + score, acc["at"] + 1
        best = F.greatest(total, acc["best"])
        end = F.when(total > acc["best"], at + 1).otherwise(acc["end"])
        over = (total <= 0) | (total <= best - floor)
        return F.struct(
            at.alias("at"), F.when(over, 0.0).otherwise(total).alias("total"),
            F.when(over, at).otherwise(acc["start"]).alias("start"), F.when(over, 0.0).otherwise(best).alias("best"),
            end.alias("end"), F.when(over, with_best(acc, best, end)).otherwise(acc["found"]).alias("found"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("total"), F.lit(0).alias("start"), F.lit(0.0).alias("best"),
                     F.lit(0).alias("end"), none.alias("found"))
    return F.aggregate(scores, start, add, lambda acc: with_best(acc, acc["best"], acc["end"]))


def random_spans(text: Column, log_ratios: list[float], min_score: float) -> Column:
    """Spans of stretches that the model of random strings explains better by ``min_score`` or more.

    Stretches are looked for in long strings and widened to whole parts between separators.
    Long strings have more stretches that score high by chance; the score asked for grows with
    the logarithm of their length.
    """
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in log_ratios)), ",").cast("array<double>")

    def scores(run):
        codes = _codes(run)
        pairs = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"), F.slice(codes, 2, F.size(codes)).alias("b"))
        return F.transform(F.filter(pairs, lambda p: p["b"].isNotNull()),
                           lambda p: F.get(table, p["a"] * SYMBOLS + p["b"]))

    def widened(span, run, stretch):
        before = F.regexp_extract(F.substring(run, F.lit(1), stretch["start"]), "[A-Za-z0-9]*$", 0)
        after = F.regexp_extract(F.substring(run, stretch["end"] + 1, F.length(run)), "^[A-Za-z0-9]*(=+$)?", 0)
        start = span["start"] + stretch["start"] - F.length(before)
        return F.struct(start.alias("start"), F.lit(KINDS.index("random")).alias("kind"),
                        (span["start"] + stretch["end"] + F.length(after)).alias("end"), start.alias("value_start"))

    def secrets_in(found):
        span, run, floor = found["span"], found["run"], found["floor"]
        return F.array_distinct(F.transform(_stretches(scores(run), floor), lambda stretch: widened(span, run, stretch)))

    # Each run comes from the match itself, since cutting it out of a long text takes long.
    spans = F.arrays_zip(_spans(text, CANDIDATE, "random").alias("span"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("run"))
    runs = F.transform(spans, lambda s: F.struct(s["span"].alias("span"), s["run"].alias("run"), (
        min_score + F.log((s["span"]["end"] - s["span"]["start"]) / SHORTEST_RUN)).alias("floor")))
    return F.flatten(F.transform(runs, secrets_in))


def _apart(own: Column, patterns: Column) -> Column:
    """The spans in ``own`` that overlap none in ``patterns``, found by two passes over all of them in order."""
    def sweep(spans, edge, clear, moved):
        def step(acc, s):
            kept = F.when(clear(acc["edge"], s), F.concat(acc["kept"], F.array(s))).otherwise(acc["kept"])
            is_own = s["kind"] == KINDS.index("random")
            return F.struct(F.when(is_own, acc["edge"]).otherwise(moved(acc["edge"], s)).alias("edge"),
                            F.when(is_own, kept).otherwise(acc["kept"]).alias("kept"))

        start = F.struct(F.lit(edge).cast("bigint").alias("edge"), F.array().cast(SPANS).alias("kept"))
        return F.aggregate(spans, start, step, lambda acc: acc["kept"])

    after = sweep(F.reverse(F.array_sort(F.concat(own, patterns))), 2**62, lambda edge, s: edge >= s["end"], lambda edge, s: s["start"])
    return F.when(F.size(own) == 0, own).otherwise(sweep(
        F.array_sort(F.concat(after, patterns)), 0, lambda edge, s: edge <= s["start"], lambda edge, s: F.greatest(edge, s["end"])))


def find_secrets(docs: DataFrame, log_ratios: list[float], text: str = "text", min_score: float = 10.0) -> DataFrame:
    """``docs`` with columns ``pattern_spans`` and ``secret_spans`` (those and the models' own).

    A span of the models that overlaps one of the patterns' is left out.  Null and empty
    texts have no spans.  Existing columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumns({"pattern_spans": pattern_spans(whole),
                              "secret_spans": random_spans(whole, log_ratios, min_score)})
    own = _apart(F.col("secret_spans"), F.col("pattern_spans"))
    return found.withColumn("secret_spans", F.array_sort(F.concat("pattern_spans", own)))


def redacted(text: Column, spans: Column, placeholder: str = "[SECRET]") -> Column:
    """``text`` with every secret value replaced; values that overlap become one placeholder."""
    def cut(acc, span):
        gap = F.substring(text, (acc["at"] + 1).cast("int"), (span["value_start"] - acc["at"]).cast("int"))
        fresh = span["value_start"] >= acc["at"]
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(acc["out"], gap, F.lit(placeholder))).otherwise(acc["out"]).alias("out"))

    by_value = F.array_sort(F.transform(spans, lambda s: F.struct(s["value_start"].alias("value_start"),
                                                                  s["end"].alias("end"))))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(by_value, start, cut, lambda acc: F.concat(
        acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text))))).otherwise(text)


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, character_log_ratios(training_samples(docs)))

    def count(kind):
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")

    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(_listed(F.col("pattern_spans")), 256).alias("base_sha256"),
                        _listed(F.col("secret_spans")).alias("spans"))
