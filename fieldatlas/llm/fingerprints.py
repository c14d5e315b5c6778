"""Fingerprints of texts as invertible Bloom lookup tables of their sentences.

A text is a set of digests of its passages: single sentences at its beginning, so that short
texts can be compared too, and further on a few sentences together.  Long sentences are cut
into pieces.  The digests go to buckets by their own bits, and
each bucket is a small table: a digest is added to one cell in each of three rows, and a
cell keeps the number of its digests and the XOR of them and of their check values.
Subtracting two versions' tables cancels the passages they share.  What is left is
peeled: a cell with a single digest gives it away, the digest is taken out of its other
cells, and so on until the tables are empty.  The recovered digests are the passages
that differ.  A bucket that can't be peeled is built again twice as wide with other cells,
twice at most; digests that still hide behind each other are then compared directly.

Buckets hold four digests at most on average, so the work grows in proportion to the text.
Everything is Spark SQL expressions over one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PER_BUCKET, WIDTH = 4, 4
ROW_SHIFTS = (16, 28, 40)  # the bits of a digest that choose its cell in each row
LONG = 200  # characters; longer sentences are cut
WORDS_PER_PIECE, CHARACTERS_PER_PIECE = 16, 64
SINGLE, TOGETHER = 8, 6  # the sentences at the beginning that stand alone, and about how many stand together after them
ATTEMPTS, PEELS = 3, 10


def _cut_by_words(part: Column) -> Column:
    """Pieces of about 16 words, each ending in a word whose hash says so."""
    return F.split(F.array_join(F.transform(F.split(part, "(?<= )"), lambda word: F.when(
        F.pmod(F.xxhash64(word), F.lit(WORDS_PER_PIECE)) == 0, F.concat(word, F.lit("\n"))).otherwise(word)), ""), "\n")


def _cut_by_characters(part: Column) -> Column:
    """Pieces of about 64 characters, each ending in two characters whose hash says so."""
    before = F.split(F.concat(F.lit(" "), part), "")
    return F.split(F.array_join(F.zip_with(F.split(part, ""), before, lambda own, last: F.when(
        F.pmod(F.xxhash64(last, own), F.lit(CHARACTERS_PER_PIECE)) == 0, F.concat(own, F.lit("\n"))).otherwise(own)),
        ""), "\n")


def _cut_long(parts: Column, cut) -> Column:
    return F.flatten(F.transform(parts, lambda p: F.when(F.length(p) > LONG, cut(p)).otherwise(F.array(p))))


def _together(parts: Column) -> Column:
    """Passages of about six parts, each ending in a part whose hash says so; the first eight parts stand alone."""
    return F.split(F.array_join(F.transform(parts, lambda p, i: F.when(
        (i < SINGLE) | (F.pmod(F.xxhash64(p), F.lit(TOGETHER)) == 0), F.concat(p, F.lit("\n"))).otherwise(p)), " "), "\n")


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's passages; none for null or blank texts.

    Sentences end at line breaks too.  Those of more than 200 characters are cut where their
    own words say so, and what is still longer, as text without spaces, where its characters
    do.  Where passages end depends on the sentences at their ends alone.  An edit therefore
    changes only the passages around it, and the others stay recognisable.
    """
    sentences = F.split(F.coalesce(text, F.lit("")), r"\n|(?<=[.!?]) ")
    parts = _together(_cut_long(_cut_long(sentences, _cut_by_words), _cut_by_characters))
    return F.array_distinct(F.transform(F.filter(parts, lambda p: F.trim(p) != ""), lambda p: F.xxhash64(p)))


# The functions below build SQL out of SQL.  Keys are array<struct<n, key>>: a digest and
# how often it counts, 1 or -1.


def _keys(digests: str, n: int = 1) -> str:
    return f"transform({digests}, digest -> named_struct('n', {n}, 'key', digest))"


def _let(name: str, value: str, use: str) -> str:
    """SQL for ``use``, in which ``name`` is ``value``, computed once."""
    return f"get(transform(array({value}), {name} -> {use}), 0)"


def _bits(n_digests: str) -> str:
    """How many bits choose the bucket, for at most four digests in a bucket on average."""
    return f"cast(ceil(log2(greatest({n_digests} / {PER_BUCKET}, 1))) as int)"


def _buckets(keys: str, bits: str) -> str:
    """The keys in ``2**bits`` buckets, found in two steps so that long texts stay cheap."""
    low, high = f"shiftleft(1, {bits} div 2)", f"shiftleft(1, {bits} - {bits} div 2)"
    fine = (f"transform(sequence(0, {high} - 1), j -> filter(coarse, k -> "
            f"pmod(shiftright(k.key, {bits} div 2), {high}) = j))")
    coarse = f"filter({keys}, k -> pmod(k.key, {low}) = i)"
    return f"flatten(transform(sequence(0, {low} - 1), i -> {_let('coarse', coarse, fine)}))"


def _table(keys: str, width: int) -> str:
    """Three rows of ``width`` cells ``struct<n, key, check>`` that hold the keys."""
    def row(shift):
        return f"""transform(sequence(0, {width - 1}), i -> aggregate({keys},
            named_struct('n', 0, 'key', 0L, 'check', 0),
            (cell, k) -> if(pmod(shiftright(k.key, {shift}), {width}) = i, named_struct(
                'n', cell.n + k.n, 'key', cell.key ^ k.key, 'check', cell.check ^ hash(k.key)), cell)))"""

    return f"concat({', '.join(row(shift) for shift in ROW_SHIFTS)})"


def _subtracted(a: str, b: str) -> str:
    return (f"zip_with({a}, {b}, (x, y) -> named_struct("
            "'n', x.n - y.n, 'key', x.key ^ y.key, 'check', x.check ^ y.check))")


def _peeled(cells: str, width: int) -> str:
    """The keys in a subtracted table; null if it can't be emptied."""
    single = """array_distinct(transform(filter(state.cells, c -> abs(c.n) = 1 and hash(c.key) = c.check),
                                         c -> named_struct('n', c.n, 'key', c.key)))"""
    peel = f"""if(size(single) = 0, named_struct('cells', state.cells, 'found', state.found, 'more', false),
        named_struct('cells', {_subtracted('state.cells', _table('single', width))},
                     'found', concat(state.found, single), 'more', true))"""
    return f"""aggregate(sequence(1, {PEELS}),
        named_struct('cells', {cells}, 'found', cast(array() as array<struct<n:int,key:bigint>>), 'more', true),
        (state, round) -> if(state.more, {_let('single', single, peel)}, state),
        state -> if(exists(state.cells, c -> c.n != 0 or c.key != 0), null, state.found))"""


def _differing(a: str, b: str) -> str:
    attempts = [_peeled(_subtracted(_table("pair.a", w), _table("pair.b", w)), w)
                for w in (WIDTH << i for i in range(ATTEMPTS))]
    compared = ("concat(array_except(pair.a, pair.b), transform(array_except(pair.b, pair.a), "
                "k -> named_struct('n', -1, 'key', k.key)))")
    bits = _bits(f"greatest(size({a}), size({b}))")
    return f"""flatten(transform(
        zip_with({_buckets(_keys(a), bits)}, {_buckets(_keys(b), bits)}, (a, b) -> named_struct('a', a, 'b', b)),
        pair -> coalesce({', '.join(attempts)}, {compared})))"""


def differing_digests(a: str, b: str) -> Column:
    """The digests in only one of the columns ``a`` and ``b``, ``array<struct<n, key>>``.

    n is 1 for a digest of ``a`` and -1 for one of ``b``.
    """
    return F.expr(_differing(a, b))


def fingerprint(digests: str) -> Column:
    """The table of column ``digests`` as a string: the buckets' full cells as ``place.count.key.check``."""
    printed = f"""array_join(transform({_table('bucket', WIDTH)}, (c, place) -> if(c.n > 0,
        concat_ws('.', place, c.n, hex(c.key), hex(c.check)), null)), ',')"""
    return F.expr(f"array_join(transform({_buckets(_keys(digests), _bits(f'size({digests})'))}, "
                  f"bucket -> {printed}), '|')")


def likeness(a: str, b: str) -> Column:
    """The share of two versions' passages that both have, 0 to 1; two empty versions are alike."""
    return F.expr(f"if(size({a}) + size({b}) = 0, 1D, 1D - size({_differing(a, b)}) / (size({a}) + size({b})))")


def compare_versions(versions: DataFrame, key: str = "doc_id", other: str = "next_id") -> DataFrame:
    """Fingerprints of every text and its edited version, and how alike texts are.

    ``versions`` has ``digests`` and ``edited_digests`` (see ``paragraph_digests``) and in
    ``other`` the key of another row to compare with.  Adds ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``; a row whose ``other`` doesn't
    exist is compared with an empty text.
    """
    others = versions.select(F.col(key).alias(other), F.col("digests").alias("other_digests"))
    none = F.array().cast("array<bigint>")
    paired = versions.join(others, other, "left").withColumn("other_digests", F.coalesce("other_digests", none))
    return paired.withColumns({
        "fingerprint": fingerprint("digests"),
        "edited_fingerprint": fingerprint("edited_digests"),
        "near_edited": likeness("digests", "edited_digests"),
        "near_next": likeness("digests", "other_digests"),
    }).drop("digests", "edited_digests", "other_digests")
