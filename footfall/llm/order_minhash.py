"""Order MinHash signatures: fingerprints whose likeness follows the edit distance of texts.

Plain MinHash sees a text as a set and can't tell a text from its shuffled words. Here every run of
words is numbered by its occurrence, so repetitions count, and each part of a signature hashes several
of the smallest runs together in the order in which the text has them.

One hash per run serves all parts: its first bits choose the part and the others the order within it.
Everything is a column expression over the text, so that signatures are computed where the rows are.

Words are runs of characters without white space, cut after 16 characters. Null and empty texts have the
empty signature, which is fully alike to itself and to nothing else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bits of a number that hold a run's place in the text; the rest holds its hash.
PLACE_BITS = 24
PLACE = (1 << PLACE_BITS) - 1


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _same(a: Column, b: Column, ignored_bits: int) -> Column:
    return F.shiftright(a.bitwiseXOR(b), ignored_bits) == 0


def numbered_runs(text: Column, run: int) -> Column:
    """Sorted hashes of all occurrence-numbered runs of ``run`` words, each with its place in the low bits.

    Runs at the end of the text are shorter. The first occurrence keeps the run's hash, and later ones
    hash it with their number.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S{1,16}"), F.lit(0))
    hashes = _with(words, lambda w: F.transform(w, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, run)))
                                                .bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("bigint"))))

    def numbered(h: Column) -> Column:
        starts = F.filter(F.transform(h, lambda x, i: F.when((i == 0) | ~_same(x, F.get(h, i - 1), PLACE_BITS), i)),
                          lambda i: i.isNotNull())
        repeated = F.flatten(_with(starts, lambda s: F.transform(s, lambda at, k: F.sequence(
            F.lit(0), F.coalesce(F.get(s, k + 1), F.size(h)) - at - 1))))
        again = F.zip_with(h, repeated, lambda x, n: F.when(n == 0, x).otherwise(
            F.xxhash64(F.shiftright(x, PLACE_BITS), n).bitwiseAND(F.lit(~PLACE)).bitwiseOR(x.bitwiseAND(F.lit(PLACE)))))
        return _with(starts, lambda s: F.when(F.size(s) == F.size(h), h).otherwise(F.array_sort(again)))

    return _with(F.sort_array(hashes), numbered)


def signature(text: Column, parts: int = 64, together: int = 2, run: int = 3) -> Column:
    """The signature of a text: an array with one number for each part (a power of two) that has runs.

    ``together`` smallest runs are hashed in text order; the number's high half is the part.
    """
    low = 64 - (parts - 1).bit_length()

    def smallest(h: Column) -> Column:
        return F.filter(h, lambda x, i: (i < together) | ~_same(x, F.get(h, i - together), low))

    def hashed(s: Column) -> Column:
        def part(x: Column, i: Column) -> Column:
            own = F.filter(F.slice(s, i + 1, together), lambda y: _same(x, y, low))
            ordered = F.transform(F.array_sort(F.transform(own, lambda y: F.struct(y.bitwiseAND(F.lit(PLACE)).alias("place"), F.shiftright(
                y, PLACE_BITS).alias("hash")))), lambda y: y["hash"])
            number = F.shiftleft(F.shiftrightunsigned(x, low), 32).bitwiseOR(F.xxhash64(ordered).bitwiseAND(F.lit(2**32 - 1)))
            return F.when((i == 0) | ~_same(x, F.get(s, i - 1), low), number)

        return F.filter(F.transform(s, part), lambda x: x.isNotNull())

    return _with(_with(numbered_runs(text, run), smallest), hashed)


def as_text(signature: Column) -> Column:
    """A signature as hexadecimal text: ten digits for each part."""
    return F.concat_ws("", F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x)), 10, "0")))


def likeness(a: Column, b: Column) -> Column:
    """Share of parts, of those that either signature has, which agree: 0 to 1."""
    parts = F.size(F.array_distinct(F.transform(F.concat(a, b), lambda x: F.shiftright(x, 32))))
    return F.when(parts == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / parts)
