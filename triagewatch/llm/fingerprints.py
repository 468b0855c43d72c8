"""Short fingerprints of texts, whose likeness estimates how many word shingles two texts share.

Each shingle is hashed once. The hash's first bits choose one of the fingerprint's
bins, and a bin keeps its least hash. A bin that got none takes the value of another
one: each bin has an order of its own in which it asks all others, the same for every
text, and the first that has a value gives it. Of each bin's value only the last four
bits of a hash are stored, as one hexadecimal digit. One in sixteen digits of unlike texts is
equal by chance, which the likeness allows for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Bins are numbered by this many bits. Of 256 bins, the likeness is off by 0.03 at most (standard deviation).
BIN_BITS = 8
BINS = 1 << BIN_BITS
#: Values that a stored digit can take.
DIGITS = 16
#: Bins that an empty one asks one by one, before it orders those that are filled.
PROBES = 12


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row, however often it is used; for results that aren't lists.

    The least of one value is that value. Taking it by its index would look up its type for each row anew.
    """
    return F.array_min(F.transform(F.array(value), use))


def _let_list(value: Column, use: Callable[[Column], Column]) -> Column:
    """As ``_let``, for results that are lists."""
    return F.flatten(F.transform(F.array(value), use))


def _shingles(text: Column, size: int) -> Column:
    """Hashes of a text's runs of ``size`` words in ascending order; a text of fewer words is one run."""
    def runs(words: Column) -> Column:
        def run(word: Column, at: Column) -> Column:
            return F.xxhash64(word, *(F.get(words, at + i) for i in range(1, size)))

        return F.transform(F.slice(words, 1, F.greatest(F.size(words) - size + 1, F.least(F.size(words), F.lit(1)))), run)

    words = F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")
    return F.sort_array(_let_list(words, runs))


def _filled(hashes: Column) -> Column:
    """The least hash of each bin that has any, in ascending order."""
    # the first bits of ascending hashes change where a bin ends
    return F.filter(hashes, lambda x, i: F.coalesce(F.shiftrightunsigned(x.bitwiseXOR(F.get(hashes, i - 1)), 64 - BIN_BITS), F.lit(1)) > 0)


def _bin(value: Column) -> Column:
    """The number of a hash's bin; signed hashes start in the middle."""
    return (F.shiftright(value, 64 - BIN_BITS) + BINS // 2).cast("int")


def _digits(filled: Column) -> Column:
    """The digit of every bin. An empty one asks others, in a random order of its own, until one is filled.

    A digit depends on the bin too, so that a value which several bins have takes part in several chances, not one.
    """
    def empty(n: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("long"), n)

    def after(x: Column, i: Column) -> Column:
        return F.array(empty(_bin(x) - F.coalesce(_bin(F.get(filled, i - 1)), F.lit(-1)) - 1), F.array(x))

    def fill(bins: Column) -> Column:
        def digit(x: Column, i: Column) -> Column:
            tried = [F.get(bins, F.hash(i, F.lit(t)).bitwiseAND(BINS - 1)) for t in range(PROBES)]
            rest = F.transform(filled, lambda y: F.struct(F.hash(i, _bin(y)), y.alias("value")))
            return F.hash(F.coalesce(x, *tried, F.array_min(rest)["value"]), i).bitwiseAND(DIGITS - 1)

        return F.transform(bins, digit)

    last = _bin(F.element_at(filled, -1))
    return _let_list(F.flatten(F.array(F.flatten(F.flatten(F.transform(filled, after))), empty(BINS - 1 - last))), fill)


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """A text's fingerprint, a string of 256 hexadecimal digits.

    Words are runs without white space, in lower case; a text of fewer than ``size``
    words is one shingle. A null, empty or blank text has an empty fingerprint.
    """
    def packed(filled: Column) -> Column:
        return F.when(F.size(filled) > 0, F.array_join(F.transform(_digits(filled), lambda x: F.lower(F.hex(x))), "")).otherwise("")

    return _let(_let_list(_shingles(F.coalesce(text, F.lit("")), size), _filled), packed)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of shingles that two fingerprinted texts have in common.

    Two empty fingerprints are alike, an empty and another one aren't.
    """
    equal = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda x: x)) / BINS
    by_chance = 1 / DIGITS
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(
        F.greatest(F.lit(0.0), (equal - by_chance) / (1 - by_chance)))
