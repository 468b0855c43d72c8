"""Column expressions and steps that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """A-Z to a-z; every other character stays, so positions and lengths do too."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(value: Column) -> Column:
    """128 bits that stand for a value, as two longs."""
    return F.array(F.xxhash64(F.lit(1), value), F.xxhash64(F.lit(2), value))


def most_frequent(counts: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Split rows by a least value of ``n``, so that at most ``most`` rows reach it."""
    sizes = sorted(((r["n"], r["count"]) for r in counts.groupBy("n").count().collect()), reverse=True)
    least, total = float("inf"), 0
    for n, count in sizes:
        total += count
        if total > most:
            break
        least = n
    return counts.where(F.col("n") >= least), counts.where(F.col("n") < least)
