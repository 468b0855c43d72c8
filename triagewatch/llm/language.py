"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A letter with its neighbours is bound
into one vector: their vectors, permuted by place, multiplied element by element. The
sum of a text's bound vectors is its profile, and that of all training texts of a
language is the language's prototype. A text gets the language whose prototype has
the largest cosine with its profile. Word edges count as a letter.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagewatch.llm import textbytes as tb

DIMENSIONS = 512
UNDETERMINED = "und"
#: Letters share this many random vectors; the first is that of a word's edge.
_VECTORS = 1 << 12
_BITS = 12


@cache
def _letters() -> np.ndarray:
    """By code point: which vector a letter has, upper and lower case alike; 0 for all else."""
    out = np.zeros(sys.maxunicode + 1, dtype=np.uint64)
    letters = [c for c in map(chr, range(len(out))) if c.isalpha()]
    lower = np.array([ord(c.lower()[0]) for c in letters], dtype=np.uint64)
    out[[ord(c) for c in letters]] = tb.mix(lower) % np.uint64(_VECTORS - 1) + np.uint64(1)
    return out


@cache
def _vectors(dimensions: int) -> list[np.ndarray]:
    """The letters' vectors, as permuted for the letter before, the letter itself and the one after."""
    cells = tb.mix(np.arange(1, _VECTORS * dimensions + 1, dtype=np.uint64)) >> np.uint64(63)
    signs = (cells.astype(np.int8) * 2 - 1).reshape(_VECTORS, dimensions)
    return [np.roll(signs, shift, axis=1) for shift in (2, 1, 0)]


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each letter with its neighbours as one number, and the text that it's from."""
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.minimum(np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets], len(codes))
    at = _letters()[codes]
    before, after = np.zeros_like(at), np.zeros_like(at)
    before[1:], after[:-1] = at[:-1], at[1:]
    inner = bounds[(bounds > 0) & (bounds < len(at))]
    before[inner], after[inner - 1] = 0, 0
    here = np.flatnonzero(at)
    grams = (before[here] << np.uint64(2 * _BITS)) | (at[here] << np.uint64(_BITS)) | after[here]
    return grams, np.searchsorted(bounds, here, "right") - 1


def _bound(grams: np.ndarray, dimensions: int) -> np.ndarray:
    a, b, c = _vectors(dimensions)
    low = np.uint64(_VECTORS - 1)
    return a[grams >> np.uint64(2 * _BITS)] * b[(grams >> np.uint64(_BITS)) & low] * c[grams & low]


def _profiles(grams: np.ndarray, owners: np.ndarray, n: int, dimensions: int) -> np.ndarray:
    """Sums of bound vectors by owner, 0 to n - 1."""
    keys, counts = np.unique((owners.astype(np.uint64) << np.uint64(3 * _BITS)) | grams, return_counts=True)
    distinct, at = np.unique(keys & np.uint64((1 << 3 * _BITS) - 1), return_inverse=True)
    vectors = _bound(distinct, dimensions).astype(np.float32)
    bounds = np.searchsorted(keys >> np.uint64(3 * _BITS), np.arange(n + 1, dtype=np.uint64))
    out = np.zeros((n, dimensions), dtype=np.float32)
    for i in np.flatnonzero(np.diff(bounds)):
        own = slice(bounds[i], bounds[i + 1])
        out[i] = counts[own].astype(np.float32) @ vectors[at[own]]
    return out


def learn_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang", dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Prototype of each language of ``docs``, from all of its texts; rows without a language or text don't count."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).dictionary_encode()
            for row, data, offsets in tb.pieces(batch.column(0)):
                grams, texts = _trigrams(data, offsets)
                found = _profiles(grams, names.indices.to_numpy()[row + texts], len(names.dictionary), dimensions)
                for name, profile in zip(names.dictionary.to_pylist(), found, strict=True):
                    if profile.any():
                        sums[name] = sums.get(name, 0) + profile.astype(np.int64)
        for name, profile in sums.items():
            yield pa.record_batch({"lang": [name] * dimensions, "at": np.arange(dimensions), "value": profile})

    sums = (docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(text, F.col(lang).cast("string"))
            .mapInArrow(add_up, "lang string, at long, value long").groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .toPandas().sort_values(["lang", "at"]))
    return {name: rows["value"].to_numpy(np.float64) for name, rows in sums.groupby("lang")}


def identify_language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Language and cosine (0 at least) of a text, as a struct of ``lang`` and ``score``.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if there are no prototypes. Of equally near languages the first by name counts.
    """
    names = sorted(prototypes)
    dimensions = len(prototypes[names[0]]) if names else DIMENSIONS
    units = np.array([prototypes[x] / max(np.linalg.norm(prototypes[x]), 1e-9) for x in names], np.float32).reshape(-1, dimensions)

    @F.arrow_udf("struct<lang string, score double>")
    def identify(texts: pa.Array) -> pa.Array:
        best, scores = [], []
        for _, data, offsets in tb.pieces(texts):
            grams, owners = _trigrams(data, offsets)
            n = len(offsets) - 1
            profiles = _profiles(grams, owners, n, dimensions)
            cosines = profiles @ units.T / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
            known = np.bincount(owners, minlength=n) > 0 if names else np.zeros(n, bool)
            top = cosines.argmax(axis=1) if names else np.zeros(n, int)
            best += [names[i] if k else UNDETERMINED for i, k in zip(top, known, strict=True)]
            scores += [min(max(float(cosines[i, j]), 0.0), 1.0) if k else 0.0 for i, (j, k) in enumerate(zip(top, known, strict=True))]
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    # else a filter on the language would have every text identified twice
    return identify.asNondeterministic()(text)


def part_of(key: Column, parts: int) -> Column:
    """A fixed part, 0 to ``parts`` - 1, that a row belongs to by its key; null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % parts
