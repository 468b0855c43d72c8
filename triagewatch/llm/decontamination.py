"""Passages of benchmark items in documents.

An item's windows are its runs of 13 words, or the whole item if it has fewer. A
document that holds a window holds all of the window's shingles, so it is enough to
look documents up by one of them: a set join whose threshold is full containment has
a prefix of one token. Shingles are ordered by how rare they are in the documents,
and each window joins by its rarest. A window must then fit between the document's
first and last word, and all of its words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagewatch.llm import textbytes as tb
from triagewatch.session import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: A document is contaminated from this share of words inside benchmark windows on, as 1 in so many.
ONE_WORD_IN = 20
#: Tasks get the shingles of this many windows at once (up to 24 bytes each); more windows are looked up in further passes.
BLOCK_WINDOWS = 2_000_000


def _windows(benchmark: DataFrame, item: str, text: str, width: int) -> DataFrame:
    """Distinct windows: ``words`` (hashes), ``grams`` (hashes of shingles, by position) and the ``items`` with it."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in tb.pieces(batch.column(1)):
                words = tb.Words(data, offsets, tb.ALNUM)
                hashes, out = words.hashes(), []
                for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                    for start in range(a, max(b - width, a) + 1 if b > a else a):
                        window = hashes[start:min(start + width, b)]
                        out.append((row + i, window, tb.shingle_hashes(window, min(SHINGLE_WORDS, len(window)))))
                if out:
                    at, found, grams = zip(*out, strict=True)
                    yield pa.record_batch({
                        "item": batch.column(0).take(pa.array(at)),
                        "words": tb.lists(np.concatenate(found).view(np.int64), [len(x) for x in found], pa.int64()),
                        "grams": tb.lists(np.concatenate(grams).view(np.int64), [len(x) for x in grams], pa.int64())})

    items = benchmark.select(F.col(item).cast("string").alias("item"), text)
    return items.mapInArrow(rows, "item string, words array<long>, grams array<long>").groupBy("words").agg(
        F.first("grams").alias("grams"), F.collect_set("item").alias("items"))


class _Lookup:
    """Finds which of some words start one of the given shingles."""

    def __init__(self, grams: np.ndarray, sizes: list[int]):
        self.grams, self.sizes = np.sort(grams.view(np.uint64)), sizes
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.grams & np.uint64(len(self.seen) - 1)] = True

    def __call__(self, words: tb.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in order of size and place, and the shingles there."""
        at, found = [], []
        last = np.repeat(words.bounds[1:], np.diff(words.bounds))
        for size in self.sizes if len(self.grams) else []:
            runs = tb.shingle_hashes(hashes, size)
            here = np.flatnonzero(self.seen[runs & np.uint64(len(self.seen) - 1)])
            here = here[here + size <= last[here]]
            near = np.minimum(np.searchsorted(self.grams, runs[here]), len(self.grams) - 1)
            here = here[self.grams[near] == runs[here]]
            at.append(here)
            found.append(runs[here])
        return (np.concatenate(at), np.concatenate(found)) if at else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _lookup(windows: DataFrame, grams: DataFrame) -> _Lookup:
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect()]
    return _Lookup(grams.distinct().toPandas()["gram"].to_numpy(np.int64), sorted(sizes))


def _joined_by_rarest(docs: DataFrame, text: str, windows: DataFrame) -> DataFrame:
    """``windows`` with ``gram``, their shingle that is rarest in the documents, and its position ``offset``."""
    cells = windows.select(F.monotonically_increasing_id().alias("window"), "words", "items", F.posexplode("grams").alias("offset", "gram"))
    cells = materialize(cells)
    shared = docs.sparkSession.sparkContext.broadcast(_lookup(windows, cells.select("gram")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in tb.pieces(batch.column(0)):
                words = tb.Words(data, offsets, tb.ALNUM)
                grams, n = np.unique(shared.value(words, words.hashes())[1], return_counts=True)
                yield pa.record_batch({"gram": grams.view(np.int64), "n": n})

    counts = docs.select(text).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    best = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram", "offset")).alias("best")
    return cells.join(counts, "gram", "left").groupBy("window").agg(
        best, F.first("words").alias("words"), F.first("items").alias("items")).select("words", "items", "best.gram", "best.offset")


def _candidates(docs: DataFrame, key: str, text: str, windows: DataFrame, width: int) -> DataFrame:
    """A row per document: ``key``, ``print`` (of its words), ``n_words``, and ``found``: where it has a
    window's shingle, with the words around."""
    shared = docs.sparkSession.sparkContext.broadcast(_lookup(windows, windows.select("gram")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in tb.pieces(batch.column(1)):
                words = tb.Words(data, offsets, tb.ALNUM)
                hashes = words.hashes()
                at, grams = shared.value(words, hashes)
                order = np.argsort(at, kind="stable")
                at, grams = at[order], grams[order]
                per_text = np.diff(np.searchsorted(at, words.bounds))
                first = np.repeat(words.bounds[:-1], per_text)
                low = np.maximum(at - width + 1, first)
                high = np.minimum(at + width, np.repeat(words.bounds[1:], per_text))
                around = np.repeat(low - np.append(0, np.cumsum(high - low))[:-1], high - low) + np.arange((high - low).sum())
                found = pa.StructArray.from_arrays([
                    pa.array(at - first, pa.int32()), pa.array(low - first, pa.int32()), pa.array(grams.view(np.int64)),
                    tb.lists(hashes[around].view(np.int64), high - low, pa.int64())], names=["at", "low", "gram", "around"])
                yield pa.record_batch({
                    key: batch.column(0).slice(row, len(offsets) - 1), "print": words.prints(hashes),
                    "n_words": np.diff(words.bounds),
                    "found": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_text)).astype(np.int32)), found)})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        rows, f"`{key}` {kind}, print long, n_words long, found array<struct<at int, low int, gram long, around array<long>>>")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                            item_text: str = "text", width: int = WINDOW_WORDS, one_in: int = ONE_WORD_IN,
                            block: int = BLOCK_WINDOWS) -> DataFrame:
    """Which benchmark items each document has passages of, and how much of it they are.

    Returns a row for each of ``docs``: ``key``, ``n_words``, ``n_hit`` (words inside
    any occurrence of a window), ``items`` (sorted ids, as strings, of items with such
    windows) and ``contaminated``. Words are runs of letters, digits and non-ASCII
    characters, A-Z as a-z. Null and empty texts have no words, and items without
    words have no windows; an item with a null id still hits words but isn't listed.
    Repeated documents and items are allowed, other columns are ignored, and either
    table may be empty.
    """
    windows = materialize(_windows(benchmark, item, item_text, width))
    blocks = max(1, -(-windows.count() // block))
    rows = hits = None
    for i in range(blocks):
        part = materialize(_joined_by_rarest(docs, text, windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == i)))
        found = materialize(_candidates(docs, key, text, part, width))
        rows = rows or found.drop("found")
        start, end = F.expr("at - offset"), F.expr("at - offset + size(words)")
        new = (found.where(F.size("found") > 0).dropDuplicates(["print", "n_words"])
               .select("print", "n_words", F.inline("found")).join(part, "gram")
               .where((start >= 0) & (end <= F.col("n_words")))
               .where(F.slice("around", F.greatest(start - F.col("low"), F.lit(0)) + 1, F.size("words")) == F.col("words"))
               .select("print", "n_words", start.alias("start"), end.alias("end"), "items"))
        hits = new if hits is None else hits.unionByName(new)
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda x, span: F.struct((x["words"] + F.greatest(span["end"] - F.greatest(span["start"], x["end"]), F.lit(0))).alias("words"),
                                 F.greatest(x["end"], span["end"]).alias("end")))["words"]
    hits = hits.groupBy("print", "n_words").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    hits = hits.select("print", "n_words", covered.cast("long").alias("n_hit"), "items")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.join(hits, ["print", "n_words"], "left").select(
        key, "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"))
