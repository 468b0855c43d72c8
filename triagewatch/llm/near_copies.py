"""Groups of near copies: documents whose sets of word shingles are almost the same.

The documents and their shingles form a sparse incidence matrix, and a document's
overlaps with others are its row of that matrix times its transpose. The product
is taken in two blocks of columns:

* The first block has, of each row, its rarest shingles, as many as a pair above
  the threshold must share at least four of (a bound that follows from the row's
  size). Overlaps are counted there, and pairs with fewer are discarded.
* The rest is multiplied only for pairs that are left, if the sizes of both rows
  still allow the threshold.

Equal rows count as one. Groups are what is wanted, not all their pairs, so a
column's rows are first compared with one of them each, the one with the fewest
shingles that are rarer still; rows that are then in different groups are compared
with each other. No link between groups is lost, and
thousands of copies of one document cost thousands of comparisons, not millions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagewatch.llm import textbytes as tb
from triagewatch.llm.columns import most_frequent
from triagewatch.llm.components import connected_components
from triagewatch.session import discard, materialize

SHINGLE_WORDS = 3
#: Pairs link when 100 times their overlap is at least this many times their union.
MIN_PERCENT = 90
#: Shingles that similar rows must share in the first block.
MIN_SHARED = 4
#: At most so many of the most frequent shingles are known as such when a row's rarest are
#: picked. Any order of shingles gives the same groups; this one keeps passages that
#: many documents share out of the first block.
FREQUENT_SHINGLES = 1_000_000
#: Documents to compare are found by a broadcast of their ids up to this number, else by a shuffled join.
BROADCAST_IDS = 1_000_000


def document_shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in ascending order; a text of fewer words is one shingle."""
    for _, data, offsets in tb.pieces(texts):
        words = tb.Words(data, offsets, tb.NONSPACE)
        hashes = words.hashes()
        runs = tb.shingle_hashes(hashes, size)
        for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            else:
                yield tb.shingle_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def _frequent(docs: DataFrame, text: str, size: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in ascending order, with their numbers of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, rows = [], 0
            for shingles in document_shingles(batch.column(0), size):
                held.append(shingles)
                rows += len(shingles)
                if rows > 4_000_000:
                    yield repeated(held)
                    held, rows = [], 0
            if held:
                yield repeated(held)

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts > 1
        return pa.record_batch({"gram": keys[often].view(np.int64), "n": counts[often]})

    counts = materialize(docs.select(text).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")))
    top = most_frequent(counts, most)[0].toArrow()
    keys = top["gram"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], top["n"].to_numpy()[order]


def _class(grams: np.ndarray) -> np.uint64:
    """A number that stands for a whole set of shingles."""
    with np.errstate(over="ignore"):
        return tb.mix(np.array([tb.mix(grams).sum() + np.uint64(len(grams))], np.uint64))[0] if len(grams) else np.uint64(0)


def incidence(docs: DataFrame, key: str, text: str, size: int, percent: int, most: int) -> DataFrame:
    """A row per document: ``key``, ``n_shingles``, ``class`` (of equal sets) and ``rarest``, its first block.

    ``class`` is null for documents without words.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs, text, size, most))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        for batch in batches:
            sizes, classes, rarest = [], [], []
            for grams in document_shingles(batch.column(1), size):
                n = len(grams)
                sizes.append(n)
                classes.append(_class(grams))
                if len(known) and n:
                    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                    grams = grams[np.argsort(np.where(known[at] == grams, counts[at], 0), kind="stable")]
                rarest.append(grams[:n - -(-n * percent // 100) + MIN_SHARED] if n else grams)
            sizes = np.array(sizes, np.int64)
            yield pa.record_batch({
                key: batch.column(0),
                "n_shingles": sizes,
                "class": pa.array(np.array(classes, np.uint64).view(np.int64), mask=sizes == 0),
                "rarest": tb.lists(np.concatenate(rarest).view(np.int64) if rarest else [], [len(x) for x in rarest], pa.int64()),
            })

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(rows, f"`{key}` {kind}, n_shingles long, class long, rarest array<long>")


def _sets(docs: DataFrame, wanted: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Whole rows of the matrix of the documents with the ``wanted`` keys, by their ``class``.

    A key can have several texts, so each row's class is found from its own text.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(document_shingles(batch.column(0), size))
            yield pa.record_batch({
                "class": np.array([_class(x) for x in sets], np.uint64).view(np.int64),
                "grams": tb.lists(np.concatenate(sets).view(np.int64) if sets else [], [len(x) for x in sets], pa.int64()),
            })

    keys = wanted.where(F.col(key).isNotNull())
    few = keys.count() <= BROADCAST_IDS
    found = docs.select(key, text).join(F.broadcast(keys) if few else keys, key, "left_semi")
    if wanted.where(F.col(key).isNull()).head(1):
        found = found.unionByName(docs.select(key, text).where(F.col(key).isNull()))
    return found.select(text).mapInArrow(rows, "class long, grams array<long>").dropDuplicates(["class"])


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                percent: int = MIN_PERCENT, most: int = FREQUENT_SHINGLES) -> DataFrame:
    """Group near copies: ``key``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Words are runs without white space, A-Z counts as a-z. Two documents link when
    their overlap is at least ``percent`` of their union; ``component_id`` is the
    smallest key that a document reaches by links. A null, empty or blank text has
    no shingles and is a group of its own. Rows that repeat a key are compared like
    others. A row with a null key takes part, and its group takes the smallest key
    that isn't null. Other columns are ignored; an empty table gives an empty result.
    """
    rows = materialize(incidence(docs, key, text, size, percent, most))
    classes = materialize(rows.where("class is not null").groupBy("class").agg(F.first("n_shingles").alias("n"), F.first("rarest").alias("rarest")))
    # similar rows share a column before this one, and the others that count in the first block are compared later
    cells = classes.select("class", "n", F.posexplode("rarest").alias("at", "gram")).where(F.col("at") <= F.col("n") - F.ceil(F.col("n") * percent / 100)).withColumn(
        "order", F.shiftleft(F.col("at").cast("long"), 40) + F.col("class").bitwiseAND((1 << 40) - 1))
    shared = cells.groupBy("gram").agg(F.min("order").alias("first"), F.max("order").alias("last")).where("first < last")
    shared_cells = cells = materialize(cells.join(shared.select("gram", "first"), "gram"))

    def alike(x: DataFrame, y: DataFrame, other: Column) -> DataFrame:
        """Pairs (a, b) of rows that share enough of the first block, if ``other`` holds and their sizes allow it."""
        n, m = F.col("x.n"), F.col("y.n")
        # from the first column that they share on, both must have the overlap that is asked for
        rest = F.least(n - F.col("x.at"), m - F.col("y.at"))
        pairs = x.alias("x").join(y.alias("y"), (F.col("x.gram") == F.col("y.gram")) & other & (100 * F.least(n, m) >= percent * F.greatest(n, m))
                                  & ((100 + percent) * rest >= percent * (n + m))).select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct()
        for end in ("a", "b"):
            pairs = pairs.join(classes.select(F.col("class").alias(end), F.struct("n", "rarest").alias(f"row_{end}")), end)
        wanted = F.ceil(percent * (F.col("row_a.n") + F.col("row_b.n")) / (100 + percent))
        return pairs.where(F.size(F.array_intersect("row_a.rarest", "row_b.rarest")) >= F.least(wanted, F.lit(MIN_SHARED))).select("a", "b")

    def links(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that are as similar as asked for, by their whole rows."""
        pairs = materialize(pairs)
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
        owners = rows.join(wanted, "class").groupBy("class").agg(F.min(key).alias(key)).select(key).distinct()
        sets = materialize(_sets(docs, materialize(owners), key, text, size))
        n, m, overlap = F.size("x"), F.size("y"), F.size(F.array_intersect("x", "y"))
        found = materialize(
            pairs.join(sets.select(F.col("class").alias("a"), F.col("grams").alias("x")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("grams").alias("y")), "b")
            .where(100 * overlap >= percent * (n + m - overlap)).select("a", "b"))
        discard(pairs, sets)
        return found

    first = F.col("order") == F.col("first")
    near = links(alike(cells.where(first), cells.where(~first), F.lit(True)))
    groups = connected_components(near)

    cells = cells.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    mixed = cells.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("gram")
    cells = materialize(cells.join(mixed, "gram").select("gram", "class", "root", "n", "at"))
    across = alike(cells, cells, F.col("x.root") < F.col("y.root"))
    groups = materialize(connected_components(near.unionByName(links(across))))
    discard(classes, shared_cells, cells)

    members = rows.select(key, "n_shingles", "class").join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "root", F.coalesce("root", "class"))
    names = members.where("root is not null").groupBy("root").agg(F.min(key).alias("component_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return members.join(names.drop("n"), "root", "left").select(
        key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
