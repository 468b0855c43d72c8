"""How much the sources of a corpus differ in their use of words, language by language.

Texts are read once. Each task counts terms in memory, in blocks; when a block is full,
its counts go out as a run in the order of its terms. Runs are dealt to shards by a hash
of the term, where Spark's sort merges them by the heads of what it has spilled, and
equal terms are added up.

Sources are compared by smoothed frequencies. Most terms are missing in most sources,
where all of them have the same small frequency. So two sources differ by that of the
missing terms, times all terms, plus corrections for the terms that either has. The
corrections are added up term by term, over blocks of sources of a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagewatch.llm import textbytes as tb
from triagewatch.session import materialize

#: Terms in fewer documents of a language are left out.
MIN_DOCUMENTS = 30
#: Terms to name for each source.
TOP_TERMS = 50
#: Each term counts this many times more than it occurs, so that none has a frequency of 0.
EXTRA = 5
#: Frequencies are whole numbers, parts of this.
UNIT = 1_000_000_000
#: Counts (of a term in a document) that a block holds before it goes out, 24 bytes each.
BLOCK_COUNTS = 4_000_000
#: Sources that are compared with each other in one task.
BLOCK_SOURCES = 512

LETTERS = tb.ALNUM.copy()
LETTERS[48:58] = False


def _gather(words: tb.Words, which: np.ndarray) -> pa.Array:
    """Some words as texts."""
    starts, sizes = words.starts[which], words.ends[which] - words.starts[which]
    offsets = np.append(0, np.cumsum(sizes))
    data = words.data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(which), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


class _Block:
    """Counts of terms (known by 64-bit hashes) by group and document, and the terms' texts."""

    def __init__(self) -> None:
        self.groups: dict[tuple[str, str], int] = {}
        self.counts: list[np.ndarray] = []
        self.size = 0
        self.known = np.zeros(0, np.uint64)
        self.texts: list[pa.Array] = []
        self.hashes: list[np.ndarray] = []

    def add(self, data: np.ndarray, offsets: np.ndarray, groups: list[tuple[str, str]]) -> None:
        of_text = np.array([self.groups.setdefault(g, len(self.groups)) for g in groups])
        words = tb.Words(data, offsets, LETTERS)
        hashes = words.hashes()
        if not len(hashes):
            return
        order = np.argsort(hashes, kind="stable")  # texts stay in order within a term
        terms, texts = hashes[order], np.repeat(np.arange(len(groups)), np.diff(words.bounds))[order]
        new_term = np.append(True, terms[1:] != terms[:-1])
        starts = np.flatnonzero(new_term | np.append(True, texts[1:] != texts[:-1]))
        self.counts.append(np.stack([terms[starts].view(np.int64), of_text[texts[starts]], np.diff(np.append(starts, len(terms)))]))
        self.size += len(starts)
        unseen = np.flatnonzero(new_term)[~np.isin(terms[new_term], self.known, assume_unique=True)]
        self.texts.append(_gather(words, order[unseen]))
        self.hashes.append(terms[unseen])
        self.known = np.concatenate([self.known, terms[unseen]])

    def run(self) -> Iterator[pa.RecordBatch]:
        """All counts by language, source and term, in the order of terms."""
        if not self.size:
            return
        texts, hashes = pa.concat_arrays(self.texts), np.concatenate(self.hashes)
        place = pc.sort_indices(texts).to_numpy()
        rank = np.empty(len(place), np.int64)
        rank[place] = np.arange(len(place))
        by_hash = np.argsort(hashes)
        terms, groups, n = np.concatenate(self.counts, axis=1)
        terms = rank[by_hash[np.searchsorted(hashes[by_hash], terms.view(np.uint64))]]
        key = terms * len(self.groups) + groups
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
        langs, sources = (pa.array([g[i] for g in self.groups]) for i in (0, 1))
        first = order[starts]
        table = pa.table({
            "lang": langs.take(pa.array(groups[first])), "source": sources.take(pa.array(groups[first])),
            "term": texts.take(pa.array(place[terms[first]])), "n": np.add.reduceat(n[order], starts),
            "documents": np.diff(np.append(starts, len(order)))})
        yield from table.to_batches(max_chunksize=50_000)


def _runs(limit: int):
    """Counts by language, source and term, in blocks of about ``limit`` counts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block()
        for batch in batches:
            groups = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True))
            for row, data, offsets in tb.pieces(batch.column("text")):
                block.add(data, offsets, groups[row:row + len(offsets) - 1])
                if block.size >= limit:
                    yield from block.run()
                    block = _Block()
        yield from block.run()

    return rows


def _frequency(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (n + EXTRA) / (total + EXTRA * terms)), in two divisions that stay within 64 bits."""
    whole, step = total + EXTRA * terms, 100_000
    scaled = (n + EXTRA) * step
    return F.lit(1).cast("long") + _div(scaled, whole) * (UNIT // step) + _div((scaled % whole) * (UNIT // step), whole)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _corrections(base: dict[str, np.ndarray], width: int):
    """Sums over terms of how much more two sources differ than where both lack the term: ``lang``, ``a``, ``b``, ``more``."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, np.ndarray] = {}

        def out() -> Iterator[pa.RecordBatch]:
            for (lang, i, j), both in held.items():
                a, b = np.nonzero(both)
                low, high = _members(base[lang], i, j, width)[a], _members(base[lang], i, j, width)[b]
                mine = (low < high) & (low // width == i) & (high // width == j)
                yield pa.record_batch({"lang": pa.array([lang] * int(mine.sum()), pa.string()), "a": low[mine], "b": high[mine], "more": both[a, b][mine]})
            held.clear()

        for batch in batches:
            for (lang, i, j), rows in _by_block(batch):
                members = _members(base[lang], i, j, width)
                absent = base[lang][members]
                gaps = np.abs(absent[:, None] - absent[None, :])
                total = held.setdefault((lang, i, j), np.zeros(gaps.shape, np.int64))
                step = max(1, 2_000_000 // max(1, len(members)) ** 2)
                for at in range(0, len(rows), step):
                    part = rows.slice(at, step)
                    term = pc.list_parent_indices(part).to_numpy()
                    cells = pc.list_flatten(part)
                    found = np.tile(absent, (len(part), 1))
                    found[term, np.searchsorted(members, cells.field("at").to_numpy())] = cells.field("p").to_numpy()
                    total += np.abs(found[:, :, None] - found[:, None, :]).sum(axis=0) - len(part) * gaps
                if sum(x.size for x in held.values()) > 4_000_000:
                    yield from out()
        yield from out()

    return sums


def _members(base: np.ndarray, i: int, j: int, width: int) -> np.ndarray:
    """Numbers of the sources in two blocks, or in one if both are the same."""
    return np.concatenate([np.arange(k * width, min(len(base), (k + 1) * width)) for k in sorted({i, j})])


def _by_block(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.Array]]:
    keys = list(zip(*(batch.column(c).to_pylist() for c in ("lang", "i", "j")), strict=True))
    for key in dict.fromkeys(keys):
        yield key, batch.column("cells").take(pa.array([n for n, k in enumerate(keys) if k == key]))


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS,
                  block_counts: int = BLOCK_COUNTS, block_sources: int = BLOCK_SOURCES) -> DataFrame:
    """How far each source is from every other one of its language, and the terms it uses more than others do.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair``, items are the
    other sources, and the value is the sum over all terms of the difference between both frequencies, in
    billionths. In part ``term``, items are up to ``top`` terms that are more frequent in the source than in
    its language, with the difference. Equal values are ranked by item.

    Terms are runs of letters (of any script; A-Z as a-z) in at least ``min_documents`` documents of the
    language. Null texts, languages and sources count as empty; sources without any term are compared too. An
    empty table gives an empty result. Repeated rows are documents of their own, and other columns are ignored.
    The language and source names of all groups are held by each task, so there should be less than a million.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))))
    runs = rows.mapInArrow(_runs(block_counts), "lang string, source string, term string, n long, documents long")
    counts = runs.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    whole = Window.partitionBy("lang", "term")
    kept = materialize(counts.withColumns({
        "in_lang": F.sum("n").over(whole), "in_documents": F.sum("documents").over(whole), "first": F.min("source").over(whole) == F.col("source"),
    }).where(F.col("in_documents") >= min_documents).drop("documents", "in_documents"))

    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count_if("first").alias("terms"))
    groups = rows.groupBy("lang", "source").agg(F.lit(1).alias("one")).drop("one").join(sizes, ["lang", "source"], "left").na.fill(0)
    of_lang = Window.partitionBy("lang")
    groups = groups.withColumns({"terms": F.sum("terms").over(of_lang), "all": F.sum("n").over(of_lang),
                                 "at": F.row_number().over(of_lang.orderBy("source")) - 1, "sources": F.count(F.lit(1)).over(of_lang)})
    none = F.lit(0).cast("long")
    groups = materialize(groups.withColumn("absent", F.when(F.col("terms") > 0, _frequency(none, F.col("n"), F.col("terms"))).otherwise(none)))

    base: dict[str, np.ndarray] = {}
    for key, of_key in groups.select("lang", "at", "absent").toPandas().sort_values("at").groupby("lang"):
        base[key] = of_key["absent"].to_numpy()
    known = F.broadcast(groups.select("lang", "source", "at", "sources", "terms", "all", F.col("n").alias("total")))
    used = kept.join(known, ["lang", "source"]).withColumn("p", _frequency(F.col("n"), F.col("total"), F.col("terms")))

    block = F.floor(F.col("at") / block_sources).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / block_sources).cast("int")),
                         lambda x: F.struct(F.least(x, block).alias("i"), F.greatest(x, block).alias("j")))
    cells = used.select("lang", "term", "at", "p", F.inline(blocks)).groupBy("lang", "i", "j", "term").agg(F.collect_list(F.struct("at", "p")).alias("cells"))
    more = (cells.select("lang", "i", "j", "cells").mapInArrow(_corrections(base, block_sources), "lang string, a long, b long, more long")
            .groupBy("lang", "a", "b").agg(F.sum("more").alias("more")))
    one = groups.select("lang", "source", "terms", F.col("at").alias("x"), F.col("absent").alias("p"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("at").alias("y"), F.col("absent").alias("q"))
    pairs = one.join(other, "lang").where("x != y").withColumns({"a": F.least("x", "y").cast("long"), "b": F.greatest("x", "y").cast("long")})
    pairs = pairs.join(more, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", (F.col("terms") * F.abs(F.col("p") - F.col("q")) + F.coalesce("more", none)).alias("value"))

    above = F.col("p") - _frequency(F.col("in_lang"), F.col("all"), F.col("terms"))
    terms = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(best)
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))
