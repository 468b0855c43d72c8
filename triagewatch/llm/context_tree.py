"""Scores of texts under language models that are counted from a corpus.

**Context-tree weighting.** A byte is predicted bit by bit, each bit from the bits
before it and the bytes before those. Krichevsky-Trofimov estimates of the bit after
0, 1, 2 and more bytes of context are mixed by how well each context's own estimate, or
those of its longer contexts, would have coded the training texts. It is counted over
all training texts, and has all contexts that occur in them.

The contexts make up a table that tasks share by the two nearest bytes. A task weights
its contexts from the longest to those two bytes; the few shorter ones follow from the
sums of all tasks. Texts are scored in blocks: a block asks for each of its distinct
contexts once, and gets the probabilities back from the tasks that have them.

**Word frequencies.** A plainer score to compare with: add-one smoothed frequencies of
words. The most frequent words go to every task, up to a fixed number; the rest of
each text's words are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagewatch.llm import textbytes as tb
from triagewatch.llm.columns import most_frequent
from triagewatch.session import materialize

#: Bytes of context, 7 at most: with the next byte they are one 64-bit number.
DEPTH = 5
#: Words whose counts every task gets, 16 bytes each.
FREQUENT_WORDS = 1_000_000
#: Texts of about so many bytes ask for their contexts together.
BLOCK_BYTES = 32 << 20
#: One task's share of the contexts is that of so many bytes of training texts.
SHARE_BYTES = 8 << 20

#: Contexts with the same nearest bytes, so many, are in the same share.
_NEAR = 2
_HELD = 4_000_000


def _cells(data: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Of each byte, its context (nearest byte first) and itself as one number. Zeros stand before a text's start."""
    data = tb.LOWER[data].astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    # how many bytes of its text each of the first bytes has before it
    before = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for i in range(1, depth + 1):
        byte = np.zeros_like(data)
        byte[i:] = data[:-i]
        byte[before < i] = 0
        out = (out << np.uint64(8)) | byte
    return (out << np.uint64(8)) | data


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Where each distinct key of a sorted array starts."""
    return np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))


def _distinct(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cells = np.sort(cells)
    first = _firsts(cells)
    return cells[first], np.diff(np.append(first, len(cells)))


def _add_up(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in ascending order, and the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = _firsts(keys)
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def _shares(cells: np.ndarray, depth: int, shares: int) -> Iterator[tuple[int, np.ndarray]]:
    """Which of the cells are in each share that has any."""
    share = tb.mix(cells >> np.uint64(8 * (depth + 1 - min(_NEAR, depth)))) % np.uint64(shares)
    order = np.argsort(share, kind="stable")
    first = _firsts(share[order])
    for own in np.split(order, first[1:]) if len(first) else []:
        yield int(share[own[0]]), own


def _count_cells(docs: DataFrame, text: str, depth: int, shares: int) -> DataFrame:
    """How often each byte follows each context, in parts: ``share``, and arrays ``cells`` and ``n`` as bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
        for batch in batches:
            for _, data, offsets in tb.pieces(batch.column(0)):
                held.append(_distinct(_cells(data, offsets, depth)))
                size += len(held[-1][0])
                if size > _HELD:
                    held = [_add_up(*map(np.concatenate, zip(*held, strict=True)))]
                    size = 0
        cells, n = _add_up(*map(np.concatenate, zip(*held, strict=True)))
        for share, own in _shares(cells, depth, shares):
            yield pa.record_batch({"share": [share], "cells": [cells[own].tobytes()], "n": [n[own].tobytes()]})

    return docs.select(text).mapInArrow(count, "share long, cells binary, n binary")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving the argument up by 6."""
    up = x + 6
    out = (up - 0.5) * np.log(up) - up + 0.5 * np.log(2 * np.pi) + 1 / (12 * up) - 1 / (360 * up**3) + 1 / (1260 * up**5)
    return out - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _bits(cells: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of each of a byte's 8 bits, the bits before it (after a leading 1) as a number, and whether it is 1."""
    byte = cells & np.uint64(255)
    for i in range(8):
        yield np.uint64(1 << i) | (byte >> np.uint64(8 - i)), (byte >> np.uint64(7 - i)) & np.uint64(1) == 1


@dataclass
class _Level:
    """All contexts of one length, each with the bits before the one to predict (``keys``, ascending)."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    #: sum of the weighted log probabilities of the contexts that are one byte longer; None for the longest
    longer: np.ndarray | None = None

    def __post_init__(self):
        # log probability that the Krichevsky-Trofimov estimator gives to all bits seen
        own = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5) - np.log(np.pi) - _log_gamma(self.zeros + self.ones + 1.0)
        self.one = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        if self.longer is None:
            self.stop, self.weighted = np.ones(len(own)), own
        else:
            self.stop = 1 / (1 + np.exp(np.clip(self.longer - own, -700, 700)))
            self.weighted = np.logaddexp(own, self.longer) - np.log(2)

    def shorter(self) -> tuple[np.ndarray, ...]:
        """Sums over the contexts that are one byte shorter: keys, zeros, ones and ``longer``."""
        keys = ((self.keys >> np.uint64(16)) << np.uint64(8)) | (self.keys & np.uint64(255))
        return _add_up(keys, self.zeros, self.ones, self.weighted)


def _grow(cells: np.ndarray, n: np.ndarray, depth: int, to: int) -> list[_Level]:
    """Levels of the tree for contexts of ``to`` to ``depth`` bytes, shortest first."""
    keys, zeros, ones = [], [], []
    for place, one in _bits(cells):
        keys.append((cells >> np.uint64(8) << np.uint64(8)) | place)
        zeros.append(np.where(one, 0, n))
        ones.append(np.where(one, n, 0))
    levels = [_Level(*_add_up(*map(np.concatenate, (keys, zeros, ones))))]
    while len(levels) <= depth - to:
        levels.insert(0, _Level(*levels[0].shorter()))
    return levels


def _log_bytes(cells: np.ndarray, levels: list[_Level]) -> np.ndarray:
    """Log10 probability of each cell's byte after its context, by all levels of a tree; without any text all bytes are equally likely."""
    out, depth = np.zeros(len(cells)), len(levels) - 1
    for place, bit in _bits(cells):
        mixed, before, rest = np.full(len(cells), 0.5), np.zeros(len(cells)), np.ones(len(cells))
        for d, level in enumerate(levels):
            if not len(level.keys):
                break
            keys = (cells >> np.uint64(8 * (depth - d + 1)) << np.uint64(8) if d else np.uint64(0)) | place
            at = np.minimum(np.searchsorted(level.keys, keys), len(level.keys) - 1)
            seen, one, stop = level.keys[at] == keys, level.one[at], level.stop[at]
            # where a longer context was never seen, the mixture ends here
            mixed = np.where(seen, before + rest * one, mixed)
            before += np.where(seen, rest * stop * one, 0)
            rest *= np.where(seen, 1 - stop, 1)
        out += np.log10(np.where(bit, mixed, 1 - mixed))
    return out


def _arrays(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), kind) for x in table.column(name)] if table.num_rows else []


def _share_levels(counts: pa.Table, depth: int) -> list[_Level]:
    none = np.zeros(0, np.uint64)
    cells, n = _add_up(np.concatenate([none, *_arrays(counts, "cells", np.uint64)]), np.concatenate([none.view(np.int64), *_arrays(counts, "n", np.int64)]))
    return _grow(cells, n, depth, min(_NEAR, depth))


def _short_levels(counts: DataFrame, depth: int) -> list[_Level]:
    """Levels for contexts too short to be in one share."""
    def add_up(share: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("key", "zeros", "ones", "longer"), _share_levels(share, depth)[0].shorter(), strict=True))).cast(
            pa.schema([("key", pa.int64()), ("zeros", pa.int64()), ("ones", pa.int64()), ("longer", pa.float64())]))

    sums = counts.groupBy("share").applyInArrow(add_up, "key long, zeros long, ones long, longer double").groupBy("key").agg(
        *(F.sum(x).alias(x) for x in ("zeros", "ones", "longer"))).toArrow().sort_by("key")
    levels = [_Level(sums["key"].to_numpy().astype(np.uint64), *(sums[x].to_numpy() for x in ("zeros", "ones", "longer")))]
    while len(levels) < min(_NEAR, depth):
        levels.insert(0, _Level(*levels[0].shorter()))
    return levels


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array]]:
    """Texts (column 1) that follow each other in the same block (column 0)."""
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        first = _firsts(blocks)
        for a, b in zip(first, np.append(first[1:], len(blocks)), strict=True):
            yield int(blocks[a]), batch.column(1).slice(a, b - a)


def _tree_scores(rows: DataFrame, training: DataFrame, text: str, depth: int) -> DataFrame:
    """Replace ``text`` and ``block`` of ``rows`` by ``score``, the log10 probability of the text."""
    size = training.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shares = int(size // SHARE_BYTES) + 8
    counts = materialize(_count_cells(training, text, depth, shares))
    short = rows.sparkSession.sparkContext.broadcast(_short_levels(counts, depth))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, runs in groupby(_runs(batches), lambda x: x[0]):
            held, new = [np.zeros(0, np.uint64)], 0
            for _, texts in runs:
                for _, data, offsets in tb.pieces(texts):
                    held.append(_distinct(_cells(data, offsets, depth))[0])
                    new += len(held[-1])
                    if new > _HELD:
                        held, new = [_distinct(np.concatenate(held))[0]], 0
            cells = _distinct(np.concatenate(held))[0]
            for share, own in _shares(cells, depth, shares):
                yield pa.record_batch({"share": [share], "block": [block], "cells": [cells[own].tobytes()]})

    def answer(counts: pa.Table, asked: pa.Table) -> pa.Table:
        wanted = _arrays(asked, "cells", np.uint64)
        cells = _distinct(np.concatenate([np.zeros(0, np.uint64), *wanted]))[0]
        logs = _log_bytes(cells, short.value + _share_levels(counts, depth)).astype(np.float32) if len(cells) else cells
        return pa.table({"block": asked.column("block") if wanted else pa.array([], pa.int64()),
                         "cells": pa.array([x.tobytes() for x in wanted], pa.binary()),
                         "logs": pa.array([logs[np.searchsorted(cells, x)].tobytes() for x in wanted], pa.binary())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        cells = np.concatenate([np.zeros(0, np.uint64), *_arrays(answers, "cells", np.uint64)])
        order = np.argsort(cells)
        cells, logs = cells[order], np.concatenate([np.zeros(0, np.float32), *_arrays(answers, "logs", np.float32)])[order]
        scores = [np.zeros(0)]
        for chunk in texts.column("text").chunks:
            for _, data, offsets in tb.pieces(chunk):
                own = _cells(data, offsets, depth)
                # in ascending order, neighbours are looked up close to each other
                order = np.argsort(own)
                found = np.zeros(len(own))
                found[order] = logs[np.searchsorted(cells, own[order])]
                scores.append(np.diff(np.append(0, np.cumsum(found))[offsets]))
        return texts.drop_columns(["text", "block"]).append_column("score", pa.array(np.concatenate(scores)))

    asked = rows.select("block", "text").mapInArrow(ask, "share long, block long, cells binary")
    answers = counts.groupBy("share").cogroup(asked.groupBy("share")).applyInArrow(answer, "block long, cells binary, logs binary")
    kept = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in rows.drop("text", "block").schema)
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, f"{kept}, score double")


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs: ``word`` (its hash) and ``n``. The end of a text counts as a word, 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(np.zeros(1, np.uint64), np.array([len(batch)]))]
            parts += [np.unique(tb.Words(data, offsets, tb.NONSPACE).hashes(), return_counts=True) for _, data, offsets in tb.pieces(batch.column(0))]
            words, n = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(words)
            words, n = words[order], n[order]
            first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            yield pa.record_batch({"word": words[first].view(np.int64), "n": np.add.reduceat(n, first)})

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text", depth: int = DEPTH,
                most: int = FREQUENT_WORDS) -> DataFrame:
    """Score every text of ``docs`` by models counted from all texts of ``training``.

    Returns a row for each of ``docs``: ``key``, ``n_bytes``, ``n_tokens`` (words without
    white space, and one for the end), ``n_known`` (those found in training),
    ``train_tokens``, ``base_score`` (log10 probability by word frequencies), ``score``
    (log10 probability by the context tree) and ``bits_per_byte``, the tree's code
    length. A-Z counts as a-z. A null text counts as empty: it has an end only, a tree
    score of 0 and null ``bits_per_byte``. Keys may be null or repeat, other columns
    are ignored, and either table may be empty.
    """
    words = materialize(count_words(training, text))
    total, distinct, end = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.coalesce(F.sum(F.when(F.col("word") == 0, F.col("n"))), F.lit(0))).first()
    frequent, rare = most_frequent(words, most)
    known = frequent.toArrow()
    hashes = known["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    shared = docs.sparkSession.sparkContext.broadcast(
        (hashes[order], known["n"].to_numpy()[order], len(known) == distinct))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, complete = shared.value
        known, counts = np.append(known, np.uint64(2**64 - 1)), np.append(counts, 0)
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for row, data, offsets in tb.pieces(batch.column(1)):
                n = len(offsets) - 1
                found = tb.Words(data, offsets, tb.NONSPACE)
                own = found.hashes()
                at = np.searchsorted(known[:-1], own)
                seen = known[at] == own
                times = np.where(seen, counts[at], 0)
                # words that only the join can tell
                rest = np.zeros(0, np.int64) if complete else np.flatnonzero(~seen)
                if size > BLOCK_BYTES:
                    block, size = block + 1, 0
                size += len(data)
                yield pa.record_batch({
                    key: batch.column(0).slice(row, n), "print": found.prints(own),
                    "n_bytes": np.diff(offsets), "n_tokens": np.diff(found.bounds) + 1,
                    "n_known": found.per_text(seen.astype(np.int64)) + int(end > 0),
                    "logs": found.per_text(np.log10(times + 1.0)) + np.log10(end + 1.0),
                    "block": np.full(n, block), "text": batch.column(1).slice(row, n),
                    "rest": tb.lists(own[rest].view(np.int64), np.diff(np.searchsorted(rest, found.bounds)), pa.int64())})

    kind = docs.schema[key].dataType.simpleString()
    rows = materialize(docs.select(key, text).mapInArrow(
        score, f"`{key}` {kind}, print long, n_bytes long, n_tokens long, n_known long, logs double, block long, text string, rest array<long>"))
    more = (rows.where(F.size("rest") > 0).dropDuplicates(["print", "n_tokens"])
            .select("print", "n_tokens", F.explode("rest").alias("word")).join(rare, "word")
            .groupBy("print", "n_tokens").agg(F.count("n").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    smoothed = float(np.log10(total + distinct + 1))
    return _tree_scores(rows.drop("rest"), training, text, depth).join(more, ["print", "n_tokens"], "left").select(
        key, "n_bytes", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * smoothed).alias("base_score"), "score",
        F.when(F.col("n_bytes") > 0, -F.col("score") / float(np.log10(2)) / F.col("n_bytes")).alias("bits_per_byte"))
