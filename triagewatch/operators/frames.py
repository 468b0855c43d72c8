"""Rolling 60-minute frames per analyst, exact and skew-safe.

Two frame flavours are used by the signals:

* arrival frame of a row: same analyst, closure in (t - W, t], and not after the row
  in (closure_ts, triage_ts, alert_id) order - later rows with an equal closure
  time are excluded;
* peer frame: same analyst, closure in (t - W, t], ties included.

Both are computed as differences of two running sums, which Spark evaluates in
O(n) with incremental "unbounded preceding" frames (a sliding RANGE frame would
re-aggregate the whole frame for every row).

Scale: partitioning by analyst alone would put a hot account (one key may hold a
third of all rows) into one task.  Rows are therefore partitioned by
(analyst, time block); a row that lies in the last W of its block is also copied
into the next block as a *halo* row, so every frame is complete inside one
block.  Halo rows are dropped after the window pass.  Operations that are not
time-bounded (the previous rows of an analyst, running positions) combine a
per-block pass with a small per-(analyst, block) summary table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagewatch.functions.timefmt import MICROS_PER_MINUTE
from triagewatch.session import materialize

DEFAULT_BLOCK_MINUTES = 360
# Rows per (analyst, block) partition that adaptive sizing aims at.
TARGET_BLOCK_ROWS = 2_000_000

_C = "_c_us"
_T = "_t_us"
_BLK = "_blk"
_OWN = "_own"
_BW = "_block_us"


def _window_us(window_minutes: float) -> int:
    return int(window_minutes * MICROS_PER_MINUTE)


def _block_us(window_minutes: float, block_minutes: float | None) -> int:
    block = block_minutes or DEFAULT_BLOCK_MINUTES
    return max(_window_us(block), _window_us(window_minutes))


def block_widths(df: DataFrame, window_minutes: float, partition: str = "analyst_id",
                 max_block_minutes: float = DEFAULT_BLOCK_MINUTES,
                 target_rows: int = TARGET_BLOCK_ROWS) -> DataFrame:
    """Per analyst a block width (micro-seconds): a whole number of windows, at most
    ``max_block_minutes``, small enough that a block holds about ``target_rows`` rows.

    A busy account gets narrow blocks (down to one window) and so spreads over
    many tasks; sparse analysts keep wide blocks, where fewer rows are halo copies.
    """
    w_us = _window_us(window_minutes)
    per = df.groupBy(partition).agg(
        F.count(F.lit(1)).alias("_n"),
        (F.max(F.unix_micros("closure_ts")) - F.min(F.unix_micros("closure_ts"))).alias("_span"),
    )
    max_windows = max(1, int(_block_us(window_minutes, max_block_minutes) // w_us))
    rows_per_window = F.col("_n") * F.lit(float(w_us)) / F.greatest(F.col("_span"), F.lit(w_us)).cast("double")
    windows = F.floor(F.lit(float(target_rows)) / F.greatest(rows_per_window, F.lit(1.0)))
    k = F.least(F.greatest(windows, F.lit(1)), F.lit(max_windows)).cast("long")
    return per.select(partition, (k * F.lit(w_us)).alias(_BW), _sub_block_count(rows_per_window, target_rows))


def in_blocks(df: DataFrame, micros: str, window_minutes: float, block_minutes, partition: str = "analyst_id") -> DataFrame:
    """Attach the width of the row's time block and its index, ``_blk``, by a time in micro-seconds.

    ``block_minutes`` is a fixed width in minutes (None: the default), or a
    per-analyst width table from ``block_widths`` (computed once per job and
    shared by every frame pass of that job).
    """
    if isinstance(block_minutes, DataFrame):
        df = df.join(F.broadcast(block_minutes.select(partition, _BW)), partition)  # one row per analyst
    else:
        df = df.withColumn(_BW, F.lit(_block_us(window_minutes, block_minutes)))
    return df.withColumn(_BLK, F.floor(F.col(micros) / F.col(_BW)).cast("long"))


def _with_block(df: DataFrame, window_minutes: float, block_minutes, partition: str) -> DataFrame:
    """Attach ``_c_us`` and the block of the closure time."""
    return in_blocks(df.withColumn(_C, F.unix_micros("closure_ts")), _C, window_minutes, block_minutes, partition)


def with_halo(df: DataFrame, window_minutes: float, block_minutes: float | None = None,
              ts: str = "closure_ts", partition: str = "analyst_id") -> DataFrame:
    """Owned rows plus halo copies of the rows in the last window of each block."""
    w_us = _window_us(window_minutes)
    base = _with_block(df, window_minutes, block_minutes, partition)
    halo = (
        base.where(F.col(_C) - F.col(_BLK) * F.col(_BW) >= F.col(_BW) - F.lit(w_us))
        .withColumn(_BLK, F.col(_BLK) + 1)
        .withColumn(_OWN, F.lit(False))
    )
    return base.withColumn(_OWN, F.lit(True)).unionByName(halo).drop(_BW)


def rolling_sums(
    df: DataFrame,
    arrival: dict[str, Column] | None = None,
    peer: dict[str, Column] | None = None,
    window_minutes: float = 60,
    block_minutes: float | None = None,
    partition: str = "analyst_id",
    keep_blocks: bool = False,
) -> DataFrame:
    """Add one column per measure: its sum over the row's arrival or peer frame.

    With ``keep_blocks``, rows keep their blocks and halo copies, so that ``first_weights``
    and ``previous_in_block`` can follow without another exchange; ``own_rows`` ends that.

    ``df`` needs ``partition``, closure_ts, triage_ts and alert_id.  Measures are
    column expressions evaluated per row; null measures are skipped (use
    ``F.when(x.isNotNull(), 1)`` to count non-null values).  Sums of integral
    measures are exact.
    """
    arrival, peer = arrival or {}, peer or {}
    w_us = _window_us(window_minutes)
    # what follows from a row is computed after the exchange, which so moves less
    x = with_halo(df, window_minutes, block_minutes, partition=partition).drop(_C).repartition(partition, _BLK)
    x = x.withColumns({_C: F.unix_micros("closure_ts"), _T: F.unix_micros("triage_ts")})
    measures = {**arrival, **peer}
    x = x.withColumns({f"_m_{n}": e for n, e in measures.items()})
    part = [partition, _BLK]
    upto_row = Window.partitionBy(*part).orderBy(_C, _T, "alert_id").rowsBetween(Window.unboundedPreceding, 0)
    upto_time = Window.partitionBy(*part).orderBy(_C).rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*part).orderBy(_C).rangeBetween(Window.unboundedPreceding, -w_us)
    out = {}
    for name in measures:
        m = F.col(f"_m_{name}")
        spec = upto_row if name in arrival else upto_time
        out[name] = F.coalesce(F.sum(m).over(spec), F.lit(0)) - F.coalesce(F.sum(m).over(before), F.lit(0))
    res = x.withColumns(out).drop(*[f"_m_{n}" for n in measures])
    return res if keep_blocks else own_rows(res)


def own_rows(blocks: DataFrame) -> DataFrame:
    """The rows of ``rolling_sums(..., keep_blocks=True)`` without halo copies and block columns."""
    return blocks.where(F.col(_OWN)).drop(_C, _T, _BLK, _OWN)


def with_recent_gap(df: DataFrame, window_minutes: float = 60, block_minutes=None,
                    partition: str = "analyst_id") -> DataFrame:
    """Add ``gap_us``: micro-seconds since the previous row in (triage_ts, alert_id) order.

    Null for a first row, and where the previous one lies a whole window back or more.
    """
    by_triage = df.withColumns({"_closed": F.col("closure_ts"), "closure_ts": F.col("triage_ts")})
    x = with_halo(by_triage, window_minutes, block_minutes, partition=partition)
    gap = F.col(_C) - F.lag(_C).over(Window.partitionBy(partition, _BLK).orderBy(_C, "alert_id"))
    x = x.withColumn("gap_us", gap).where(_OWN).withColumns({
        "gap_us": F.when(F.col("gap_us") < _window_us(window_minutes), F.col("gap_us")), "closure_ts": F.col("_closed")})
    return x.drop("_closed", _C, _BLK, _OWN)


def with_previous(
    df: DataFrame,
    values: list[str],
    block_minutes: float | None = None,
    partition: str = "analyst_id",
    numbered: bool = True,
) -> DataFrame:
    """Add ``seq`` (1-based position in closure order; only if ``numbered``) and ``prev1_<v>``, ``prev2_<v>``.

    Closure order is (closure_ts, triage_ts, alert_id).  The previous rows may lie
    in earlier blocks (there is no time bound), so each block hands its row count
    and its last two values to later blocks through a per-(analyst, block)
    summary; only that small table is scanned per analyst.
    """
    x = _with_block(df, 60, block_minutes, partition).withColumns({_T: F.unix_micros("triage_ts"), _OWN: F.lit(True)})
    return across_blocks(materialize(previous_in_block(x.drop(_BW), values, partition), "zstd"), values, partition, numbered)


def previous_in_block(blocks: DataFrame, values: list[str], partition: str = "analyst_id") -> DataFrame:
    """Add each row's position and two previous values within its block, for ``across_blocks``.

    Halo copies come first in a block and don't count.
    """
    part = [partition, _BLK]
    w = Window.partitionBy(*part).orderBy(_C, _T, "alert_id")
    own = F.count_if(_OWN)
    cols = {"_rn": own.over(w.rowsBetween(Window.unboundedPreceding, 0)), "_cnt": own.over(Window.partitionBy(*part))}
    for v in values:
        cols[f"_lag1_{v}"] = F.lag(v, 1).over(w)
        cols[f"_lag2_{v}"] = F.lag(v, 2).over(w)
    return blocks.withColumns(cols)


def across_blocks(rows: DataFrame, values: list[str], partition: str = "analyst_id", numbered: bool = False) -> DataFrame:
    """Add ``prev1_<v>`` and ``prev2_<v>``, and ``seq`` if ``numbered``, to stored rows of ``previous_in_block``.

    Only the first two rows of a block look into earlier ones, so only these are joined
    with the summary, unless all need their block's offset for ``seq``.
    """
    part = [partition, _BLK]
    aggs = [F.max("_cnt").alias("_n")]
    for v in values:
        aggs.append(F.max_by(v, "_rn").alias(f"_last_{v}"))
        aggs.append(F.max(F.when(F.col("_rn") == F.col("_cnt") - 1, F.col(v))).alias(f"_last2_{v}"))
    summary = rows.where(F.col("_rn") >= F.col("_cnt") - 1).groupBy(*part).agg(*aggs)
    sw = Window.partitionBy(partition).orderBy(_BLK)
    carried = {"_offset": F.coalesce(F.sum("_n").over(sw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))}
    for v in values:
        carried[f"_before1_{v}"] = F.lag(f"_last_{v}", 1).over(sw)
        carried[f"_before2_{v}"] = F.when(
            F.lag("_n", 1).over(sw) >= 2, F.lag(f"_last2_{v}", 1).over(sw)
        ).otherwise(F.lag(f"_last_{v}", 2).over(sw))
    summary = summary.withColumns(carried).select(
        *part, "_offset", *[f"_before{k}_{v}" for v in values for k in (1, 2)]
    )
    if numbered:
        joined = rows.join(summary, on=part, how="left")
    else:
        first = rows.where(F.col("_rn") <= 2).join(summary, on=part, how="left")
        joined = rows.where(F.col("_rn") > 2).unionByName(first, allowMissingColumns=True)
    final = {"seq": (F.col("_offset") + F.col("_rn")).cast("long")} if numbered else {}
    for v in values:
        final[f"prev1_{v}"] = F.when(F.col("_rn") >= 2, F.col(f"_lag1_{v}")).otherwise(F.col(f"_before1_{v}"))
        final[f"prev2_{v}"] = (
            F.when(F.col("_rn") >= 3, F.col(f"_lag2_{v}"))
            .when(F.col("_rn") == 2, F.col(f"_before1_{v}"))
            .otherwise(F.col(f"_before2_{v}"))
        )
    drop = [_C, _T, _BLK, _OWN, "_rn", "_cnt", "_offset"]
    drop += [f"_{p}_{v}" for v in values for p in ("lag1", "lag2", "before1", "before2")]
    return joined.withColumns(final).drop(*drop)


def with_position(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``position``: the 1-based place of each row in an order that tells all rows apart.

    Rows are numbered within ranges of the order, and each range starts after the rows
    of those before it, so no task sorts the whole table.
    """
    ranges = materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn("_at", within).join(starts, "_range").select(
        (F.col("_before") + F.col("_at")).cast("int").alias("position"), *rows.columns)


# ---------------------------------------------------------------------------
# First k rows of the peer frame in (triage_ts, alert_id) order
# ---------------------------------------------------------------------------

def first_weights(blocks: DataFrame, weight: Column, k: int = 5, window_minutes: float = 60,
                  partition: str = "analyst_id") -> DataFrame:
    """Add ``first_w``: the weights of the first ``k`` rows of each row's peer frame in (triage_ts, alert_id) order.

    ``blocks`` are rows of ``rolling_sums(..., keep_blocks=True)``: they already lie together and in
    order, so one pass over them is enough. It holds about two windows of one analyst in memory;
    for analysts with more rows in a window than that see ``first_k_in_peer_window``.
    """
    w_us = _window_us(window_minutes)

    @F.arrow_udf("array<double>")
    def first(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        names = ["a", "blk", "c", "t", "id", "w"]
        held, done, waiting = [], 0, 0
        for batch in batches:
            held.append(pa.table(list(batch), names=names))
            waiting += len(batch[0])
            if waiting < max(LEAST_PASS_ROWS, done):
                continue
            rows = pa.concat_tables(held).combine_chunks()
            lists, start, end = _first_in_frames(rows, done, w_us, k, last=False)
            yield lists
            held, done, waiting = [rows.slice(start)], end - start, len(rows) - end
        if waiting:
            yield _first_in_frames(pa.concat_tables(held).combine_chunks(), done, w_us, k, last=True)[0]

    ordered = blocks.sortWithinPartitions(partition, _BLK, _C)  # as the sums left them
    # the result depends on the rows around, halo copies too: no filter may move below it
    found = first.asNondeterministic()(partition, _BLK, _C, _T, "alert_id", weight.cast("double"))
    return ordered.withColumn("first_w", found)


#: Rows that one pass of ``first_weights`` takes at least.
LEAST_PASS_ROWS = 50_000


def _first_in_frames(rows: pa.Table, done: int, w_us: int, k: int, last: bool) -> tuple[pa.Array, int, int]:
    """Lists for the rows from ``done`` on, up to the last closure time unless it is complete (``last``).

    Returns them with the first row that later frames may need, and the end of the rows that have lists.
    """
    n = len(rows)
    group = np.ones(n, dtype=bool)
    for name in ("a", "blk"):
        col = rows[name].chunk(0)
        changed = pc.not_equal(col[1:], col[:-1]).to_numpy(zero_copy_only=False)
        group[1:] = changed if name == "a" else group[1:] | changed
    g = np.cumsum(group) - 1
    c = rows["c"].to_numpy()
    since = c - c[group][g]
    at = g * (since.max() + w_us + 1) + since  # ascending; groups lie more than a window apart
    lo, hi = np.searchsorted(at, at - w_us, "right"), np.searchsorted(at, at, "right")
    end = n if last else int(np.searchsorted(at, at[-1], "left"))
    end = max(end, done)
    lo, left = lo[done:end], (hi - lo)[done:end]

    order = pc.sort_indices(rows.select(["t", "id"]), sort_keys=[("t", "ascending"), ("id", "ascending")]).to_numpy()
    rank = np.empty(n, dtype=np.int32)
    rank[order] = np.arange(n, dtype=np.int32)
    # least[i]: the k lowest ranks of the next 2**j rows; a frame is put together from such runs
    least = np.full((n, k), n, dtype=np.int32)
    least[:, 0] = rank
    best = np.full((len(lo), k), n, dtype=np.int32)
    step = 1
    while (left >= step).any():
        take = np.flatnonzero(left & step)
        best[take] = np.sort(np.concatenate([best[take], least[lo[take]]], axis=1), axis=1)[:, :k]
        lo[take] += step
        if step < n:
            least[:-step] = np.sort(np.concatenate([least[:-step], least[step:]], axis=1), axis=1)[:, :k]
        step *= 2
    there = best < n
    offsets = np.concatenate([[0], np.cumsum(there.sum(axis=1))]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows["w"].to_numpy()[order][best[there]]))
    start = end if last or end == n else int(np.searchsorted(at, at[end] - w_us, "right"))
    return lists, min(start, end), end


def _topk_schema(k: int) -> T.StructType:
    fields = [
        T.StructField("analyst_id", T.StringType()),
        T.StructField("alert_id", T.StringType()),
        T.StructField("_t_key", T.LongType()),
        T.StructField("_kind", T.IntegerType()),
    ]
    for i in range(k):
        fields += [
            T.StructField(f"t{i}", T.LongType()),
            T.StructField(f"id{i}", T.StringType()),
            T.StructField(f"w{i}", T.DoubleType()),
        ]
    return T.StructType(fields)


def _running_top_k(k: int, report_kind: int | None = None):
    """mapInPandas body: cumulative k smallest (t, id) per (analyst, block) stream.

    Input rows arrive sorted by (analyst, block, time, kind); kind 0 marks a probe
    (reports the current list, contributes nothing) and kind 1 a data row.  Rows
    sharing (analyst, block, time, kind) form a tie group: the whole group enters
    before any of its rows reports.  State is a k-element list, so memory stays
    bounded whatever the size of a block.  Lists are reported as k fixed
    (t, id, w) column triples, null-padded; with ``report_kind`` only rows of
    that kind report.
    """
    names = [f.name for f in _topk_schema(k).fields]
    pad = [None] * (3 * k)

    def run(batches):
        import bisect

        import pandas as pd

        group = None
        top = []
        flat = pad
        pending = []
        pending_key = None
        out = []

        def flush():
            for a, alert, tkey, kind in pending:
                if report_kind is None or kind == report_kind:
                    out.append((a, alert, tkey, kind, *flat))
            pending.clear()

        for pdf in batches:
            cols = [pdf[c].to_numpy().tolist() for c in ("analyst_id", "_blk", "_time", "_kind", "alert_id", "_t_key", "_w")]
            for a, blk, tm, kind, alert, tkey, w in zip(*cols):
                if (a, blk) != group:
                    flush()
                    group, top, flat, pending_key = (a, blk), [], pad, None
                key = (tm, kind)
                if key != pending_key:
                    flush()
                    pending_key = key
                if kind == 1 and (len(top) < k or (tkey, alert) < top[-1][:2]):
                    bisect.insort(top, (tkey, alert, w))
                    if len(top) > k:
                        top.pop()
                    flat = [x for e in top for x in e] + [None] * (3 * (k - len(top)))
                pending.append((a, alert, tkey, kind))
            if len(out) >= 20000:
                yield pd.DataFrame(out, columns=names)
                out.clear()
        flush()
        if out:
            yield pd.DataFrame(out, columns=names)

    return run


# Sub-blocks per window a busy analyst may use: divisors of 60, so a window of a
# whole number of minutes splits into whole seconds.
SUB_BLOCK_CHOICES = [1, 2, 3, 4, 5, 6, 10, 12, 15, 20, 30, 60]


def sub_blocks(df: DataFrame, window_minutes: float, partition: str = "analyst_id",
               target_rows: int | None = None) -> DataFrame:
    """Per analyst the number m of blocks one window is cut into for the first-k pass:
    the smallest choice keeping a block near ``target_rows`` rows."""
    target = target_rows or TARGET_BLOCK_ROWS
    w_us = _window_us(window_minutes)
    per = df.groupBy(partition).agg(
        F.count(F.lit(1)).alias("_n"),
        (F.max(F.unix_micros("closure_ts")) - F.min(F.unix_micros("closure_ts"))).alias("_span"),
    )
    rows_per_window = F.col("_n") * F.lit(float(w_us)) / F.greatest(F.col("_span"), F.lit(w_us)).cast("double")
    return per.select(partition, _sub_block_count(rows_per_window, target))


def splits_windows(widths: DataFrame) -> bool:
    """Whether an analyst is so busy that a window is cut into several blocks (one scalar from a row per analyst)."""
    largest = widths.agg(F.max("_m")).first()[0]
    return largest is not None and largest > 1


def _sub_block_count(rows_per_window, target_rows: int):
    m = F.lit(SUB_BLOCK_CHOICES[-1])
    for choice in reversed(SUB_BLOCK_CHOICES[:-1]):
        m = F.when(rows_per_window / choice <= target_rows, F.lit(choice)).otherwise(m)
    return m.cast("long").alias("_m")


def first_k_in_peer_window(
    df: DataFrame, weight: Column, k: int = 5, window_minutes: float = 60, partition: str = "analyst_id",
    blocks_per_window: DataFrame | int = 1,
) -> DataFrame:
    """For each row, the weights of the first ``k`` rows of its peer frame in (triage_ts, alert_id) order.

    Returns (partition, alert_id, triage_ts, first_w).  Time is cut into blocks of
    W / m (m per analyst, see ``sub_blocks``; 1 by default).  The peer frame
    (t - W, t] of a row in block b is then: the rows of block b - m closing after
    t - W, the whole blocks b - m + 1 .. b - 1, and the rows of block b closing
    at or before t.  The first and last parts are cumulative k-smallest lists
    from a streaming pass over sorted blocks (bounded state); whole blocks
    contribute their final list through a small per-block table; the parts are
    merged per row in Spark.
    """
    w_us = _window_us(window_minutes)
    base = df.select(
        partition,
        "alert_id",
        F.unix_micros("triage_ts").alias("_t_key"),
        F.unix_micros("closure_ts").alias("_c"),
        weight.cast("double").alias("_w"),
    )
    if isinstance(blocks_per_window, DataFrame) and not splits_windows(blocks_per_window):
        blocks_per_window = 1
    if isinstance(blocks_per_window, DataFrame):
        base = base.join(blocks_per_window.select(partition, "_m"), partition)
    else:
        base = base.withColumn("_m", F.lit(int(blocks_per_window)).cast("long"))
    b_us = F.lit(w_us) / F.col("_m")
    blk = F.floor(F.col("_c") / b_us).cast("long")
    data = base.select(partition, "alert_id", "_t_key", "_w", "_m", blk.alias("_blk"),
                       F.col("_c").alias("_time"), F.lit(1).alias("_kind"))
    schema = _topk_schema(k)
    cols = [partition, "alert_id", "_t_key", "_w", "_blk", "_time", "_kind"]
    prefix = (
        data.select(*cols)
        .repartition(partition, "_blk")
        .sortWithinPartitions(partition, "_blk", "_time", "_kind")
        .mapInPandas(_running_top_k(k), schema)
    )
    # Descending time over block b - m; a probe at t - W must not see rows closing
    # exactly at t - W, so probes sort before data rows of equal time.
    probes = base.select(partition, "alert_id", "_t_key", F.lit(0.0).alias("_w"),
                         (blk - F.col("_m")).alias("_blk"),
                         (F.lit(w_us) - F.col("_c")).alias("_time"), F.lit(0).alias("_kind"))
    suffix = (
        data.select(*cols).withColumn("_time", -F.col("_time"))
        .unionByName(probes)
        .repartition(partition, "_blk")
        .sortWithinPartitions(partition, "_blk", "_time", "_kind")
        .mapInPandas(_running_top_k(k, report_kind=0), schema)
    )
    key = [partition, "alert_id", "_t_key"]
    elem = "array<struct<t:bigint,id:string,w:double>>"

    def as_list(frame, name):
        items = F.array(*[F.struct(F.col(f"t{i}").alias("t"), F.col(f"id{i}").alias("id"), F.col(f"w{i}").alias("w"))
                          for i in range(k)])
        return frame.select(*key, F.filter(items, lambda e: e["t"].isNotNull()).alias(name))

    pre, suf = as_list(prefix, "pre"), as_list(suffix, "suf")
    single = isinstance(blocks_per_window, int) and blocks_per_window == 1
    if single:
        merged = pre.join(suf, key, "left")
        middle = F.array().cast(elem)
    else:
        merged = data.select(*key, "_blk", "_m", "_time").join(pre, key).join(suf, key, "left")
        # final list of every block = the list reported by its last row
        whole = merged.groupBy(partition, "_blk").agg(F.max_by("pre", "_time").alias("_list"))
        span = SUB_BLOCK_CHOICES[-1] - 1
        w = Window.partitionBy(partition).orderBy("_blk").rangeBetween(-span, -1)
        mids = whole.withColumn("_prev", F.collect_list(F.struct("_blk", "_list")).over(w)).select(
            partition, "_blk", "_prev")
        merged = merged.join(mids, [partition, "_blk"], "left")
        middle = F.flatten(F.transform(
            F.filter(F.coalesce(F.col("_prev"), F.array().cast(f"array<struct<_blk:bigint,_list:{elem}>>")),
                     lambda e: e["_blk"] > F.col("_blk") - F.col("_m")),
            lambda e: e["_list"]))
    both = F.concat(F.col("pre"), F.coalesce(F.col("suf"), F.array().cast(elem)), middle)
    return merged.select(
        partition,
        "alert_id",
        F.timestamp_micros("_t_key").alias("triage_ts"),
        F.transform(F.slice(F.array_sort(both), 1, k), lambda e: e["w"]).alias("first_w"),
    )
