"""How conversations share their beginnings, as a tree of all their distinct prefixes.

Distinct prefixes are enumerated by 128-bit digests of all their turns. To sum values
over subtrees, conversations are dealt to tasks, and a task puts the prefixes of a run
of conversations into a table of its own: a minimal perfect hash gives each a slot, the
digest kept there tells whether a slot is really that of the prefix looked for, and
flat arrays over the slots hold its sums and its parent's slot. Sums go from slot to
parent slot, the deepest first. A prefix that many conversations begin with is in many
tables, and only its sums are then added up, so no task gets all of a large subtree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagewatch.llm.columns import most_frequent
from triagewatch.llm.textbytes import mix
from triagewatch.session import materialize

#: Prefixes with the most continuations are joined to these by a broadcast, at most so many (40 bytes each).
BROADCAST_PARENTS = 100_000


class Slots:
    """A slot from 0 to n - 1 for each of n distinct digests (pairs of 64-bit numbers).

    Digests are hashed into bits, twice as many as there are digests. Those that are
    alone at their bit are done, the others go on to the next, smaller row of bits. A
    slot is the number of bits set before its own.
    """

    def __init__(self, digests: np.ndarray):
        digests = digests[np.lexsort((digests[:, 1], digests[:, 0]))]
        rest = digests[np.append(True, (digests[1:] != digests[:-1]).any(axis=1))] if len(digests) else digests
        self.ranks: list[np.ndarray] = []
        placed, n = [], 0
        while len(rest):
            at = self._places(rest, len(self.ranks), 2 * len(rest))
            alone = np.bincount(at, minlength=2 * len(rest))[at] == 1
            rank = np.full(2 * len(rest), -1)
            order = np.argsort(at[alone])
            rank[at[alone][order]] = n + np.arange(len(order))
            placed.append(rest[alone][order])
            self.ranks.append(rank)
            n, rest = n + len(order), rest[~alone]
        self.digests = np.concatenate(placed) if placed else digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(digests[:, 0] + mix(digests[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def __call__(self, digests: np.ndarray) -> np.ndarray:
        """The slots of digests, -1 for those that have none."""
        slots = np.full(len(digests), -1)
        for level, rank in enumerate(self.ranks):
            open_ = np.flatnonzero(slots < 0)
            slots[open_] = rank[self._places(digests[open_], level, len(rank))]
        found = np.flatnonzero(slots >= 0)
        other = (self.digests[slots[found]] != digests[found]).any(axis=1)
        slots[found[other]] = -1
        return slots


def _subtree_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of ``leaves`` and ``saved`` over the subtree of each prefix, in parts that add up.

    Rows come by conversation, the longest prefix first. Where a batch ends inside a
    conversation, what goes to the next shorter prefix waits for the batch that has it.
    """
    waiting, sums_waiting = np.zeros((0, 2), np.uint64), np.zeros((0, 2), np.int64)
    for batch in batches:
        def column(name: str) -> np.ndarray:
            return batch.column(name).to_numpy(zero_copy_only=False)

        digests = np.stack([column("id0"), column("id1")], axis=1).view(np.uint64)
        parents = np.stack([column("up0"), column("up1")], axis=1).view(np.uint64)
        slot_of = Slots(digests)
        at = slot_of(digests)
        n = len(slot_of.digests)
        sums = np.zeros((n, 2), np.int64)
        np.add.at(sums, at, np.stack([column("leaves"), column("saved")], axis=1))
        late = slot_of(waiting)
        np.add.at(sums, late[late >= 0], sums_waiting[late >= 0])
        waiting, sums_waiting = waiting[late < 0], sums_waiting[late < 0]

        depth, parent, row = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n, np.int64)
        depth[at], parent[at], row[at] = column("depth"), slot_of(parents), np.arange(len(at))
        order = np.argsort(-depth, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            inside = level[(parent[level] >= 0) & (depth[level] > 0)]
            np.add.at(sums, parent[inside], sums[inside])
        outside = np.flatnonzero((parent < 0) & (depth > 0))
        waiting = np.concatenate([waiting, parents[row[outside]]])
        sums_waiting = np.concatenate([sums_waiting, sums[outside]])
        some = sums.any(axis=1)
        found = slot_of.digests[some].view(np.int64)
        yield pa.record_batch({"id0": found[:, 0], "id1": found[:, 1], "leaves": sums[some, 0], "saved": sums[some, 1]})


def prefix_paths(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """The prefixes of each conversation, the empty one too: a row for each, written as a table.

    Has ``conversation``, ``depth`` (turns), ``id0`` and ``id1`` (the prefix), ``up0`` and ``up1`` (without
    its last turn), ``chars`` of the last text and ``last``, which is true for the whole conversation.
    """
    row = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = row.withColumns({"depth": F.row_number().over(order).cast("long"), "last": F.lead("role").over(order).isNull()})
    rows = rows.select("conversation", "depth", "last", F.length("text").cast("long").alias("chars"),
                       *(F.xxhash64(F.lit(i), "depth", "role", "text").alias(f"own{i}") for i in (0, 1)))
    so_far = Window.partitionBy("conversation").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({f"id{i}": F.bit_xor(f"own{i}").over(so_far) for i in (0, 1)}).withColumns(
        {f"up{i}": F.col(f"id{i}").bitwiseXOR(F.col(f"own{i}")) for i in (0, 1)}).drop("own0", "own1")
    rows = materialize(rows)
    spoken = rows.where("depth = 1").select("conversation", F.lit(False).alias("last"))
    if conversations is not None:
        ids = conversations.select(F.col(conversation).alias("conversation")).where("conversation is not null")
        spoken = ids.distinct().join(spoken, "conversation", "full").withColumn("last", F.col("last").isNull())
    zero = F.lit(0).cast("long")
    return materialize(rows.unionByName(spoken.withColumns(dict.fromkeys(("depth", "id0", "id1", "up0", "up1", "chars"), zero))))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The tree of all distinct prefixes, a row for each.

    ``paths`` are those of ``prefix_paths``. Returns ``id0`` and ``id1``, ``conv_id`` (the smallest
    conversation that begins so), ``depth``, ``parent_conv_id`` (that of the prefix without its last
    turn; null for the empty one), ``n_convs``, ``n_children``, ``n_leaves`` (prefixes below, itself
    included, that nothing continues) and ``saved_chars``: how many characters fewer there are below if
    each shared text is kept once.

    Turns of a conversation follow each other by turn, a missing one first, then by role and text.
    Null roles and texts count as empty, and rows without a conversation are left out. Repeated rows
    are turns of their own. Without conversations there isn't even an empty prefix.
    """
    key = ["id0", "id1"]
    nodes = materialize(paths.groupBy(*key).agg(
        F.min("conversation").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.every("last").alias("leaf"),
        *(F.first(c).alias(c) for c in ("depth", "up0", "up1", "chars"))))
    none = F.lit(0).cast("long")
    values = paths.select("conversation", "depth", *key, "up0", "up1", none.alias("leaves"), none.alias("saved")).unionByName(nodes.select(
        F.col("conv_id").alias("conversation"), "depth", *key, "up0", "up1",
        F.col("leaf").cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")))
    sums = (values.repartition("conversation").sortWithinPartitions("conversation", F.desc("depth")).drop("conversation")
            .mapInArrow(_subtree_sums, "id0 long, id1 long, leaves long, saved long")
            .groupBy(*key).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_chars")))
    below = nodes.where("depth > 0").groupBy(F.col("up0").alias("id0"), F.col("up1").alias("id1")).agg(F.count(F.lit(1)).alias("n"))
    nodes = materialize(nodes.join(sums, key, "left").join(below, key, "left"))

    parents = nodes.where("n is not null").select(F.col("id0").alias("up0"), F.col("id1").alias("up1"), F.col("conv_id").alias("parent_conv_id"), "n")
    many, few = (x.drop("n") for x in most_frequent(parents, BROADCAST_PARENTS))
    inner, up = nodes.where("depth > 0"), ["up0", "up1"]
    found = inner.join(F.broadcast(many), up).unionByName(inner.join(F.broadcast(many), up, "left_anti").join(few, up))
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast(nodes.schema["conv_id"].dataType))
    return found.unionByName(root).select(
        *key, "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n", none).alias("n_children"),
        *(F.coalesce(c, none).alias(c) for c in ("n_leaves", "saved_chars")))
