import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from triagewatch.llm.jobs import shared_beginnings
from triagewatch.llm.prefix_trie import Slots

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def brute_force(rows, ids):
    """Rows of the tree by plain dictionaries."""
    said = {c: [] for c in ids}
    for c, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        said.setdefault(c, []).append((role or "", text or ""))
    members, children = defaultdict(set), defaultdict(set)
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    out = []
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in convs if len(said[c]) == len(node))))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                    sum(not children[x] for x in below), sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def tree(spark, rows, ids):
    found = shared_beginnings(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in ids], "conv_id long"))
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("batch", [1, 3, 10_000])
def test_tree_equals_brute_force_however_rows_are_batched(spark, batch):
    rng = random.Random(batch)
    # made-up turns, few different ones, so that many conversations begin alike
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["a", "hello", "", None, "🦉é"]), "x")
            for c in range(60) for t in range(rng.choice((0, 1, 2, 3, 9)))]
    rows += [(70, None, "user", "a", "x"), (70, 1, "user", "a", "x"), (70, 1, "user", "a", "x"), (None, 1, "user", "lost", "x")]
    rows += [(71, t, "user", "a", "x") for t in range(40)]
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        assert tree(spark, rows, range(60)) == brute_force(rows, range(60))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_no_turns_and_no_conversations(spark):
    assert tree(spark, [], []) == []
    assert tree(spark, [], [4, 9]) == brute_force([], [4, 9])


def test_each_digest_has_a_slot_and_others_have_none():
    rng = np.random.default_rng(1)
    digests = rng.integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    slots = Slots(np.concatenate([digests, digests[:100]]))
    assert sorted(slots(digests)) == list(range(5000))
    assert (slots(digests + np.uint64(1)) == -1).all()
    assert list(Slots(digests[:0])(digests[:2])) == [-1, -1]
