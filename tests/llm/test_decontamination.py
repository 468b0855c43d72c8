import random
import re

import pytest

from tests.llm.texts import ODD, prose
from triagewatch.llm.decontamination import find_benchmark_passages


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    out = []
    for key, text in docs:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            of = words(item_text)
            for window in {tuple(of[i:i + 13]) for i in range(max(1, len(of) - 12))} if of else ():
                for at in range(len(own) - len(window) + 1):
                    if tuple(own[at:at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        out.append((key, len(own), len(hit), sorted(str(x) for x in found if x is not None), bool(hit) and 20 * len(hit) >= len(own)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [7, 10_000])
def test_hits_equal_brute_force(spark, block):
    rng = random.Random(2)
    items = [(i, prose(rng, rng.choice((1, 2, 3, 5, 12, 13, 14, 40)))) for i in range(25)]
    items += [(100, items[7][1]), (101, items[7][1].upper()), (None, items[8][1]), (102, None), (103, "..."), *items[:2]]
    docs = []
    for i in range(90):
        parts = [prose(rng, rng.randrange(1, 200))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(items)[1] or ""
            cut = passage.split(" ")[rng.randrange(4):]
            parts += [" - ".join(cut) if rng.random() < 0.3 else " ".join(cut), prose(rng, rng.randrange(1, 30))]
        docs.append((i, " ".join(parts)))
    docs += [(500 + i, t) for i, t in enumerate(ODD)] + [(None, docs[3][1]), docs[3], (3, docs[4][1])]
    got = find_benchmark_passages(
        spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, n_words int").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), block=block)
    want = brute_force(docs, items)
    assert sum(x[2] > 0 for x in want) > 30
    assert sorted(map(tuple, got.collect()), key=str) == want


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_passages(docs, items.limit(0)).collect()] == [(1, 2, 0, [], False)]
    assert find_benchmark_passages(docs.limit(0), items).collect() == []
    assert [tuple(r) for r in find_benchmark_passages(docs, items).collect()] == [(1, 2, 1, ["1"], True)]
