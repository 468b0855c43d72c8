import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from tests.llm.texts import ODD, corpus, edited, prose
from triagewatch.llm.components import connected_components
from triagewatch.llm.near_copies import document_shingles, near_copies


def roots(nodes, links):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in nodes}


def brute_force(rows):
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    return {key: (len(sets[key]), root) for key, root in roots(sets, links).items()}


@pytest.mark.parametrize("most", [0, 5, 200_000])
def test_groups_equal_brute_force(spark, most):
    rows = list(enumerate(corpus(3, 50)))
    docs = spark.createDataFrame([(k, t, 0, "x") for k, t in rows], "doc_id long, text string, n_shingles int, class string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, most=most).collect()}
    want = brute_force(rows)
    assert got == want
    assert len(rows) > len({root for _, root in want.values()}) > 20


def test_links_that_only_some_members_of_a_large_group_have(spark):
    rng = random.Random(5)
    base = prose(rng, 300)
    rows = [edited(rng, base, rng.randrange(1, 7)) for _ in range(120)] + [edited(rng, base, 12) for _ in range(20)]
    rows = list(enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs).collect()} == brute_force(rows)


def test_odd_keys_and_empty_table(spark):
    rows = [(None, "a b c d"), (7, "A b c d"), (7, "other words here now"), (9, "other words here now"), (None, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_copies(docs).collect()), key=str)
    assert got == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (9, 2, 7), (None, 0, None), (3, 0, 3)], key=str)
    assert near_copies(docs.limit(0)).collect() == []
    assert near_copies(spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], docs.schema)).count() == len(ODD)


def test_near_copies_without_a_key_and_with_a_repeated_one_link(spark):
    rng = random.Random(9)
    base = [prose(rng, 200) for _ in range(3)]
    rows = [(None, base[0]), (5, edited(rng, base[0], 1)), (8, base[1]), (8, base[2]), (9, edited(rng, base[1], 1)), (10, edited(rng, base[2], 1)),
            (None, prose(rng, 50)), (11, prose(rng, 50))]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 5), (5, 5), (8, 8), (8, 8), (9, 8), (10, 8), (11, 11)]


def test_components_of_random_links(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] + [(1000 + i, 1001 + i) for i in range(150)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = roots({x for a, b in links for x in (a, b) if a != b}, links)
    assert got == want


def test_shingles_of_many_texts_need_little_memory_at_once():
    texts = pa.array([" ".join(f"word{i * j % 9973}" for j in range(400)) for i in range(1, 1200)])
    tracemalloc.start()
    found = sum(map(len, document_shingles(texts, 5)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 400_000
    assert peak < 20_000_000
