import hashlib
from collections import defaultdict

from tests.llm.texts import corpus
from triagewatch.llm import exact_copies as ec


def check(spark, rows):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, recipe string, key int").repartition(3)
    groups = defaultdict(list)
    for key, text in rows:
        groups[text or ""].append(key)
    want = []
    for key, text in rows:
        keys = groups[text or ""]
        keep = max((k for k in keys if k is not None), default=None)
        want.append((key, keep, len(keys), key == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, ec.exact_copies(docs).collect()), key=str) == sorted(want, key=str)


def test_groups_equal_brute_force(spark):
    rows = list(enumerate(corpus(1, 60)))
    long = "word and more " * 3000
    check(spark, [*rows, (900, long), (901, long), (902, long + "x"), (903, "x" * 9000), (904, "x" * 9001)])


def test_odd_keys_and_empty_table(spark):
    check(spark, [(None, "a"), (None, "a"), (1, "a"), (1, "a"), (None, "b"), (2, "c"), (2, "d"), (None, None), (None, "")])
    assert ec.exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_chunks_make_up_the_text_and_resume_after_an_insertion(spark):
    text = next(t for t in corpus(2, 9, words=3000) if t and len(t) > 9000)
    docs = spark.createDataFrame([(text,), ("Inserted words. " + text,)], "text string")
    one, other = (r[0] for r in docs.select(ec._chunks(docs.text)).collect())
    assert "".join(one) == text and len(one) > 10
    assert len(set(one) & set(other)) > 0.7 * len(one)


def test_another_seed_is_taken_when_identifiers_collide(spark, monkeypatch):
    from pyspark.sql import functions as F

    real = ec._identifier
    monkeypatch.setattr(ec, "_identifier", lambda chunk, seed: real(chunk, seed) if seed > 1 else F.array(F.lit(0), F.lit(seed)))
    assert ec._verified_seed(spark.createDataFrame([("a",), ("b",)], "text string")) == 2
    check(spark, [(1, "a"), (2, "b"), (3, "a")])
