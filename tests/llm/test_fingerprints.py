import random

from pyspark.sql import functions as F

from tests.llm.texts import ODD, word
from triagewatch.llm.fingerprints import BINS, fingerprint, likeness


def shingles(text, size=5):
    words = text.lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def test_likeness_estimates_shared_shingles(spark):
    rng = random.Random(5)
    rows = []
    for words in (6, 20, 90, 400, 3000):
        for share in (0.0, 0.02, 0.1, 0.4):
            for _ in range(8):
                a = [word(rng) + str(rng.randrange(99)) for _ in range(words)]
                b = [word(rng) + "x" if rng.random() < share else w for w in a]
                a, b = " ".join(a), " \n".join(b).upper()
                rows.append((a, b, len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))))
    got = spark.createDataFrame(rows, "a string, b string, want double").select(
        "want", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("got")).collect()
    errors = [r.got - r.want for r in got]
    assert max(map(abs, errors)) < 0.15
    assert abs(sum(errors)) / len(errors) < 0.01
    assert all(r.got == 1 for r in got if r.want == 1)


def test_odd_texts(spark):
    texts = spark.createDataFrame([(t,) for t in [*ODD, "same text here", "same text here"]], "text string")
    prints = [(r.text, r.print) for r in texts.select("text", fingerprint(F.col("text")).alias("print")).collect()]
    for text, found in prints:
        assert len(found) == (BINS if (text or "").split() else 0)
    assert len({p for t, p in prints if t == "same text here"}) == 1
    pairs = spark.createDataFrame([("", ""), ("", "0" * BINS), ("f" * BINS, "0" * BINS)], "a string, b string")
    assert [r[0] for r in pairs.select(likeness(F.col("a"), F.col("b"))).collect()] == [1, 0, 0]
    assert texts.limit(0).select(fingerprint(F.col("text"))).collect() == []
