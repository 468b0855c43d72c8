import random

from pyspark.sql import functions as F

from tests.llm.texts import ODD
from triagewatch.llm.language import identify_language, learn_prototypes, part_of

# invented words from syllables of each made-up language
LANGUAGES = {"aa": "the and ing tion er on".split(), "bb": "sch ung ver ein keit ü".split(), "cc": "que eau ment é tion on".split(), "dd": "привет мир дом лес река".split()}


def texts(seed, n):
    rng = random.Random(seed)
    for _ in range(n):
        lang = rng.choice(sorted(LANGUAGES))
        yield lang, " ".join("".join(rng.choices(LANGUAGES[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(8, 60)))


def test_accuracy_on_held_out_texts(spark):
    train = spark.createDataFrame([*texts(1, 300), (None, "ignored"), ("aa", None), ("zz", None), ("zz", "123")], "lang string, text string").repartition(3)
    prototypes = learn_prototypes(train)
    assert sorted(prototypes) == sorted(LANGUAGES)
    test = spark.createDataFrame(list(texts(2, 300)), "lang string, text string")
    rows = test.select("lang", identify_language(F.upper("text"), prototypes).alias("x")).collect()
    assert sum(r.lang == r.x.lang for r in rows) >= 297
    assert all(0.2 < r.x.score <= 1 for r in rows)


def test_odd_texts(spark):
    prototypes = learn_prototypes(spark.createDataFrame(list(texts(1, 50)), "lang string, text string"))
    docs = spark.createDataFrame([(t,) for t in [*ODD, "12 + 3", "é"]], "text string").coalesce(1)
    rows = docs.select("text", identify_language(docs.text, prototypes).alias("x")).collect()
    for r in rows:
        assert (r.x.lang == "und") == (not any(c.isalpha() for c in r.text or ""))
        assert 0 <= r.x.score <= 1
    # a text's result doesn't depend on its neighbours
    alone = docs.repartition(14).select("text", identify_language(docs.text, prototypes).alias("x")).collect()
    assert len({(r.text, r.x.lang, round(r.x.score, 5)) for r in rows + alone}) == len(rows)
    assert {r.x.lang for r in docs.select(identify_language(docs.text, {}).alias("x")).collect()} == {"und"}
    assert learn_prototypes(docs.limit(0).withColumn("lang", F.lit("aa"))) == {}
    assert docs.limit(0).select(identify_language(docs.text, prototypes)).collect() == []


def test_parts(spark):
    import zlib

    rows = spark.createDataFrame([(i,) for i in [None, 0, 7, 123456]], "k long").select("k", part_of(F.col("k"), 3).alias("p")).collect()
    assert all(r.p == (None if r.k is None else zlib.crc32(str(r.k).encode()) % 3) for r in rows)
