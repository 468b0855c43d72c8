import random

import corpus_pipeline
from corpus_pipeline import known_language, no_near_copies
from tests.llm.texts import word


def test_copies_with_a_few_other_words_go(spark):
    words = [f"w{i}" for i in range(104)]
    # 90 of 110 runs of five words are the same, but only 96 of 108 runs of three
    copy = ["other" if i == 30 else "words" if i == 70 else x for i, x in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy)), (3, " ".join(words[:60]))], "doc_id long, text string")
    assert sorted(r.doc_id for r in no_near_copies(spark, docs, "").collect()) == [1, 3]


def test_texts_with_letters_stay_where_no_language_is_given(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "жизнь", None), (3, "12 !", None), (4, None, None)], "doc_id long, text string, lang string")
    assert sorted(map(tuple, known_language(spark, docs, "").collect())) == [(1, "some words", None), (2, "жизнь", None)]


def made_up_corpus():
    """Texts of several lines with copies, shared lines, a benchmark passage, and rows without an id."""
    rng = random.Random(8)

    def page(lines):
        return [" ".join(word(rng) + str(rng.randrange(9)) for _ in range(14)) for _ in range(lines)]

    footer, items = "all rights are reserved by the owner of this page", [" ".join(page(2)) for _ in "ab"]
    pages = [page(8) for _ in range(6)]
    near = [*pages[1][:-1], pages[1][-1] + " changed"]
    texts = [(1, [*pages[0], footer]), (2, [*pages[1], footer]), (3, [*pages[0], footer]), (4, near), (5, [*near, footer]),
             (6, [*pages[2], footer]), (7, [footer]), (8, [*pages[3], items[0]]), (None, [*pages[4], items[1]]), (None, pages[5]), (None, pages[5]),
             (9, ["123 456"]), (10, pages[5])]
    return [(k, "\n".join(lines), "en", "web", 0) for k, lines in texts], items, footer, pages


def test_one_document_of_each_group_stays_whole(spark, tmp_path):
    rows, items, footer, pages = made_up_corpus()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(list(zip("ab", items, strict=True)), "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    want = {1: "\n".join([*pages[0], footer]), 2: "\n".join(pages[1]), 6: "\n".join(pages[2]), 10: "\n".join(pages[5])}
    got = docs.collect()
    assert {r.doc_id: r.text for r in got} == want and len(got) == len(want)
    assert all(r.n_chars == len(r.text) for r in got)

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in out) == sorted(want)
    assert all(r.decodes and len(r.token_ids) == r.n_tokens > 0 for r in out)


def test_of_equal_rows_one_stays(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (1, "other text"), (None, "g h"), (None, "g h")], "doc_id long, text string")
    assert sorted(map(str, no_near_copies(spark, docs, "").collect())) == sorted(
        map(str, spark.createDataFrame([(1, "a b c d e f"), (1, "other text"), (None, "g h")], docs.schema).collect()))
