"""Digests and columns of the corpus reports against plain Python, over a small folder of made-up texts."""

import hashlib
from collections import defaultdict

import pytest

from tests.llm.texts import corpus
from triagewatch.llm import jobs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    footer = "\nThe same last line, Here and there \t"
    texts = {i: (t + footer if t and i % 3 == 0 else t) for i, t in enumerate(corpus(11, 25))}
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(k, t, "en", "web") for k, t in texts.items()], "doc_id long, text string, lang string, source string").write.parquet(
        str(path / "documents.parquet"))
    return str(path), texts


def test_exact_copies(spark, folder):
    path, texts = folder
    groups = defaultdict(list)
    for key, text in texts.items():
        groups[text or ""].append(key)
    want = [(k, max(groups[t or ""]), len(groups[t or ""]), k == max(groups[t or ""]), sha(t or "")) for k, t in texts.items()]
    found = jobs.exact_copy_groups(spark, path)
    assert found.columns[:5] == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == want


def test_repeated_lines(spark, folder):
    path, texts = folder

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    want = []
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc]
        want.append((doc, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert sorted(map(tuple, jobs.repeated_line_digests(spark, path).collect())) == want
    assert any(r[2] for r in want)


def test_personal_data_digest_names_the_spans_found_by_pattern(spark, folder, tmp_path):
    text = "made up: jo.ann7@site.org, 10.0.0.1 and +49 (30) 1234-567"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    one, none = sorted(jobs.personal_data(spark, str(tmp_path)).collect())
    spans = ",".join(f"{kind}:{text.index(x)}:{text.index(x) + len(x)}" for kind, x in (("email", "jo.ann7@site.org"), ("ip", "10.0.0.1"), ("phone", "+49 (30) 1234-567")))
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone, one.base_sha256, one.spans) == (1, 1, 0, 1, sha(spans), spans)
    assert (none.n_email, none.base_sha256, none.spans) == (0, sha(""), "")
