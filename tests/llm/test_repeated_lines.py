import random
import re
from collections import defaultdict

from tests.llm.texts import ODD, prose
from triagewatch.llm.repeated_lines import drop_repeated_lines


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line))


def brute_force(rows):
    documents = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 10:
                documents[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if doc is None or len(documents[key(x)]) < 2 or min(documents[key(x)]) == doc]
        out.append((doc, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return out


def check(spark, rows):
    docs = spark.createDataFrame([(k, t, "a", 5) for k, t in rows], "doc_id long, text string, line string, n_lines int").repartition(3)
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.drop("line").collect()), key=str) == sorted(brute_force(rows), key=str)


def test_lines_equal_brute_force(spark):
    rng = random.Random(4)
    common = [prose(rng, 4).replace("\n", " ") for _ in range(15)] + ["short", "123456789", "1234567890", "Ünïcödé lïné", "Ünïcödé LÏné"]
    rows = []
    for i in range(150):
        lines = [prose(rng, 5) for _ in range(rng.randrange(4))]
        lines += [rng.choice(("", " ", "\t\x0b")) + rng.choice((str, str.upper, str.title))(rng.choice(common)) + rng.choice(("", "\r", " \x0c")) for _ in range(rng.randrange(5))]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    check(spark, rows + [(1000 + i, t) for i, t in enumerate(ODD)])


def test_odd_keys_and_empty_table(spark):
    line = "the same line"
    check(spark, [(3, f"{line}\n{line}"), (3, f"first\n{line}"), (5, f"{line}\nlast"), (5, f"{line}\nlast"), (None, line), (None, None), (6, None)])
    check(spark, [(3, line), (3, line), (None, line)])
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
