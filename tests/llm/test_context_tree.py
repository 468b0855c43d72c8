import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.texts import ODD, corpus
from triagewatch.llm.context_tree import _cells, _distinct, _grow, _log_bytes, _log_gamma, score_texts


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower(text)), None]


@pytest.mark.parametrize("most", [0, 40, 1_000_000])
def test_word_scores_equal_brute_force(spark, most):
    texts = corpus(1, 40)
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[1])]
    train = [t for k, t in rows if k is not None and k % 3]
    counts = Counter(x for t in train for x in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    want = []
    for key, text in rows:
        own = tokens(text)
        base = sum(math.log10((counts[x] + 1) / (total + distinct + 1)) for x in own)
        want.append((key, len((text or "").encode()), len(own), sum(counts[x] > 0 for x in own), total, round(base, 6)))
    frame = lambda rows: spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, print string").repartition(3)
    got = score_texts(frame(rows), frame([(None, t) for t in train]), most=most).collect()
    assert sorted((tuple(r)[:5] + (round(r.base_score, 6),) for r in got), key=str) == sorted(want, key=str)


def tree_by_definition(texts, depth):
    """Context-tree weighting with one dictionary entry per context and place of a bit."""
    counts = defaultdict(lambda: [0, 0])

    def bits(text):
        data = lower(text).encode()
        for i, byte in enumerate(data):
            context = tuple(data[i - k] if i >= k else 0 for k in range(1, depth + 1))
            for k in range(8):
                yield context, (k, byte >> (8 - k)), byte >> (7 - k) & 1

    for text in texts:
        for context, place, bit in bits(text):
            for d in range(depth + 1):
                counts[context[:d], place][bit] += 1

    def estimate(a, b):
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)

    longer = defaultdict(list)
    for context, place in counts:
        if context:
            longer[context[:-1], place].append(context)

    def split(context, place):
        return sum(weighted(x, place) for x in longer[context, place])

    def weighted(context, place):
        own = estimate(*counts[context, place])
        return own if len(context) == depth else np.logaddexp(own, split(context, place)) - math.log(2)

    def one(context, place, d=0):
        a, b = counts[context[:d], place] if (context[:d], place) in counts else (0, 0)
        own = (b + 0.5) / (a + b + 1)
        if d == depth or (context[:d + 1], place) not in counts:
            return own
        stop = 1 / (1 + math.exp(min(700, split(context[:d], place) - estimate(a, b))))
        return stop * own + (1 - stop) * one(context, place, d + 1)

    return lambda text: sum(math.log10(p if bit else 1 - p) for context, place, bit in bits(text) for p in [one(context, place)])


@pytest.mark.parametrize("depth", [1, 2, 4])
def test_tree_scores_equal_definition(spark, depth):
    texts = [t for t in corpus(3, 8, words=12) if t and len(t) < 300][:14]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    score = tree_by_definition(texts[::2], depth)
    got = score_texts(docs, docs.where("doc_id % 2 = 0"), depth=depth).collect()
    assert all(abs(r.score - score(texts[r.doc_id])) < 1e-3 * max(1, abs(r.score)) for r in got)


def test_tree_is_a_distribution_and_codes_held_out_texts(spark):
    rng = random.Random(7)
    # invented words that never repeat, from syllables that do
    texts = [" ".join("".join(rng.choices(["tion", "ver", "qua", "lor", "mi", "es"], k=5)) for _ in range(60)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = np.frombuffer("".join(texts[::2]).encode(), np.uint8)
    levels = _grow(*_distinct(_cells(data, np.array([0, len(data)]), 3)), 3, 0)
    contexts = np.array([int.from_bytes(x, "big") for x in (b"oit", b"  m", b"o\0\0", b"xyz", b"axy")], np.uint64)
    nexts = (contexts[:, None] << np.uint64(8)) | np.arange(256, dtype=np.uint64)
    assert np.allclose((10.0 ** _log_bytes(nexts.reshape(-1), levels)).reshape(-1, 256).sum(axis=1), 1, atol=1e-9)
    # the syllables' own entropy is 0.85 bits a byte
    assert all(0.8 < r.bits_per_byte < 1.2 for r in score_texts(docs, docs.where("doc_id % 2 = 0")).where("doc_id % 2 = 1").collect())


def test_contexts_tell_digits_and_letters_of_all_scripts_apart(spark):
    # each character follows from the one before it
    texts = [(cycle * 40)[i:] for i in range(10) for cycle in ("3141592653"[::2] + "8", "жизнь мост", "!?;:")]
    docs = spark.createDataFrame(list(enumerate(texts * 4)), "doc_id long, text string")
    assert all(r.bits_per_byte < 0.3 for r in score_texts(docs, docs).collect())


def test_odd_texts_and_empty_tables(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    untrained = score_texts(docs, docs.limit(0)).collect()
    assert len(untrained) == len(ODD)
    assert all(r.n_known == 0 and r.train_tokens == 0 and (r.bits_per_byte is None if not r.n_bytes else abs(r.bits_per_byte - 8) < 1e-3) for r in untrained)
    assert score_texts(docs.limit(0), docs).collect() == []
    x = np.array([0.5, 1, 3.5, 1e3, 1e9])
    assert np.allclose(_log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-12, atol=1e-8)
