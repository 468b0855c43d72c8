import itertools
import random
import re

import numpy as np

from tests.llm.texts import ODD, prose
from triagewatch.llm import personal_data as pd
from triagewatch.llm.personal_data import KINDS, NONE, find_formats, find_personal_data, learn_potentials

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, x in enumerate(reversed(digits)):
        x = int(x) * (1 + i % 2)
        total += x - 9 if x > 9 else x
    return total % 10 == 0


def plain(text):
    out = []
    for i, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), m.end(), i))
    return sorted(out, key=lambda x: (x[0], x[2]))


def test_formats_equal_plain_patterns():
    rng = random.Random(3)
    parts = ["@", ".", "-", " ", "+", "(", ")", "a", "b.c", "x@y.z", "1", "22", "255", "256", "007", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "1.2.3.4", "+1 (202) 555-0147", "é", "\n", "%", "0", "00000000001.2.3.4", "+", "555"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert find_formats(text) == plain(text), text
        found += len(plain(text))
    assert found > 5000
    assert find_formats("1" * 200_000 + "a" * 200_000 + "@") == []


def invented(rng):
    """Made-up contact data in prose."""
    area, last = rng.randrange(200, 999), rng.randrange(1000, 9999)
    name = f"{rng.choice(['lee', 'kim', 'ana'])}.{rng.randrange(100, 999)}"
    return prose(rng, 12), f"+1 ({area}) 555-{last}", f"({area}) 555-{last}"[1:], f"{name}@mail.example.com", name


def test_other_mentions_of_the_same_number_and_name_are_found(spark):
    rng = random.Random(1)
    texts, want = [], []
    for _ in range(200):
        words, phone, short, mail, name = invented(rng)
        other = f"{rng.randrange(200, 999)}) 444-{rng.randrange(1000, 9999)}"
        texts.append(f"{words} {phone} {words} {mail}, again {phone} or {short}; {name} wrote. Order {other} {words}")
        want.append({short, name})
    texts += [f"No contact {rng.randrange(10**9, 10**10)} here, {x}" for x in ODD]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    rows = docs.select("doc_id", find_personal_data(docs.text, learn_potentials(docs)).alias("spans")).collect()
    for r in rows:
        text = texts[r.doc_id]
        assert [(x.start, x.end, KINDS.index(x.kind)) for x in r.spans if x.by_pattern] == plain(text)
        assert {text[x.start:x.end] for x in r.spans if not x.by_pattern} == (want[r.doc_id] if r.doc_id < len(want) else set())


def test_numbers_are_found_in_texts_where_no_pattern_matches(spark):
    rng = random.Random(2)
    # made-up phone numbers; order numbers are grouped in another way
    texts = [f"call +1 (202) 555-{rng.randrange(1000, 9999)} about order {rng.randrange(10**8, 10**9)}" for _ in range(100)]
    texts += [f"order {rng.randrange(10**8, 10**9)}" for _ in range(100)]
    texts += ["call (202) 555-0147 today, or call 202 555 0147", "call 202-555-0148", "order 202555014"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    potentials = learn_potentials(docs)
    # order numbers count as no personal data, those in texts without any phone number too
    assert np.exp(potentials["groups 9 9"])[NONE] > 200 / 206
    found = {r.doc_id: [texts[r.doc_id][x.start:x.end] for x in r.spans if not x.by_pattern]
             for r in docs.select("doc_id", find_personal_data(docs.text, potentials).alias("spans")).collect()}
    assert {k: v for k, v in found.items() if v} == {200: ["202) 555-0147", "202 555 0147"], 201: ["202-555-0148"]}


def test_odd_texts(spark):
    docs = spark.createDataFrame([(t,) for t in ODD], "text string")
    potentials = learn_potentials(docs)
    assert all(r[0] == [] for r in docs.select(find_personal_data(docs.text, potentials)).collect())
    one = spark.createDataFrame([("Call +1 202 555 0147 or 202 555 0147",)], "text string")
    assert len(one.select(find_personal_data(one.text, learn_potentials(docs.limit(0)))).first()[0]) >= 1


def test_names_are_found_where_a_plain_search_finds_them():
    rng = random.Random(3)
    # made-up addresses, and their names between characters that can and can't be part of a name
    names = ["jo.ann7", "jo.ann7.x", "max_99", "jo.an", "bob-1.2"]
    for _ in range(300):
        text = " ".join(f"{n}@site.org" for n in rng.sample(names, 3)) + " "
        used = {x.split("@")[0] for x in text.split()}
        text += "".join(rng.choice([*names, *names, " ", " ", ".", ". ", "a", "-", "é", ","]) for _ in range(12))
        found = {(x.start, x.end) for x in pd._mentions(text, pd.find_formats(text)) if x.label is None and x.features == ("name",)}
        want, past = set(), 0
        for start in range(text.index(" ", text.rindex("@")), len(text)):
            ends = [start + len(n) for n in used if text.startswith(n, start) and text[start - 1] not in pd._NAME
                    and text[start + len(n):start + len(n) + 1] not in pd._NAME - {"."}]
            if ends and start >= past:
                past = max(ends)
                want.add((start, past))
        assert found == want, text


def test_labels_of_a_chain_equal_exact_enumeration():
    rng = np.random.default_rng(5)
    labels = range(len(pd.LABELS))
    for _ in range(40):
        potentials = {"next": rng.normal(size=(5, 5)), "same": rng.normal(size=(5, 5)), **{f"f{i}": rng.normal(size=5) * 3 for i in range(6)}}
        mentions = [pd._Mention(i, i + 1, int(rng.integers(4)) if rng.random() < 0.3 else None, str(i), (f"f{rng.integers(6)}",)) for i in range(5)]
        total = np.zeros((5, 5))
        for state in itertools.product(labels, repeat=5):
            if all(x.label in (None, s) for x, s in zip(mentions, state, strict=True)):
                weight = np.exp(sum((0 if x.label is not None else potentials[x.features[0]][s]) for x, s in zip(mentions, state, strict=True))
                                + sum(potentials["next"][a, b] for a, b in itertools.pairwise(state)))
                total[range(5), state] += weight
        exact = total / total.sum(axis=1, keepdims=True)
        want = np.where(exact.max(axis=1) >= pd.MIN_PROBABILITY, exact.argmax(axis=1), pd.NONE)
        clear = abs(exact.max(axis=1) - pd.MIN_PROBABILITY) > 0.02  # messages are damped, so they only come close
        assert (pd._labels(mentions, potentials)[clear] == want[clear]).all()
