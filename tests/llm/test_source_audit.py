import random
import re
from collections import Counter

import pytest

from tests.llm.texts import ODD, word
from triagewatch.llm import source_audit as sa

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def brute_force(rows, least, top):
    counts, documents, groups = Counter(), Counter(), set()
    for text, lang, source in rows:
        lang, source, terms = lang or "", source or "", TERM.findall(lower(text or ""))
        groups.add((lang, source))
        counts.update((lang, source, t) for t in terms)
        documents.update((lang, t) for t in set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for (x, t), n in documents.items() if x == lang and n >= least]
        sources = sorted(s for x, s in groups if x == lang)

        def shares(of):
            total = sum(of[t] for t in kept)
            return {t: 1 + 10**9 * (of[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares({t: counts[lang, s, t] for t in kept}) for s in sources}
        q = shares({t: sum(counts[lang, s, t] for s in sources) for t in kept})
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[x][t]) for t in kept), x.encode()) for x in sources if x != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if counts[lang, s, t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


def rows(seed, documents=150):
    rng = random.Random(seed)
    words = [word(rng) for _ in range(60)]
    texts = [" ".join(rng.choice((str.upper, str, str.title))(rng.choice(words[s:s + 30])) + rng.choice(("", "7", "-", ",")) for _ in range(rng.randrange(40)))
             for s in [rng.randrange(30) for _ in range(documents)]]
    found = [(t, rng.choice(("en", "de", None)), rng.choice(("a", "a", "a", "é", "Z", "src9", None))) for t in texts]
    return found + [(t, "en", "odd") for t in ODD] + [("123 456", "en", "no terms"), (None, "xx", "alone"), ("", "yy", "one"), ("a", "yy", "two")]


@pytest.mark.parametrize(("block", "sources"), [(4_000_000, 512), (50, 2)])
def test_audit_equals_brute_force(spark, block, sources):
    made = rows(block)
    docs = spark.createDataFrame([(*r, "x") for r in made], "text string, lang string, source string, term string").repartition(3)
    assert sorted(map(tuple, sa.audit_sources(docs, min_documents=4, top=7, block_counts=block, block_sources=sources).collect())) == brute_force(made, 4, 7)


def test_empty_table(spark):
    assert sa.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
