import random
import re
from itertools import product
from re import _parser

from tests.llm.texts import ODD, prose
from triagewatch.llm.licenses import PHRASES, read_rules, scan_licenses


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text):
    own, places = words(text), []
    for phrase, label in PHRASES.items():
        of = phrase.split()
        places += [(i, label) for i in range(len(own)) if own[i:i + len(of)] == of]
    starts = [i for i, _ in places]
    joined, found = f" {' '.join(own)} ", []
    for i, (keyword, label, pattern) in enumerate(read_rules()):
        if keyword in own:
            found += [(m.start(), -m.end(), i, label) for m in re.finditer(f"(?<= )(?:{pattern})(?= )", joined)]
    kept = [x for x in found if not any(y < x and y[0] <= x[0] and y[1] <= x[1] for y in found)]
    return (len(own), len(places), min(starts, default=None), max(starts, default=None), sorted({x for _, x in places}),
            sorted({x for _, x in places} | {x[3] for x in kept}), sorted((x[0], -x[1], x[3]) for x in kept))


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string").repartition(3)
    rows = scan_licenses(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.n_phrases, r.first_word, r.last_word, r.phrases, r.labels, sorted(map(tuple, r.detections)))
        assert got == brute_force(texts[r.doc_id]), texts[r.doc_id]
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.detections)
    return {r.doc_id: r.labels for r in rows}


def test_known_notices(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0 (the \"License\");": ["apache", "apache-2.0"],
        "under the terms of the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License": ["gpl", "gpl-3.0"],
        "This work is licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
        "SPDX-License-Identifier: MIT": ["mit"],
        "Released under the MIT License, and the docs under CC BY.": ["cc-by", "mit"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": ["mit"],
        "a limited edition with general remarks on apache helicopters and the public library": [],
    }
    assert check(spark, list(notices)) == dict(enumerate(notices.values()))


def test_random_texts_equal_brute_force(spark):
    rng = random.Random(3)
    parts = [re.sub(r"\(([^()|]*)[^()]*\)\??|[?]|\[.*?\]|\{.*?\}", r"\1", p) for _, _, p in read_rules()] + list(PHRASES) * 9
    texts = []
    for _ in range(250):
        text = " ".join(rng.choice((prose(rng, 3), rng.choice(parts), rng.choice(parts).title())) for _ in range(rng.randrange(1, 9)))
        texts.append(text.replace(" ", rng.choice((" ", " - ", "\n"))))
    check(spark, [*texts, *ODD, "MIT license", "x MIT license", "cc by" * 3, "cc by " * 40])


def spellings(pattern):
    """Texts that a pattern matches: every choice between words, and repeated parts as few times as allowed and once."""
    out = [""]
    for kind, value in pattern:
        match str(kind):
            case "LITERAL":
                parts = [chr(value)]
            case "ANY":
                parts = ["x"]
            case "IN":
                parts = [chr(x if str(k) == "LITERAL" else x[0]) for k, x in value]
            case "SUBPATTERN":
                parts = spellings(value[3])
            case "BRANCH":
                parts = [x for branch in value[1] for x in spellings(branch)]
            case "MAX_REPEAT" | "MIN_REPEAT":
                parts = [*([] if value[0] else [""]), *spellings(value[2])]
        out = [a + b for a, b in product(out, parts)]
    return out


def test_each_rule_is_tried_on_its_own_matches(spark):
    missed = [(keyword, text) for keyword, _, pattern in read_rules() for text in spellings(_parser.parse(pattern)) if keyword not in text.split()]
    assert missed == []
    notices = {
        "Copying and distribution of this file, with or without modification, are permitted in any medium without royalty": ["all-permissive"],
        "FreeBSD License": ["bsd-2-clause"],
        "OpenLDAP Public License": ["oldap"],
        "Educational Community License": ["ecl-2.0"],
        "Universal Permissive License": ["upl-1.0"],
        "the Beer-Ware License": ["beerware"],
        "BigScience Open RAIL-M": ["openrail"],
        "GPL3 or later": ["gpl-3.0"],
        "No part of this book may be reproduced": ["proprietary"],
        "an open rail car, and a server with FreeBSD": [],
    }
    assert check(spark, list(notices)) == dict(enumerate(notices.values()))


def test_rules_and_empty_table(spark):
    rules = read_rules()
    assert len(rules) > 200
    assert all(re.fullmatch("[a-z0-9]+", k) and re.compile(p) for k, _, p in rules)
    assert scan_licenses(spark.createDataFrame([], "text string")).collect() == []
