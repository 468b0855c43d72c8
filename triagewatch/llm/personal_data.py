"""Personal data in texts: fixed formats, and other mentions of the same things.

Addresses, card and phone numbers in their usual formats are found by pattern. Texts
often repeat them in other forms, such as a phone number without its country code or
the name part of a mail address. A skip-chain conditional random field decides about
those: its variables are the numbers and names that could be such mentions, next to
the spans found by pattern, whose labels are given. Neighbours in the text are linked,
and so are mentions with the same digits or name, however far apart; loopy belief
propagation then carries labels over these links until the whole text agrees. The
potentials are counted over all texts, from the spans found by pattern and the numbers
that aren't. Texts without any such span are decided about in the same way.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "none")
NONE = len(KINDS)

_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What might be a phone or card number in another form: seven digits and more.
_NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9]){6,}")
#: What could hold a name: as far as its characters go. Of these, only a full stop can also follow one.
_NAME_LIKE = re.compile(r"[A-Za-z0-9._%+-]+")
_WORD_BEFORE = re.compile(r"(\w+)\W*\Z")

#: Numbers are the same if so many of their last digits are.
SAME_DIGITS = 7
#: Shorter names, and names of letters only, could be any word.
NAME_CHARS = 5
#: A mention that no pattern finds must have its label with this probability.
MIN_PROBABILITY = 0.9
ROUNDS = 10
#: Before anything is counted, mentions with the same digits or name agree in so many cases and differ in one.
AGREE = 99


def _luhn(digits: str) -> bool:
    turned = [int(x) for x in reversed(digits)]
    return (sum(turned[::2]) + sum(x * 2 - 9 * (x > 4) for x in turned[1::2])) % 10 == 0


def find_formats(text: str) -> list[tuple[int, int, int]]:
    """Spans in the usual formats as (start, end, kind), by start; leftmost ones that don't overlap others of their kind."""
    out = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _NAME:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            out.append((start, end := m.end(), 0))
        at = text.find("@", max(end, at + 1))
    ip_end = card_end = 0
    for run in _DIGITS.finditer(text):
        if run.start() >= ip_end and (m := _IP.match(text, run.start())):
            ip_end = m.end()
            if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in m[0].split(".")):
                out.append((m.start(), ip_end, 1))
        if run.start() >= card_end and (m := _CARD.match(text, run.start())):
            card_end = m.end()
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                out.append((m.start(), card_end, 2))
    at = text.find("+")
    while at >= 0:
        if m := _PHONE.match(text, at):
            if 9 <= sum("0" <= x <= "9" for x in m[0]) <= 15:
                out.append((at, m.end(), 3))
            at = m.end() - 1
        at = text.find("+", at + 1)
    return sorted(out, key=lambda x: (x[0], x[2]))


@dataclass
class _Mention:
    start: int
    end: int
    label: int | None
    same: str
    features: tuple[str, ...]


def _mentions(text: str, spans: list[tuple[int, int, int]]) -> list[_Mention]:
    """The spans found by pattern, and all other numbers and names that could be mentions, by start."""
    def number(start: int, end: int, label: int | None) -> _Mention:
        groups = _DIGITS.findall(text, start, end)
        before = _WORD_BEFORE.search(text, max(0, start - 40), start)
        word = zlib.crc32(before[1].lower().encode("utf-8", "surrogatepass")) % 256 if before else "-"
        return _Mention(start, end, label, "".join(groups)[-SAME_DIGITS:], (f"groups {len(groups[-2:][0])} {len(groups[-1])}", f"after {word}"))

    out, taken = [], np.zeros(len(text) + 1, dtype=bool)
    for start, end, kind in spans:
        taken[start:end] = True
        out.append(_Mention(start, end, kind, text[start:text.index("@", start)], ("name",)) if kind == 0 else number(start, end, kind))
    names = {x.same for x in out if x.label == 0 and len(x.same) >= NAME_CHARS and not x.same.isalpha()}
    sizes = sorted({len(x) for x in names}, reverse=True)
    for run in _NAME_LIKE.finditer(text) if names else ():
        at, last = run.span()
        for end in (at + size for size in sizes if at + size <= last):
            if (end == last or text[end] == ".") and text[at:end] in names and not taken[at:end].any():
                taken[at:end] = True
                out.append(_Mention(at, end, None, text[at:end], ("name",)))
                break
    out += [number(*m.span(), None) for m in _NUMBER.finditer(text) if not taken[m.start():m.end()].any()]
    return sorted(out, key=lambda x: x.start)


def _links(mentions: list[_Mention]) -> Iterator[tuple[str, int, int]]:
    """Pairs of mentions that share a potential: neighbours, and each with the next one like it."""
    last: dict[str, int] = {}
    for i, x in enumerate(mentions):
        if i:
            yield "next", i - 1, i
        if x.same in last:
            yield "same", last[x.same], i
        last[x.same] = i


def learn_potentials(docs: DataFrame, text: str = "text") -> dict[str, np.ndarray]:
    """Count how labels go with features and with each other, over all texts of ``docs``.

    Returns log potentials: of each feature a value for each label, and of the links
    ``next`` and ``same`` one for each pair of labels. Their number is bounded: a few
    groupings of digits, and 256 classes of the word before.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                whole = value.as_py() or ""
                mentions = _mentions(whole, find_formats(whole))
                for x in mentions:
                    seen.update((f, NONE if x.label is None else x.label, -1) for f in x.features)
                # only what patterns found says how linked labels agree
                seen.update((kind, mentions[i].label, mentions[j].label) for kind, i, j in _links(mentions)
                            if mentions[i].label is not None and mentions[j].label is not None)
        if seen:
            names, a, b = zip(*seen, strict=True)
            yield pa.record_batch({"name": names, "a": a, "b": b, "n": list(seen.values())})

    features: dict[str, np.ndarray] = defaultdict(lambda: np.ones(len(LABELS)))
    links = {kind: np.zeros((len(LABELS),) * 2) for kind in ("next", "same")}
    for r in docs.select(text).mapInArrow(count, "name string, a long, b long, n long").groupBy("name", "a", "b").agg(F.sum("n").alias("n")).collect():
        if r.b < 0:
            features[r.name][r.a] += r.n
        else:
            links[r.name][r.a, r.b] += r.n
    out = {k: np.log(v / v.sum()) for k, v in features.items()}
    # mentions of the same thing agree, whatever their label is
    agree, both = np.trace(links["same"]) + AGREE, links["same"].sum() + AGREE + 1
    out["same"] = np.where(np.eye(len(LABELS), dtype=bool), np.log(agree / both), np.log((both - agree) / both))
    # neighbours: how much more often two kinds meet than by chance; nothing is known about mentions of no kind
    pairs = links["next"][:NONE, :NONE] + 1
    out["next"] = np.zeros((len(LABELS),) * 2)
    out["next"][:NONE, :NONE] = np.clip(np.log(pairs * pairs.sum() / np.outer(pairs.sum(axis=1), pairs.sum(axis=0))), -1, 1)
    return out


def _labels(mentions: list[_Mention], potentials: dict[str, np.ndarray]) -> np.ndarray:
    """Label of each mention by loopy belief propagation; ``none`` if no other is probable enough."""
    unknown = np.full(len(LABELS), -np.log(len(LABELS)))
    own = np.array([np.mean([potentials.get(f, unknown) for f in x.features], axis=0) for x in mentions])
    for i, x in enumerate(mentions):
        if x.label is not None:
            own[i] = np.where(np.arange(len(LABELS)) == x.label, 0, -1e3)
    if len(mentions) == 1:
        return _probable(own)
    kinds, a, b = zip(*_links(mentions), strict=True)
    pair = np.array([potentials[k] for k in kinds])
    source, target = np.array(a + b), np.array(b + a)
    pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(a))
    messages = np.zeros((len(source), len(LABELS)))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, messages)
        new = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + pair, axis=1)
        messages = (messages + new - new.max(axis=1, keepdims=True)) / 2
    belief = own.copy()
    np.add.at(belief, target, messages)
    return _probable(belief)


def _probable(belief: np.ndarray) -> np.ndarray:
    probability = np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))
    return np.where(probability.max(axis=1) >= MIN_PROBABILITY, belief.argmax(axis=1), NONE)


def find_personal_data(text: Column, potentials: dict[str, np.ndarray]) -> Column:
    """All personal data in a text: an array of ``kind``, ``start``, ``end`` (in characters, end exclusive)
    and ``by_pattern``, ordered by start and then by kind as in ``KINDS``.

    Spans that the random field adds overlap none that patterns found. Null and empty
    texts have none. A text in which no pattern matches can have some that the field adds.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])

    def find(whole: str) -> list[tuple]:
        spans = find_formats(whole)
        found = [(start, label, end, True) for start, end, label in spans]
        mentions = _mentions(whole, spans)
        if len(mentions) > len(spans):
            found += [(x.start, int(label), x.end, False) for x, label in zip(mentions, _labels(mentions, potentials), strict=True)
                      if x.label is None and label != NONE]
        return [(KINDS[label], start, end, known) for start, label, end, known in sorted(found)]

    @F.arrow_udf("array<struct<kind string, start int, end int, by_pattern boolean>>")
    def detect(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end", "by_pattern"), x, strict=True)) for x in find(t.as_py() or "")] for t in texts], pa.list_(kind))

    return detect(text)
