"""Licences that texts name, quote or link to.

A few hundred signatures, in ``license_rules.txt``, are matched against a text's words.
Each is tried only if the text has its keyword. Where matches overlap, one that lies
within another is dropped, and of equal ones the rule that comes first counts, so the
words "GNU Lesser General Public License version 3" name one licence and not four.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagewatch.llm.columns import lower_ascii

#: Phrases that always count, whatever the signatures find there.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
RULES = Path(__file__).with_name("license_rules.txt")


def read_rules(path: Path = RULES) -> list[tuple[str, str, str]]:
    """Keyword, label and pattern of each rule, first ones first."""
    rules, keyword = [], ""
    for line in path.read_text().splitlines():
        label, colon, pattern = line.partition(": ")
        if colon and not line.startswith("#"):
            rules.append((keyword, label, pattern))
        elif line and not line.startswith("#"):
            keyword = line
    return rules


def words_apart(text: Column) -> Column:
    """A text's words (letters, digits and all non-ASCII characters) in lower case, each with a space before and after."""
    return F.concat(F.lit(" "), F.btrim(F.regexp_replace(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))


def _count(text: Column) -> Column:
    """Number of words in part of a text of ``words_apart``."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _matches(words: Column, pattern: Column) -> Column:
    """All matches of a pattern for whole words: each with ``start`` and ``end`` in characters.

    What lies between matches and the matches themselves make up the text, so their lengths give the places.
    """
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    lengths = F.arrays_zip(F.transform(F.split(words, whole, -1), F.length).alias("gap"),
                           F.transform(F.regexp_extract_all(words, whole, F.lit(0)), F.length).alias("match"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(
        F.filter(lengths, lambda x: x["match"].isNotNull()), F.struct(none.alias("found"), F.lit(0).alias("at")),
        lambda s, x: F.struct(
            F.array_append(s["found"], F.struct((s["at"] + x["gap"]).alias("start"), (s["at"] + x["gap"] + x["match"]).alias("end"))).alias("found"),
            (s["at"] + x["gap"] + x["match"]).alias("at")))["found"]


def _detections(words: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Matches of all rules whose keyword is there, without those that others contain: ``start``, ``end``, ``label``."""
    keywords = "|".join(sorted({k for k, _, _ in rules}))
    table = F.array(*(F.struct(F.lit(i).alias("rule"), *(F.lit(x).alias(n) for n, x in zip(("keyword", "label", "pattern"), r, strict=True))) for i, r in enumerate(rules)))
    there = F.array_distinct(F.regexp_extract_all(words, F.lit(f"(?<= )(?:{keywords})(?= )"), F.lit(0)))
    tried = F.flatten(F.transform(there, lambda k: F.filter(table, lambda r: r["keyword"] == k)))
    found = F.flatten(F.transform(tried, lambda r: F.transform(_matches(words, r["pattern"]), lambda m: F.struct(
        m["start"].alias("start"), (-m["end"]).alias("minus_end"), r["rule"].alias("rule"), r["label"].alias("label")))))
    # by start, longest first: a match lies within an earlier one unless it ends after all of them
    none = F.array().cast("array<struct<start:int,end:int,label:string>>")
    return F.aggregate(
        F.array_sort(found), F.struct(none.alias("kept"), F.lit(0).alias("end")),
        lambda s, m: F.when(-m["minus_end"] > s["end"], F.struct(
            F.array_append(s["kept"], F.struct(m["start"].alias("start"), (-m["minus_end"]).alias("end"), m["label"].alias("label"))).alias("kept"),
            (-m["minus_end"]).alias("end"))).otherwise(s))["kept"]


def scan_licenses(docs: DataFrame, text: str = "text", rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Add what licences each text of ``docs`` names, in these columns (any of the same names are replaced):

    ``n_words``; ``detections``, an array of ``start`` and ``end`` (characters of
    ``words_apart``) and ``label``; ``phrases``, the labels of fixed phrases, with
    ``n_phrases`` places from word ``first_word`` to ``last_word`` (null without any);
    ``labels``, all labels in order; and ``score``, the share of words in detections, as
    its square root. Null and empty texts have no words and no labels.
    """
    rules = read_rules() if rules is None else rules
    words, phrase = F.col("_words"), f"(?<= )(?:{'|'.join(PHRASES)})(?= )"
    # both sides of the phrases: the words before the first and after the last place
    between = F.split(words, phrase, -1)
    places = F.regexp_extract_all(words, F.lit(phrase), F.lit(0))
    any_place = F.size("_places") > 0
    phrases = reduce(lambda out, x: F.replace(out, F.lit(x[0]), F.lit(x[1])), PHRASES.items(), F.array_join(F.array_distinct("_places"), ","))
    n_words = F.greatest(_count(words) - 1, F.lit(0))
    columns = {
        "n_words": F.when(words == "  ", 0).otherwise(n_words).cast("long"),
        "n_phrases": F.size("_places").cast("long"),
        "first_word": F.when(any_place, _count(F.element_at("_between", 1)) - 1).cast("long"),
        "last_word": F.when(any_place, n_words - _count(F.element_at("_between", -1)) - _count(F.element_at("_places", -1))).cast("long"),
        "phrases": F.when(any_place, F.array_sort(F.split(phrases, ","))).otherwise(F.array().cast("array<string>")),
        "detections": F.col("_found"),
        "labels": F.array_sort(F.array_union("phrases", "detections.label")),
        "score": F.sqrt(F.aggregate("detections", F.lit(0), lambda n, d: n + d["end"] - d["start"]) / F.length(words)),
    }
    out = docs.drop(*columns).withColumn("_words", words_apart(F.col(text)))
    out = out.withColumns({"_between": between, "_places": places, "_found": _detections(words, rules)})
    for name, value in columns.items():
        out = out.withColumn(name, value)
    return out.drop("_words", "_between", "_places", "_found")
