"""Exact copies, found by recipes of content-defined chunks.

A text is cut where its own characters say so, so equal passages give equal chunks
wherever they stand. Each distinct chunk gets a short identifier, and a text is then
its recipe: the ordered list of its chunks' identifiers. Recipes are compared and
moved in place of texts; of each chunk, one copy is moved from each task, to verify
that no two chunks have the same identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagewatch.session import materialize

#: A chunk ends after white space between two of these letters (on average every few
#: hundred characters of prose), but not before 64 and at the latest after 4,096 characters.
CHUNK = r"(?s).{64,4095}?(?<=[adglnrtyAELNST.,])\s(?=[bfhmopuwBCFIMPW])|.{1,4096}"


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _identifier(chunk: Column, seed: int) -> Column:
    return F.array(F.xxhash64(F.lit(2 * seed), chunk), F.xxhash64(F.lit(2 * seed + 1), chunk))


def _verified_seed(texts: DataFrame) -> int:
    """The first seed with which no two different chunks of ``texts`` get the same identifier."""
    seed = 0
    while True:
        chunks = texts.select(F.explode(_chunks(F.col("text"))).alias("chunk"))
        named = chunks.select(*(_identifier(F.col("chunk"), seed)[i].alias(f"id{i}") for i in (0, 1)), "chunk").distinct()
        if not named.groupBy("id0", "id1").count().where("count > 1").head(1):
            return seed
        seed += 1


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group rows whose texts are identical: a row for each of ``docs``, those to drop too.

    Returns ``key``, ``keep_id`` (the largest key of the group, whose row stays),
    ``group_size`` in rows, ``kept`` and ``text_sha256``. A null text counts as
    empty. Rows that repeat the key that stays all stay; a row with a null key stays
    only if its whole group has none. Other columns are ignored, whatever their
    names; an empty table gives an empty result.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    seed = _verified_seed(texts)
    rows = materialize(texts.select(
        "key", F.sha2("text", 256).alias("text_sha256"),
        F.flatten(F.transform(_chunks(F.col("text")), lambda x: _identifier(x, seed))).alias("recipe")))
    groups = rows.groupBy("recipe").agg(F.max("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return rows.join(groups, "recipe", "left").select(
        F.col("key").alias(key),
        F.when(F.col("group_size").isNull(), F.col("key")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(F.col("group_size").isNull(), True).otherwise(F.col("key").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256")
