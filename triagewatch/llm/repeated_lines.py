"""Removal of lines that many documents repeat, such as menus, footers and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagewatch.llm.columns import fingerprint, lower_ascii

BLANKS = " \t\n\x0b\x0c\r"
#: Shorter lines stay, however often they occur.
MIN_CHARS = 10
#: Lines of this many documents and more are dropped from all but one.
MIN_DOCUMENTS = 2


def line_key(line: Column) -> Column:
    """What counts as the same line: without white space at both ends, A-Z as a-z."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS, groups: DataFrame | None = None) -> DataFrame:
    """Drop lines found in several documents from all but the one with the smallest key.

    Returns the rows of ``docs`` with the lines that stay in ``text``, joined in
    their order, and ``n_lines`` (before) and ``n_dropped`` after the other columns;
    columns that had these names are replaced. A null text is one empty line and
    becomes empty. Rows that share a key count as one document. A row with a null
    key stays whole and doesn't count. An empty table gives an empty result.

    ``groups`` (``key`` and ``group``, a key too) names documents that count as one, such as copies: they
    keep lines that only they have, and lose the same other ones. Documents that it doesn't have are alone.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    # the join below carries each text once, as its lines
    rows = docs.select(F.struct(*(c for c in docs.columns if c != text)).alias("row"), F.col(key).alias("doc"),
                       F.split(whole, "\n", -1).alias("lines"), fingerprint(whole).alias("print"))
    lines = (rows.where("doc is not null")
             .select("doc", "print", F.posexplode(F.transform("lines", line_key)).alias("at", "line"))
             .where(F.char_length("line") >= min_chars)
             .select("doc", "print", "at", fingerprint(F.col("line")).alias("line")))
    lines = lines.withColumn("group", F.col("doc")) if groups is None else lines.join(
        groups.select(F.col(key).alias("doc"), "group"), "doc", "left").withColumn("group", F.coalesce("group", "doc"))
    repeated = (lines.groupBy("line", "group").agg(F.lit(1).alias("one"))
                .groupBy("line").agg(F.count("one").alias("documents"), F.min("group").alias("first"))
                .where(F.col("documents") >= min_documents))
    dropped = (lines.join(repeated, "line").where(F.col("group") != F.col("first"))
               .groupBy("doc", "print").agg(F.collect_set("at").alias("dropped")))
    stay = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped"), lambda at: F.get("lines", at)))
    old = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return rows.join(dropped, ["doc", "print"], "left").select(
        *((F.array_join(stay, "\n") if c == text else F.col("row")[c]).alias(c) for c in old),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
