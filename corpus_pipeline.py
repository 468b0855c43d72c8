"""Prepare a text corpus for language-model training, from raw documents to tokens.

Each stage takes what the one before kept, is written as a Parquet table in the shared
checkpoint folder, and is read again by the next one, so a lost executor costs no more
than tasks of one stage. Decisions are about a document's id and text together, so they
reach rows without an id and rows that share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagewatch.llm.byte_bpe import decoder, encoder, read_vocabulary
from triagewatch.llm.columns import fingerprint
from triagewatch.llm.decontamination import find_benchmark_passages
from triagewatch.llm.language import UNDETERMINED, identify_language, learn_prototypes
from triagewatch.llm.near_copies import near_copies
from triagewatch.llm.repeated_lines import drop_repeated_lines
from triagewatch.session import materialize


def _identified(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_id``, which tells rows with different ids or texts apart; it orders them by id, missing ones last."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("_id", F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", fingerprint(text).alias("print")))


def _copies(docs: DataFrame) -> DataFrame:
    """``_id`` and ``component_id`` of identified documents; near copies share 80 percent of their runs of five words."""
    return near_copies(docs, key="_id", size=5, percent=80).select("_id", "component_id")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language, and fill in which one where it isn't given. Texts without letters go.

    Languages are learned from the documents that have one. If none has, texts with letters stay as they are.
    """
    prototypes = learn_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", identify_language(F.col("text"), prototypes)["lang"])
    kept = found.where(F.col("_found") != UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", "_found")).select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has too, and documents of which nothing is left.

    Near copies count as one document. They would else lose the lines that they share, and their
    remnants would no longer look like copies to the next stage.
    """
    rows = _identified(docs)
    groups = _copies(rows).where(F.col("component_id") != F.col("_id")).withColumnRenamed("component_id", "group").distinct()
    left = drop_repeated_lines(rows, key="_id", groups=materialize(groups)).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    rows = _identified(docs)
    found = materialize(_copies(rows).groupBy("_id").agg(F.min("component_id").alias("first"), F.count(F.lit(1)).alias("rows")))
    gone = found.where((F.col("first") != F.col("_id")) | (F.col("rows") > 1))
    # rows that repeat both id and text can't be told apart, and any one of them stays
    repeated = found.where((F.col("first") == F.col("_id")) & (F.col("rows") > 1))
    return (rows.join(gone, "_id", "left_anti")
            .unionByName(rows.join(repeated, "_id", "left_semi").dropDuplicates(["_id"])).select(*docs.columns))


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is from benchmark items."""
    rows = _identified(docs)
    found = find_benchmark_passages(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key="_id")
    return rows.join(found.where("contaminated").select("_id").distinct(), "_id", "left_anti").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    vocabulary = read_vocabulary()
    # decoding reads the stored ids, so that a task needs one Python process at a time
    ids = materialize(docs.withColumn("token_ids", encoder(vocabulary)(F.col("text"))))
    same = decoder(vocabulary)(F.col("token_ids")) == F.coalesce("text", F.lit("")).cast("binary")
    return ids.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", same.alias("decodes"))


STAGES = [
    ("language", known_language),
    ("repeated lines", own_lines),
    ("near copies", no_near_copies),
    ("benchmark passages", no_benchmark_passages),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
