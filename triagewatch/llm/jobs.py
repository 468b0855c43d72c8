"""One job per corpus operator, each over a folder's whole ``documents`` table.

Each takes (spark, base_dir), applies its operator with the default parameters, and
returns a row per document. Texts and lists are given as digests, so that results can
be compared between runs without storing the corpus again; the operators themselves
return them whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagewatch.llm.byte_bpe import decoder, encoder, read_vocabulary
from triagewatch.llm.chat import format_conversations, read_turns, trained_texts
from triagewatch.llm.context_tree import score_texts
from triagewatch.llm.decontamination import find_benchmark_passages
from triagewatch.llm.digests import list_digests
from triagewatch.llm.exact_copies import exact_copies
from triagewatch.llm.fingerprints import fingerprint, likeness
from triagewatch.llm.language import identify_language, learn_prototypes, part_of
from triagewatch.llm.licenses import scan_licenses
from triagewatch.llm.near_copies import near_copies
from triagewatch.llm.personal_data import KINDS, find_personal_data, learn_potentials
from triagewatch.llm.prefix_trie import prefix_paths, prefix_trie
from triagewatch.llm.repeated_lines import drop_repeated_lines
from triagewatch.llm.source_audit import audit_sources
from triagewatch.session import materialize


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document names, to keep texts whose terms allow training."""
    return scan_licenses(read_documents(spark, base_dir)).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrases", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def chat_digests(messages: DataFrame) -> DataFrame:
    """Formatted conversations of ``messages`` as read back from their formatted texts, by ``conv_id``.

    ``messages`` are those of ``chat.replies_by_turn``.
    """
    formatted = format_conversations(messages).withColumn("turns", read_turns(F.col("text"))).withColumn(
        "trained", F.array_join(trained_texts(F.col("segments")), ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        F.col("leaf.conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), _digest(said).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), _digest(F.col("trained")).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))


def token_digests(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Each document's byte-level BPE tokens, and its text as decoded from them."""
    vocabulary = read_vocabulary(tokenizer)
    ids = read_documents(spark, base_dir).select("doc_id", encoder(vocabulary)(F.col("text")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _digest(F.array_join("ids", " ")).alias("ids_sha256"),
                      F.sha2(decoder(vocabulary)(F.col("ids")), 256).alias("decoded_sha256"))


def exact_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents have identical texts, and which one of each group stays."""
    return exact_copies(read_documents(spark, base_dir)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_line_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the lines that others have too."""
    return drop_repeated_lines(read_documents(spark, base_dir).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, so that evaluations stay fair."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return find_benchmark_passages(read_documents(spark, base_dir), items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _digest(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where documents have mail and network addresses, card and phone numbers."""
    docs = read_documents(spark, base_dir)
    found = docs.select("doc_id", find_personal_data(F.col("text"), learn_potentials(docs)).alias("spans")).withColumn(
        "base", F.filter("spans", lambda x: x["by_pattern"]))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), _digest(listed("base")).alias("base_sha256"), listed("spans").alias("spans"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents that have one."""
    docs = read_documents(spark, base_dir)
    held_out = part_of(F.col("doc_id"), 3) == 1
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), learn_prototypes(docs.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable each document is under models of six sevenths of them, to find odd and dull texts."""
    docs = read_documents(spark, base_dir)
    held_out = part_of(F.col("doc_id"), 7) == 2
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that are almost the same."""
    return near_copies(read_documents(spark, base_dir))


def compared_versions(versions: DataFrame) -> DataFrame:
    """How alike each document's fingerprint is to those of an edited version and of another document.

    ``versions`` has ``doc_id``, ``text``, ``edited`` and ``next_id``, the id of the other document.
    """
    prints = materialize(versions.select(
        "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), _digest(F.col("edited")).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint")))
    other = prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next"))
    return prints.join(other, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each beginning that conversations share, and what is saved by keeping it once, to plan caches and packing."""
    paths = prefix_paths(turns, conversations)
    ends = list_digests(paths.where("last"), ["id0", "id1"], "conversation")
    return prefix_trie(paths).join(ends, ["id0", "id1"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("sha256", _digest(F.lit(""))).alias("ends_sha256"))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, to find odd ones and to weigh them."""
    return audit_sources(read_documents(spark, base_dir))
