"""The corpus operators applied to a folder of tables.

Every job takes ``(spark, tables_dir)`` and covers the whole table. Jobs return
digests of their operator's output, so that two runs can be compared without
storing texts twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe.llm import (bpe, collocations, decontamination, language_model, line_dedup,
                           near_duplicates, quality_classifier, quality_rules, repeated_passages,
                           sharding, vector_search, vectors, web_archive, whitening)
from oddsframe.session import fresh_dir, table_path

SHARDS = 8


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold(key: str, folds: int):
    """The fold of a row: the CRC-32 of its key, written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard_rows(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier one."""
    return line_dedup.remove_repeated_lines(
        _read(spark, tables_dir, "documents").select("doc_id", "text"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and of which items."""
    found = decontamination.find_benchmark_text(
        _read(spark, tables_dir, "documents").select("doc_id", "text"),
        _read(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a language model; one tenth of them is kept out of training."""
    return language_model.score_texts(_read(spark, tables_dir, "documents"),
                                      fold("doc_id", 10) == 0)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and how many it is linked to."""
    return near_duplicates.find_near_duplicates(_read(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary and decode it again."""
    encoder = bpe.load_encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"],
                                                   "byte_bpe_50k.json"))
    return bpe.token_digests(_read(spark, tables_dir, "documents"), encoder)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur twice anywhere in the corpus."""
    kept = repeated_passages.remove_repeats(
        _read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; documents of fold 1 of 3 take no part in fitting."""
    documents = _read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _read(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1)
    model = quality_classifier.fit_quality_model(documents.where(fold("doc_id", 3) != 1), labels)
    return quality_classifier.score_quality(documents, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by fixed limits on length and repetition, then by learned rules."""
    documents = _read(spark, tables_dir, "documents").select("doc_id", "text")
    rules = quality_rules.learn_rules(documents, _read(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_rules.apply_rules(documents, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and describe every record."""
    pages = _read(spark, tables_dir, "pages")
    written = web_archive.write_archives(web_archive.refer_repeats(pages),
                                         fresh_dir(spark, "web-archive")).checkpoint()
    kind = pages.schema["page_id"].dataType
    records = web_archive.describe_records(web_archive.read_archives(written))
    return records.select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings most similar to each fiftieth one, by inner product."""
    rows = vectors.on_grid(_read(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return vector_search.best_matches(rows, rows.where("vec_id % 50 = 0"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along the four directions of greatest variance, scaled to unit variance."""
    rows = vectors.on_grid(_read(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    model = whitening.fit_whitening(rows)
    n, sums = F.lit(model.count).cast("long"), F.lit([int(s) for s in model.sums]).cast("array<long>")
    gaps = F.zip_with("embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(gaps, F.lit(0).cast("long"),
                            lambda total, g: F.try_add(total, F.try_multiply(g, g)))
    explained = F.lit([float(e) for e in model.explained]).cast("array<double>")
    return whitening.whiten(rows, model).select(
        "vec_id", n.alias("n"), deviation.alias("deviation"),
        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    return collocations.find_collocations(_read(spark, tables_dir, "documents"))
