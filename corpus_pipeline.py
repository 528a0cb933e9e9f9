"""From raw documents to token digests: the stages of a training-corpus pipeline.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; the
caller writes it and hands what was written to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from oddsframe.llm import (bpe, decontamination, line_dedup, near_duplicates, quality_rules)
from oddsframe.llm.texts import only_text_named, write_down
from oddsframe.session import table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that rules learned from the labels reject."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    rules = quality_rules.learn_rules(docs, labels)
    own = only_text_named(docs)
    kept = quality_rules.apply_rules(own, rules).where("rejected_by is null")
    return kept.select(*own.columns).toDF(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that nearly repeat an earlier one; a document left without text goes."""
    cut = line_dedup.remove_repeated_lines(docs)
    return cut.where("n_removed_lines = 0 or text rlike '[^\\\\s]'").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return decontamination.remove_contaminated(docs, benchmark)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of what is left."""
    encoder = bpe.load_encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"],
                                                   "byte_bpe_50k.json"))
    return bpe.token_digests(docs, encoder)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("token digests", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table, writing each one's result."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = write_down(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
