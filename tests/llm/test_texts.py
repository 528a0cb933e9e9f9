"""Intermediate results that operators write to the checkpoint folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from oddsframe.llm.texts import write_down

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}


def test_written_results_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SETTING, None)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("rest")).count()
    written = write_down(counts, "counts")
    assert not shuffle_files(spark) - before
    assert spark.conf.get(SETTING, None) == setting
    assert sorted(map(tuple, written.collect())) == [(i, 100) for i in range(10)]
