"""Operators must run where workers cannot import this package."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

JOB = """
import sys, tempfile
sys.path.append({root!r})
from pyspark.sql import SparkSession
from oddsframe.llm import bpe, decontamination, line_dedup
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
texts = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
bench = spark.createDataFrame([(7, "two three")], "item_id long, text string")
print(decontamination.find_benchmark_text(texts, bench).first()["item_ids"])
encoder = bpe.load_encoder(spark, {vocabulary!r})
print(bpe.token_digests(texts, encoder).first()["n_tokens"] > 0)
print(line_dedup.remove_repeated_lines(texts).first()["n_removed_lines"])
"""


def test_tasks_bring_their_code(tmp_path):
    """Workers start in an empty folder, without the path that the session added for itself."""
    job = tmp_path / "job.py"
    job.write_text(JOB.format(root=str(Path(__file__).resolve().parents[2]), vocabulary=os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(job)], cwd=tmp_path, env=clean, text=True,
                          capture_output=True, timeout=300)
    assert done.stdout.split() == ["['7']", "True", "0"], done.stderr[-2000:]
