"""Tests for running a corpus plan by name from the CLI."""

from rateloom.llm.__main__ import main
from rateloom.llm.tables import read_corpus
from tests.support import assert_same_rows


def test_writes_plan_output_to_save_path(spark, sample_dir, tmp_path):
    main(["secret_findings", "--data", sample_dir, "--save", f"{tmp_path}/findings"])
    saved = spark.read.parquet(f"{tmp_path}/findings")
    assert_same_rows(
        saved.select("doc_id"),
        read_corpus(spark, sample_dir, "documents").select("doc_id"),
    )
