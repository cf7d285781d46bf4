"""The command line lists and runs jobs."""

import os

from conftest import sf_dir
from wordloom.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "top_words_by_language" in out and "language_report_from_files" in out


def test_run_writes_the_result(spark, tmp_path):
    out = os.path.join(str(tmp_path), "total")
    assert main(["run", "total_words", "--tables", sf_dir("sf0.001"), "--out", out]) == 0
    # The running session is left open for its owner.
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].total_words > 0
