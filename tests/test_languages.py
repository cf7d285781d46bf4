"""Requested languages and lines without text are never dropped in silence."""

import pytest
from pyspark.sql import functions as F

from wordloom.plans import analysis, files, lines
from wordloom.sources import tables


@pytest.mark.parametrize(
    "job",
    [files.scan_corpus, files.scan_stopwords, lines.language_summary, files.language_report_from_files, files.multilingual_summary_all_sources],
)
def test_a_language_that_is_not_configured_fails_by_name(spark, small, job):
    with pytest.raises(ValueError, match="zz"):
        job(spark, small, codes=["en", "zz"])


def test_held_out_lines_without_text_get_a_null_prediction(spark, odd):
    empty = tables.text_lines(spark, odd).where(F.col("text").isNull() & F.upper(F.trim("lang")).isin("EN", "FR", "DE") & (F.col("line_id") % 10 == 0))
    ids = [row["line_id"] for row in empty.select("line_id").distinct().collect()]
    found = analysis.predict_missing_languages(spark, odd).where(F.col("line_id").isin(ids)).collect()
    assert ids and {row["line_id"] for row in found} == set(ids)
    assert any(row["predicted_lang"] is None for row in found)
