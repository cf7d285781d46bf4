"""The report over a real directory: books and stopword lists as text files.

    books/english/...           text files ending in .txt, at any depth
    books/english_stopwords.txt one entry per line, used as it is
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators import frequency as freq
from wordloom.operators import tokens
from wordloom.operators.sinks import report_from_summary, write_report
from wordloom.sources.files import TEXT_SUFFIX
from wordloom.sources.text_tree import PARTITION_BYTES, read_lines
from wordloom.storage import location_key, shared_path


def language_report_from_directory(
    spark: SparkSession,
    folder: str,
    languages: Iterable[str],
    k: int = 10,
    out_dir: str | None = None,
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """The ``k`` most frequent content words and the number of content words of
    each language's books: lang_name, top_words, total_words.

    ``languages`` are names such as "english".  Every one gets a row, also
    without words.  The result is written to ``out_dir`` (default: below the
    shared checkpoint folder), as a table and as the text report.  Fails with
    the language's name if its directory or list is missing, and with the file's
    name on invalid UTF-8.
    """
    names = list(dict.fromkeys(languages))
    out = out_dir or shared_path(spark, "language_report_from_directory", location_key(folder))
    books = read_lines(spark, {name: f"{folder}/{name}" for name in names}, TEXT_SUFFIX, partition_bytes)
    lists = read_lines(spark, {name: f"{folder}/{name}_stopwords.txt" for name in names})
    words = tokens.content_words(
        books.withColumnRenamed("name", "lang_name"), lists.select("name", "text").distinct().toDF("lang_name", "word"), by=("lang_name",)
    )
    order = spark.createDataFrame(list(enumerate(names)), "run_order int, lang_name string")
    summary = freq.summarize(freq.word_counts(words, ("lang_name",)), k, ("lang_name",), groups=order)
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    stored = spark.read.parquet(f"{out}/summary")
    write_report(report_from_summary(stored, k), f"{out}/report")
    return stored.select("lang_name", "top_words", "total_words")
