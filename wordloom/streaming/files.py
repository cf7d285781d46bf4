"""Per-language word counts kept current as book files arrive.

Input: a streaming DataFrame of arriving files (lang_dir, rel_path,
content, ...), such as the rows a landing job appends to a file table.
Only corpus text files of the watched directories count.  Each
(lang_dir, rel_path) is read once: later deliveries of the same file are
dropped by Spark's streaming deduplication, whose state lives in the
checkpoint, so a restart neither re-reads nor skips a file.  Invalid UTF-8
fails the batch with the file's name, like the batch reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordloom.operators import frequency as freq
from wordloom.operators import tokens
from wordloom.sources import files as src_files
from wordloom.streaming.arrivals import _snapshot_writer, _start

LANG = ("lang_code",)


def file_word_counts(arriving: DataFrame, requested: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Streaming (lang_code, word, freq) over arriving corpus text files of
    the ``requested`` languages (lang_code, corpus_dir)."""
    distinct = arriving.select("lang_dir", "rel_path", "content").dropDuplicates(["lang_dir", "rel_path"])
    tagged = src_files.language_files(distinct, requested)
    lines = src_files.file_lines(tagged, keep=("lang_code",))
    words = tokens.content_words(lines, stopwords, by=LANG)
    return freq.word_counts(words, LANG)


def start_file_word_counts(
    arriving: DataFrame,
    requested: DataFrame,
    stopwords: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Keep the counts in streaming state and publish the full table after
    each batch as a snapshot under ``out``."""
    counts = file_word_counts(arriving, requested, stopwords)
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return _start(writer.foreachBatch(_snapshot_writer(out)), arriving.sparkSession, partitions)
