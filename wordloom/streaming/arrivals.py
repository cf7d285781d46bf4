"""Structured Streaming jobs over arriving text messages.

Input: a streaming DataFrame of messages with arrival_id, channel, lang,
text, event_time and arrival_time, arriving roughly in arrival_time order.
A message is one arrival_id, and it is its earliest-arriving copy: later
deliveries of the same id are ignored, whatever they hold.  ``lang`` is used
as given; messages with null lang add no words.

Exactly-once rests on Spark's checkpoint (offsets plus operator state, in
the folder passed as ``checkpoint``) and on sinks that commit each batch
once: Spark's file sink, or ``foreachBatch`` writers that overwrite the
output of their own ``batch_id`` only, so a replayed batch replaces, never
adds to, what it wrote before.

State partitions
----------------
Stateful operators keep the number of shuffle partitions a query starts
with for as long as its checkpoint lives.  The ``start_*`` functions take
``partitions`` to choose it (see :func:`state_partitions`); size it to the
state and the cluster, not to the session's batch-job setting.

Published tables
----------------
Jobs that publish "the full table after each batch" write a snapshot per
batch into ``<out>/batch_id=<n>``; :func:`read_published` reads the newest
one.  Earlier snapshots are kept as history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from wordloom.functions.text import words_array
from wordloom.operators import frequency as freq
from wordloom.operators import tokens

LANG = ("lang_code",)
MESSAGE_COLUMNS = ["arrival_id", "channel", "lang", "text", "event_time", "arrival_time"]


# ---------------------------------------------------------------- transforms


def _earliest_by_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The row with the smallest arrival_time of every arrival_id."""
    kept, compacted = [], 0

    def earliest(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("arrival_time")
        ids = pa.table({"id": rows["arrival_id"], "row": pa.array(range(len(rows)))})
        return rows.take(ids.group_by("id", use_threads=False).aggregate([("row", "min")])["row_min"])

    for batch in batches:
        kept.append(pa.Table.from_batches([batch]))
        if sum(map(len, kept)) > 2 * compacted + 100_000:
            kept = [earliest(pa.concat_tables(kept))]
            compacted = len(kept[0])
    if kept:
        yield from earliest(pa.concat_tables(kept)).to_batches(10_000)


def first_copies(
    messages: DataFrame, retention_ms: int | None = None, identical_copies: bool = False
) -> DataFrame:
    """The earliest-arriving copy of every arrival_id, emitted once.

    The copies within one batch are brought together and only the one with
    the smallest arrival_time is passed on, so the result does not depend on
    how arrivals are cut into batches.  Spark's own streaming deduplication
    then drops the ids that earlier batches had; it keeps nothing but ids.
    A task holds its share of one batch in memory.

    Without ``retention_ms`` every id is remembered; with one an id is
    forgotten after that many milliseconds of processing time without a new
    copy, which bounds state, and a copy arriving later than that would
    count as a new message.  Spark's deduplication has no such limit, so a
    function is then called for every id, which is far slower.

    With ``identical_copies`` the caller guarantees that all copies of an id
    carry the same channel, lang, text and event_time; any copy then serves
    for counting, and the copies of a batch are not compared.  (The
    arrival_time kept is then that of whichever copy came first in
    processing order.)
    """
    if identical_copies:
        return messages.select(*MESSAGE_COLUMNS).dropDuplicates(["arrival_id"])
    if not retention_ms:
        copies = messages.select(*MESSAGE_COLUMNS).repartition("arrival_id")
        return copies.mapInArrow(_earliest_by_id, copies.schema).dropDuplicates(["arrival_id"])
    schema = messages.select(*MESSAGE_COLUMNS).schema

    def keep_first(key, frames, state):
        if state.hasTimedOut:
            state.remove()
            return
        best = None
        for frame in frames:
            if len(frame) == 0:
                continue
            candidate = frame.loc[[frame["arrival_time"].idxmin()]]
            if best is None or candidate["arrival_time"].iloc[0] < best["arrival_time"].iloc[0]:
                best = candidate
        state.setTimeoutDuration(retention_ms)
        if state.exists or best is None:
            return
        state.update((True,))
        yield best

    return (
        messages.select(*MESSAGE_COLUMNS)
        .groupBy("arrival_id")
        .applyInPandasWithState(keep_first, schema, "seen boolean", "append", GroupStateTimeout.ProcessingTimeTimeout)
    )


def message_words(messages: DataFrame, stopwords: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Content words of messages with a language: keep, lang_code, word.

    A message without a language yields no words; it is not filtered out,
    so that every message still reaches an event-time watermark defined
    upstream (Catalyst would push such a filter below the watermark)."""
    tagged = messages.withColumn("lang_code", F.col("lang")).withColumn(
        "text", F.when(F.col("lang").isNotNull(), F.col("text"))
    )
    words = tokens.explode_words(tagged, [*keep, "lang_code"], with_pos=False)
    stop = stopwords.select("lang_code", "word")
    return words.join(stop, ["lang_code", "word"], "left_anti")


def running_word_counts(
    messages: DataFrame,
    stopwords: DataFrame,
    retention_ms: int | None = None,
    identical_copies: bool = False,
) -> DataFrame:
    """Streaming (lang_code, word, freq) over the messages (first copies)."""
    words = message_words(first_copies(messages, retention_ms, identical_copies), stopwords)
    return freq.word_counts(words, LANG)


def windowed_word_counts(
    messages: DataFrame,
    stopwords: DataFrame,
    max_delay: str = "2 hours",
    window: str = "1 hour",
    retention_ms: int | None = None,
) -> DataFrame:
    """Streaming (lang_code, window_start, window_end, word, freq) per
    tumbling window of event_time, counting only messages whose first copy
    arrived at most ``max_delay`` after it was written.

    The event-time watermark lags the newest kept message by ``max_delay``.
    Arrivals come in arrival order, so every kept message was written after
    the watermark of the batches before it and is never dropped as late; a
    window is emitted once, when the watermark passes its end."""
    watermarked = first_copies(messages, retention_ms).withWatermark("event_time", max_delay)
    on_time = watermarked.where(F.col("arrival_time") <= F.col("event_time") + F.expr(f"INTERVAL {max_delay}"))
    words = message_words(on_time, stopwords, keep=("event_time",))
    counts = words.groupBy(F.window("event_time", window).alias("w"), "lang_code", "word").agg(
        F.count(F.lit(1)).alias("freq")
    )
    return counts.select(
        "lang_code",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "word",
        "freq",
    )


def channel_hour_volume(messages: DataFrame, stopwords: DataFrame, window: str = "1 hour") -> DataFrame:
    """Streaming (channel, window_start, messages, content_words): every
    message counts, however late, and null-lang messages count as messages
    without words."""
    distinct = first_copies(messages)
    exploded = distinct.select(
        "channel", "event_time", "lang", F.posexplode_outer(words_array("text")).alias("_pos", "word")
    )
    stop = stopwords.select(F.col("lang_code").alias("lang"), "word").withColumn("_stop", F.lit(True))
    marked = exploded.join(stop, ["lang", "word"], "left")
    content = F.col("word").isNotNull() & F.col("lang").isNotNull() & F.col("_stop").isNull()
    out = marked.groupBy("channel", F.window("event_time", window).alias("w")).agg(
        F.count(F.when(F.coalesce(F.col("_pos"), F.lit(0)) == 0, True)).alias("messages"),
        F.count(F.when(content, True)).alias("content_words"),
    )
    return out.select("channel", F.col("w.start").alias("window_start"), "messages", "content_words")


def late_messages(messages: DataFrame, max_delay_us: int = 2 * 3600 * 1_000_000) -> DataFrame:
    """Messages whose first copy arrived more than ``max_delay_us``
    microseconds after it was written, with that delay."""
    delay = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    return (
        first_copies(messages)
        .withColumn("delay_us", delay)
        .where(F.col("delay_us") > max_delay_us)
        .select("arrival_id", "channel", "lang", "event_time", "arrival_time", "delay_us")
    )


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


# ------------------------------------------------------------------- queries


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start streaming queries with ``partitions`` shuffle (and state)
    partitions.  A streaming query copies the session's settings when it
    starts and keeps its state partitioning for life, so the setting is
    changed only while the query starts and restored afterwards."""
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _start(writer, spark: SparkSession, partitions: int | None) -> StreamingQuery:
    with state_partitions(spark, partitions):
        return writer.start()


def _snapshot_writer(out: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        table = transform(batch) if transform else batch
        _write_batch(table, out, batch_id)

    return write


def start_running_word_counts(
    messages: DataFrame,
    stopwords: DataFrame,
    out: str,
    checkpoint: str,
    retention_ms: int | None = None,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Keep per-language word counts current; publish the full table
    after each batch as a snapshot under ``out``."""
    counts = running_word_counts(messages, stopwords, retention_ms)
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return _start(writer.foreachBatch(_snapshot_writer(out)), messages.sparkSession, partitions)


def top_words_of(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` per language of a (lang_code, word, freq) batch."""
    w = Window.partitionBy("lang_code").orderBy(*freq.rank_order())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select("lang_code", "rank", "word", "freq")
    )


def start_running_top_words(
    messages: DataFrame,
    stopwords: DataFrame,
    out: str,
    checkpoint: str,
    k: int = 10,
    retention_ms: int | None = None,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Keep per-language counts in state and publish the top ``k`` of each
    language after each batch."""
    counts = running_word_counts(messages, stopwords, retention_ms)
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    writer = writer.foreachBatch(_snapshot_writer(out, lambda b: top_words_of(b, k)))
    return _start(writer, messages.sparkSession, partitions)


def start_windowed_word_counts(
    messages: DataFrame,
    stopwords: DataFrame,
    out: str,
    checkpoint: str,
    max_delay: str = "2 hours",
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append each closed hour window's counts to the Parquet table
    ``out`` once (Spark's file sink)."""
    counts = windowed_word_counts(messages, stopwords, max_delay)
    return _append_to(counts, out, checkpoint, trigger, partitions)


def start_channel_hour_volume(
    messages: DataFrame,
    stopwords: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Keep message and content-word volume per channel and hour; publish
    the full table after each batch."""
    volume = channel_hour_volume(messages, stopwords)
    writer = volume.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return _start(writer.foreachBatch(_snapshot_writer(out)), messages.sparkSession, partitions)


def _append_to(
    df: DataFrame, out: str, checkpoint: str, trigger: dict | None, partitions: int | None = None
) -> StreamingQuery:
    writer = df.writeStream.outputMode("append").format("parquet").option("path", out).option(
        "checkpointLocation", checkpoint
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return _start(writer, df.sparkSession, partitions)


def start_landing(
    messages: DataFrame,
    landed: str,
    checkpoint: str,
    retention_ms: int | None = None,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append every message to the Parquet table ``landed`` once, as its
    earliest copy (Spark's file sink commits each batch once)."""
    return _append_to(first_copies(messages, retention_ms), landed, checkpoint, trigger, partitions)


def start_quarantine(
    messages: DataFrame,
    quarantine: str,
    checkpoint: str,
    max_delay_us: int = 2 * 3600 * 1_000_000,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append every message that arrived more than ``max_delay_us`` after
    it was written to the Parquet table ``quarantine``, once."""
    return _append_to(late_messages(messages, max_delay_us), quarantine, checkpoint, trigger, partitions)


# ------------------------------------------------------------------- readers


def read_published(spark: SparkSession, out: str) -> DataFrame:
    """The newest snapshot of a table published per batch."""
    table = spark.read.parquet(out)
    newest = table.agg(F.max("batch_id").alias("_b"))
    # A global aggregate is exactly one row.
    return table.join(F.broadcast(newest), table["batch_id"] == newest["_b"]).drop("batch_id", "_b")


def read_appended(spark: SparkSession, out: str) -> DataFrame:
    """Every row appended to a table by a streaming file sink."""
    return spark.read.parquet(out)
