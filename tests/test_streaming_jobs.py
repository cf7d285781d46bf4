"""Streaming jobs on small hand-built message streams."""

import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from wordloom.streaming import arrivals as jobs

SCHEMA = "arrival_id long, channel string, lang string, text string, event_time timestamp, arrival_time timestamp"
T0 = datetime(2026, 3, 15, 10, 0, 0)


def _at(minutes):
    return T0 + timedelta(minutes=minutes)


# Made-up messages for the test.  Batch 1 holds message 1 twice (the later
# copy first) and a null-language message; batch 2 repeats message 1 and
# brings a message written three hours before it arrived.
BATCHES = [
    [
        (1, "feed-a", "en", "The fox\r\nthe FOX", _at(0), _at(5)),
        (1, "feed-a", "en", "The fox\r\nthe FOX", _at(0), _at(1)),
        (2, "feed-b", None, "ignored words", _at(2), _at(2)),
        (3, "feed-a", "en", "", _at(3), _at(3)),
    ],
    [
        (1, "feed-a", "en", "The fox\r\nthe FOX", _at(0), _at(30)),
        (4, "feed-b", "en", "late owl", _at(-180), _at(40)),
        (5, "feed-a", "de", "Die Katze", _at(50), _at(51)),
    ],
]


def _stream(spark, batches):
    base = tempfile.mkdtemp(prefix="wordloom-stream-")
    landing = f"{base}/landing"
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    return base, stream


def _stop(spark):
    return spark.createDataFrame([("en", "the"), ("de", "die")], "lang_code string, word string")


def test_running_counts_count_each_message_once(spark):
    base, stream = _stream(spark, BATCHES)
    q = jobs.start_running_word_counts(stream, _stop(spark), f"{base}/out", f"{base}/ck")
    q.processAllAvailable()
    q.stop()
    got = {(r.lang_code, r.word): r.freq for r in jobs.read_published(spark, f"{base}/out").collect()}
    assert got == {("en", "fox"): 2, ("en", "late"): 1, ("en", "owl"): 1, ("de", "katze"): 1}


def test_landing_keeps_earliest_copy_and_quarantine_holds_late(spark):
    base, stream = _stream(spark, BATCHES)
    q = jobs.start_landing(stream, f"{base}/landed", f"{base}/ck1")
    q.processAllAvailable()
    q.stop()
    landed = {r.arrival_id: r.arrival_time for r in jobs.read_appended(spark, f"{base}/landed").collect()}
    assert landed == {1: _at(1), 2: _at(2), 3: _at(3), 4: _at(40), 5: _at(51)}
    q = jobs.start_quarantine(stream, f"{base}/late", f"{base}/ck2")
    q.processAllAvailable()
    q.stop()
    late = jobs.read_appended(spark, f"{base}/late").collect()
    assert [(r.arrival_id, r.delay_us) for r in late] == [(4, 220 * 60 * 1_000_000)]


def test_landing_restart_adds_each_message_once(spark):
    base, stream = _stream(spark, BATCHES[:1])
    q = jobs.start_landing(stream, f"{base}/landed", f"{base}/ck")
    q.processAllAvailable()
    q.stop()
    spark.createDataFrame(BATCHES[1], SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/landing")
    q = jobs.start_landing(stream, f"{base}/landed", f"{base}/ck")
    q.processAllAvailable()
    q.stop()
    ids = [r.arrival_id for r in jobs.read_appended(spark, f"{base}/landed").collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5]


def test_reused_id_counts_its_first_copy_only(spark):
    # Made-up rows: one id delivered with two different texts; the earlier
    # delivery, in the same batch, is the message.
    rows = [
        (7, "feed-a", "en", "second fox", _at(0), _at(9)),
        (7, "feed-b", "de", "erste katze", _at(1), _at(2)),
    ]
    base, stream = _stream(spark, [rows])
    q = jobs.start_running_word_counts(stream, _stop(spark), f"{base}/out", f"{base}/ck")
    q.processAllAvailable()
    q.stop()
    got = {(r.lang_code, r.word): r.freq for r in jobs.read_published(spark, f"{base}/out").collect()}
    assert got == {("de", "erste"): 1, ("de", "katze"): 1}


def test_windowed_counts_drop_late_messages(spark):
    heartbeat = [(99, "hb", None, "", _at(60 * 24), _at(60 * 24))]
    heartbeat2 = [(98, "hb", None, "", _at(60 * 24 + 1), _at(60 * 24 + 1))]
    base, stream = _stream(spark, BATCHES + [heartbeat, heartbeat2])
    q = jobs.start_windowed_word_counts(stream, _stop(spark), f"{base}/out", f"{base}/ck")
    q.processAllAvailable()
    q.stop()
    got = {(r.lang_code, r.window_start, r.word): r.freq for r in spark.read.parquet(f"{base}/out").collect()}
    assert got == {
        ("en", datetime(2026, 3, 15, 10), "fox"): 2,
        ("de", datetime(2026, 3, 15, 10), "katze"): 1,
    }


def test_channel_hour_volume_counts_messages_without_words(spark):
    base, stream = _stream(spark, BATCHES)
    q = jobs.start_channel_hour_volume(stream, _stop(spark), f"{base}/out", f"{base}/ck")
    q.processAllAvailable()
    q.stop()
    got = {(r.channel, r.window_start): (r.messages, r.content_words) for r in jobs.read_published(spark, f"{base}/out").collect()}
    assert got == {
        ("feed-a", datetime(2026, 3, 15, 10)): (3, 3),
        ("feed-b", datetime(2026, 3, 15, 10)): (1, 0),
        ("feed-b", datetime(2026, 3, 15, 7)): (1, 2),
    }


def test_running_top_words(spark):
    base, stream = _stream(spark, BATCHES)
    q = jobs.start_running_top_words(stream, _stop(spark), f"{base}/out", f"{base}/ck", k=2)
    q.processAllAvailable()
    q.stop()
    got = sorted(tuple(r) for r in jobs.read_published(spark, f"{base}/out").collect())
    assert got == [("de", 1, "katze", 1), ("en", 1, "fox", 2), ("en", 2, "late", 1)]


def test_identical_copies_shortcut_gives_the_same_counts(spark):
    base, stream = _stream(spark, BATCHES)
    counts = jobs.running_word_counts(stream, _stop(spark), identical_copies=True)
    q = counts.writeStream.outputMode("complete").format("memory").queryName("identical_copies_counts").option(
        "checkpointLocation", f"{base}/ck"
    ).start()
    q.processAllAvailable()
    q.stop()
    got = {(r.lang_code, r.word): r.freq for r in spark.sql("SELECT * FROM identical_copies_counts").collect()}
    assert got == {("en", "fox"): 2, ("en", "late"): 1, ("en", "owl"): 1, ("de", "katze"): 1}


@pytest.mark.parametrize(
    "start",
    [
        jobs.start_channel_hour_volume,
        jobs.start_landing,
        jobs.start_windowed_word_counts,
        jobs.start_quarantine,
        jobs.start_running_word_counts,
        jobs.start_running_top_words,
    ],
)
def test_no_function_is_called_for_every_message(spark, capsys, start):
    base, stream = _stream(spark, BATCHES[:1])
    lists = () if start in (jobs.start_landing, jobs.start_quarantine) else (_stop(spark),)
    q = start(stream, *lists, f"{base}/out", f"{base}/ck")
    q.processAllAvailable()
    capsys.readouterr()
    q.explain()
    q.stop()
    plan = capsys.readouterr().out
    assert "StreamingDeduplicate" in plan and "FlatMapGroups" not in plan
