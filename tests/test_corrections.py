"""Replaced and deleted books leave the stored frequencies."""

import datetime as dt
from collections import Counter

import pytest

from wordloom.plans import corrections

# Made-up files: (file_id, name, content), modified one minute after another.
FILES = [
    (1, "x/Sea - Ann.txt", b"the whale whale"),
    (2, "Plain.txt", b"\xef\xbb\xbfwhale boat"),
    (3, "Sea - Bob.txt", b"Boat"),  # another file of the title replaces it
    (4, "note.md", b"\xff"),
    (5, "Plain.txt", b""),  # deleted
    (6, "New - A - B.txt", b"new\rnew"),
    (7, "Plain.txt", b"back"),
]
START = dt.datetime(2026, 3, 1)


@pytest.fixture
def root(spark, tmp_path):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")

    save("languages", [("en", "english", True), ("pl", "polish", False)], "lang_code string, corpus_dir string, in_run boolean")
    save("stopword_entries", [("en", "the")], "lang_code string, entry string")
    rows = [(i, "english", name, bytearray(content), START + dt.timedelta(minutes=i)) for i, name, content in FILES]
    rows.append((8, "polish", "bad.txt", bytearray(b"\xff"), START))
    save("volume_files", rows, "file_id long, lang_dir string, rel_path string, content binary, modified_at timestamp")
    return str(tmp_path)


def recount(last):
    books = {}
    for i, name, content in FILES:
        if i <= last and name.endswith(".txt"):
            stem = name.rsplit("/", 1)[-1].removesuffix(".txt")
            books[stem.rsplit(" - ", 1)[0]] = content.decode("utf-8-sig").lower().split()
    return Counter(w for words in books.values() for w in words if w != "the")


@pytest.mark.parametrize("stops", [[7], [1, 2, 3, 4, 5, 6, 7], [2, 5, 7]])
def test_store_equals_a_recount_after_every_run(spark, root, stops):
    store = f"{root}/store{len(stops)}"
    for last in stops:
        for _ in range(2):  # a rerun changes nothing
            corrections.apply_changes(spark, root, store, START + dt.timedelta(minutes=last))
        got = {r.word: r.freq for r in corrections.stored_frequencies(spark, store).collect()}
        assert got == dict(recount(last))


def test_a_run_that_stopped_is_done_again(spark, root):
    store = f"{root}/stopped"
    corrections.apply_changes(spark, root, store, START + dt.timedelta(minutes=2))
    # What a stopped run leaves: changes without a row in runs.
    left = spark.read.parquet(f"{store}/changes/run=1")
    left.write.parquet(f"{store}/changes/run=2")
    assert {r.word: r.freq for r in corrections.stored_frequencies(spark, store).collect()} == dict(recount(2))
    corrections.apply_changes(spark, root, store, START + dt.timedelta(minutes=7))
    assert {r.word: r.freq for r in corrections.stored_frequencies(spark, store).collect()} == dict(recount(7))


def test_default_run_and_its_failures(spark, root):
    store = f"{root}/all"
    assert {r.word: r.freq for r in corrections.frequencies_with_corrections(spark, root, store).collect()} == dict(recount(7))
    later = START + dt.timedelta(hours=1)
    bad = spark.createDataFrame([(9, "english", "bad.txt", bytearray(b"ok \xff"), later)], spark.read.parquet(f"{root}/volume_files.parquet").schema)
    bad.write.mode("append").parquet(f"{root}/volume_files.parquet")
    with pytest.raises(ValueError, match="english/bad.txt"):
        corrections.apply_changes(spark, root, store, later)
    spark.createDataFrame([("en", "boat")], "lang_code string, entry string").write.mode("overwrite").parquet(f"{root}/stopword_entries.parquet")
    with pytest.raises(ValueError, match="have changed"):
        corrections.apply_changes(spark, root, store, later)
