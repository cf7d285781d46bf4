"""Book comparison, word index and phrases on small hand-made tables."""

import math

import pytest
from pyspark.sql import functions as F

from wordloom.plans import books, documents


@pytest.fixture
def root(spark, tmp_path):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    save(
        "languages",
        [("en", "english", "english", "english_stopwords.txt", True, 1)],
        "lang_code string, lang_name string, corpus_dir string, stopword_file string, in_run boolean, run_order int",
    )
    save(
        "stopword_entries",
        [(1, "english_stopwords.txt", "en", 1, "the")],
        "entry_id long, list_file string, lang_code string, line_no int, entry string",
    )
    save(
        "text_lines",
        [
            (3, "A", "en", "The cat, cat and dog"),
            (1, "A", " EN", "cat and"),
            (2, "B", "en", "the dog and bird and"),
            (4, "B", None, "lost"),
            (5, "B", "en", None),
        ],
        "line_id long, book string, lang string, text string",
    )
    files = "lang_dir string, rel_path string, content binary"
    save("corpus_files", [("english", "x/Sea - Life - Ann.txt", bytearray(b"the whale whale")), ("english", "a.md", bytearray(b"\xff"))], files)
    save("volume_files", [("english", "Sea - Life - Bob 2.txt", bytearray(b"Whale")), ("english", "_Plain.txt", bytearray(b"x"))], files)
    phrases = [(i, "en", "red fox. the red") for i in range(6)] + [(10 + i, "en", f"w{'abcdefgh'[i]} v{'abcdefgh'[i]}") for i in range(8)]
    save("documents", [*phrases, (20, None, "red fox"), (21, "en", None), (22, "en", ""), (23, "en", "fox")], "doc_id long, lang string, text string")
    return str(tmp_path)


def test_keywords_leave_out_words_of_every_book(spark, root):
    got = [(r.book, r["rank"], r.word, r.freq, round(r.score, 6)) for r in books.keywords_by_book(spark, root).collect()]
    assert sorted(got) == [("A", 1, "cat", 3, round(3 * math.log(2), 6)), ("B", 1, "bird", 1, round(math.log(2), 6))]


def test_stopword_candidates_spread_evenly(spark, root):
    # Book A has 7 words, book B 5; "and" stands in them twice each, "dog" once each.
    got = {r.word: (r.freq, r.books, round(r.evenness, 6)) for r in books.stopword_candidates_by_language(spark, root).collect()}
    even = round(1 - (abs(1 / 2 - 7 / 12) + abs(1 / 2 - 5 / 12)) / 2, 6)
    assert got == {"and": (4, 2, even), "dog": (2, 2, even)}


def test_word_index_lists_each_line_once(spark, root, tmp_path):
    for _ in range(2):  # a second run replaces the first
        index = books.word_index(spark, root, f"{tmp_path}/index")
    got = {(r.word, r.book): r.line_ids for r in index.collect()}
    assert got == {
        ("cat", "A"): [1, 3], ("and", "A"): [1, 3], ("dog", "A"): [3], ("dog", "B"): [2], ("and", "B"): [2], ("bird", "B"): [2],
    }


def test_files_of_a_title_count_together(spark, root):
    got = {tuple(r) for r in books.word_counts_by_book_and_language_from_files(spark, root).collect()}
    assert got == {("en", "Sea - Life", "whale", 3, 2), ("en", "_Plain", "x", 1, 1)}


def test_phrases_beat_chance(spark, root):
    (row,) = documents.documents_phrases_by_language(spark, root).collect()
    # Pairs without a stopword: "red fox" six times, eight others once each.
    want = 2 * (6 * math.log(14 / 6) + 8 * math.log(14 / 8))
    assert (row.lang, row.first, row.second, row.freq) == ("en", "red", "fox", 6)
    assert abs(row.score - want) < 1e-9


def test_phrases_are_counted_once(spark, root):
    plan = documents.documents_phrases_by_language(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan and "parquet" not in plan  # the totals come from the stored counts


def test_phrase_scores_of_billions_of_pairs(spark):
    counts = [F.lit(n).cast("bigint") for n in (4_000_000_000, 5_000_000_000, 6_000_000_000, 9_000_000_000)]
    small = [F.lit(n).cast("bigint") for n in (4, 5, 6, 9)]
    large, one = spark.range(1).select(documents.likelihood_ratio(*counts), documents.likelihood_ratio(*small)).first()
    assert large == pytest.approx(one * 1e9)
