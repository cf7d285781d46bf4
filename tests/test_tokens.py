"""Word rules on hand-built rows."""

import pytest
from pyspark.sql import functions as F

from wordloom.functions import text as T
from wordloom.operators import frequency as freq
from wordloom.operators import tokens

CLEANING = [
    ("Don't", "dont"), ("I’ll", "ill"), ("well-known", "wellknown"), ("l’eau", "leau"),
    ("C++", "c"), ("a+b", "ab"), ("a_b", "ab"), ("a@b.c", "abc"), ("II.", "ii"),
    ("$5", "$"), ("<b>", "<b>"), ("x=y", "x=y"), ("a|b", "a|b"), ("№7", "№"),
    ("1845", ""), ("—", ""), ("#1%&*/", ""),
    ("¿Qué?", "qué"), ("«Так»", "так"), ("Straße", "straße"),
    ("a\tb", "ab"), ("a\u000bb", "ab"), ("a\u00a0b", "a\u00a0b"),
    ("\u0663", "\u0663"), ("e\u0301", "e\u0301"),
    ("\u0130", "i\u0307"), ("\u039f\u0394\u039f\u03a3", "\u03bf\u03b4\u03bf\u03c2"),
]


def test_clean_word_table(spark):
    df = spark.createDataFrame(CLEANING, "token string, expected string")
    got = df.select("token", "expected", T.clean_word("token").alias("word")).collect()
    for r in got:
        assert r["word"] == r["expected"], r["token"]


def test_split_keeps_empty_pieces_and_only_three_separators(spark):
    rows = [("",), ("a  b",), (" x ",), ("a\tb c",), ("a b",), ("l1\nl2\r\nl3",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(T.split_pieces("t")).collect()]
    assert got == [[""], ["a", "", "b"], ["", "x", ""], ["a\tb", "c"], ["a b"], ["l1", "l2", "", "l3"]]


def test_cleaning_whole_line_equals_cleaning_each_piece(spark):
    lines = [("The fox, the FOX\tand 12 well-known owls\r\nDon't — stop+go",), ("  a  b  ",), ("",)]
    df = spark.createDataFrame(lines, "text string")
    whole = df.select(T.word_pieces("text").alias("w")).collect()
    each = df.select(F.transform(T.split_pieces("text"), lambda p: T.clean_word(p)).alias("w")).collect()
    assert whole == each


def test_positions_count_empty_pieces(spark):
    df = spark.createDataFrame([(1, "a  1845 b")], "line_id long, text string")
    got = tokens.explode_words(df, ["line_id"]).collect()
    assert [(r.pos, r.word) for r in got] == [(1, "a"), (4, "b")]


def test_null_text_gives_no_rows(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "line_id long, text string")
    assert tokens.explode_pieces(df, ["line_id"]).count() == 1
    assert tokens.explode_words(df, ["line_id"]).count() == 1


# One corpus with a dead stopword ("don't"), a surviving symbol ("$") and a
# tie across rank 10.
CORPUS = [
    "The fox, the FOX and the hound.",
    "",
    "  Don't run — don't hide! ",
    "In 1845 a well-known fox paid $5 + tax.",
    "Hound meets owl; owl meets elk.",
]
CORPUS_STOP = ["the", "and", "in", "a", "don't"]


def _summary_row(spark, lines, stop, partitions=None):
    df = spark.createDataFrame([(t,) for t in lines], "text string")
    if partitions:
        df = df.repartition(partitions)
    stop_df = spark.createDataFrame([(w,) for w in stop], "word string")
    counts = freq.word_counts(tokens.content_words(df, stop_df, by=()), ())
    return freq.summarize(counts, 10, ()).collect()


def _fmt(top):
    return "[" + ", ".join(f"{s.word}={s.freq}" for s in top) + "]"


@pytest.mark.parametrize("partitions", [None, 1, 3, 8])
def test_corpus_summary_hand_built(spark, partitions):
    rows = _summary_row(spark, CORPUS, CORPUS_STOP, partitions)
    assert len(rows) == 1
    assert _fmt(rows[0].top_words) == "[fox=3, dont=2, hound=2, meets=2, owl=2, $=1, elk=1, hide=1, paid=1, run=1]"
    assert rows[0].total_words == 18


def test_empty_corpus_gives_one_empty_row(spark):
    rows = _summary_row(spark, [], ["x"])
    assert len(rows) == 1 and rows[0].top_words == [] and rows[0].total_words == 0


def test_several_languages_each_with_own_list(spark):
    rows = [
        ("en", "The die is cast\nthe die rolls"),
        ("de", "Die Katze, die KATZE! The"),
        ("ru", "«Кот» и кот — и пёс"),
        ("fr", "le la 123 ..."),
        ("fr", None),
    ]
    lines = spark.createDataFrame(rows, "lang_code string, text string")
    stop_lists = {"en": "the is", "de": "die", "ru": "и", "fr": "le la"}
    stop = spark.createDataFrame(
        [(k, w) for k, v in stop_lists.items() for w in v.split()], "lang_code string, word string"
    )
    groups = spark.createDataFrame([(k,) for k in stop_lists], "lang_code string")
    counts = freq.word_counts(tokens.content_words(lines, stop), ("lang_code",))
    got = {r.lang_code: (_fmt(r.top_words), r.total_words) for r in freq.summarize(counts, 10, ("lang_code",), groups).collect()}
    assert got == {
        "en": ("[die=2, cast=1, rolls=1]", 4),
        "de": ("[katze=2, the=1]", 3),
        "ru": ("[кот=2, пёс=1]", 3),
        "fr": ("[]", 0),
    }


def test_doubling_input_doubles_counts(spark):
    df = spark.createDataFrame([(t,) for t in CORPUS], "text string")
    stop = spark.createDataFrame([(w,) for w in CORPUS_STOP], "word string")
    once = {r.word: r.freq for r in freq.word_counts(tokens.content_words(df, stop, by=()), ()).collect()}
    twice = {r.word: r.freq for r in freq.word_counts(tokens.content_words(df.unionAll(df), stop, by=()), ()).collect()}
    assert twice == {w: 2 * n for w, n in once.items()}


def test_stopwords_are_verbatim(spark):
    df = spark.createDataFrame([("Don't dont DONT",)], "text string")
    stop = spark.createDataFrame([("don't",), ("Dont",)], "word string")
    got = freq.word_counts(tokens.content_words(df, stop, by=()), ()).collect()
    assert [(r.word, r.freq) for r in got] == [("dont", 3)]
