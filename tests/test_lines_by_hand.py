"""Sources, sinks and reports on a small made-up table with odd language codes."""

import os

import pytest

from wordloom.plans import files, lines

BOOKS = [("english", "b/a.txt", b"The fox\nowl"), ("english", "c.md", b"\xff"), ("german", "a.txt", b"Fuchs\r\n\r\nthe fox")]


@pytest.fixture
def root(spark, tmp_path):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")

    save(
        "languages",
        [("en", "english", "english", "e.txt", True, 2), ("de", "german", "german", "g.txt", True, 1), ("pl", "polish", "polish", None, False, 3)],
        "lang_code string, lang_name string, corpus_dir string, stopword_file string, in_run boolean, run_order int",
    )
    entries = ["the", " The", "don't", "", "the"]
    save("stopword_entries", [(i, "e.txt", "en", i, e) for i, e in enumerate(entries)] + [(9, "g.txt", "de", 1, "der")], "entry_id long, list_file string, lang_code string, line_no int, entry string")
    save("corpus_files", [(i, d, p, bytearray(c)) for i, (d, p, c) in enumerate(BOOKS)], "file_id long, lang_dir string, rel_path string, content binary")
    rows = [(1, "en", "The fox, the FOX"), (2, " EN", "owl"), (3, "de", None), (4, None, "lost"), (5, "xx", "lost"), (6, "de", "der Fuchs"), (7, "pl", "lis"), (8, "en", "owl")]
    save("text_lines", [(i, "B", lang, text) for i, lang, text in rows], "line_id long, book string, lang string, text string")
    return str(tmp_path)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_frequency_table_is_replaced_and_has_a_folder_per_language(spark, root):
    out = f"{root}/frequencies"
    spark.createDataFrame([("zz", "old", 1)], "lang_code string, word string, freq long").write.partitionBy("lang_code").parquet(out)
    assert rows(lines.sink_frequencies(spark, root, out)) == [("de", "fuchs", 1), ("en", "fox", 2), ("en", "owl", 2), ("pl", "lis", 1)]
    assert sorted(d for d in os.listdir(out) if "=" in d) == ["lang_code=de", "lang_code=en", "lang_code=pl"]


def test_stopwords_stay_verbatim_and_a_missing_list_is_named(spark, root):
    assert rows(files.scan_stopwords(spark, root)) == sorted([("de", "der"), ("en", ""), ("en", " The"), ("en", "don't"), ("en", "the")], key=repr)
    with pytest.raises(ValueError, match="pl"):
        files.scan_stopwords(spark, root, ["en", "pl"])


def test_text_file_lines_are_numbered_and_a_missing_file_is_named(spark, root):
    assert rows(files.scan_text_file(spark, root, "german", "a.txt")) == [(1, "Fuchs"), (2, ""), (3, "the fox")]
    with pytest.raises(FileNotFoundError, match="german/b.txt"):
        files.scan_text_file(spark, root, "german", "b.txt")


def test_report_lines_are_exact(spark, root):
    german = ["top 10 words for language german: [fuchs=1] ", "total number of words: 1"]
    english = ["top 10 words for language english: [fox=2, owl=2] ", "total number of words: 4"]
    rule = "-" * 46
    report = lines.sink_report(spark, root, f"{root}/report").orderBy("line_no").collect()
    assert [tuple(r) for r in report] == list(enumerate([*german, rule, *english, rule], 1))
    assert rows(lines.format_report(spark, root)) == [("de", *german), ("en", *english)]


def test_united_texts_keep_duplicates_of_both_origins(spark, root):
    table = [("table", "de", "der Fuchs"), ("table", "en", "The fox, the FOX"), ("table", "en", "owl"), ("table", "en", "owl"), ("table", "pl", "lis"), ("table", "xx", "lost"), ("table", None, "lost")]
    from_files = [("file", "de", "Fuchs"), ("file", "de", ""), ("file", "de", "the fox"), ("file", "en", "The fox"), ("file", "en", "owl")]
    assert rows(files.union_texts(spark, root)) == sorted(table + from_files, key=repr)


def test_languages_are_filtered_by_their_clean_code(spark, root):
    english = [(1, "en", "The fox, the FOX"), (2, "en", "owl"), (8, "en", "owl")]
    assert rows(lines.filter_languages(spark, root, ["en"])) == english
    assert rows(lines.filter_languages(spark, root)) == [*english[:2], (3, "de", None), (6, "de", "der Fuchs"), english[2]]
    codes = {r.line_id: r.lang_code for r in lines.scan_lines(spark, root).collect()}
    assert codes == {1: "en", 2: "en", 3: "de", 4: None, 5: None, 6: "de", 7: "pl", 8: "en"}


def test_top_words_are_packed_in_rank_order(spark, root):
    packed = {r.lang_code: [tuple(w) for w in r.top_words] for r in lines.pack_top_words(spark, root).collect()}
    assert packed == {"en": [("fox", 2), ("owl", 2)], "de": [("fuchs", 1)], "pl": [("lis", 1)]}
