"""The report over a real directory, and files split between tasks."""

import io
import re

import pytest

from wordloom.__main__ import main
from wordloom.plans.directory import language_report_from_directory
from wordloom.sources import text_tree


@pytest.fixture
def books(tmp_path):
    """A made-up tree: hidden names, other endings, every kind of line break, an empty file."""
    files = {
        "english/a b.txt": b"The fox\rthe FOX\r\nDon't run",
        "english/sub/_d/.h.txt": b"\xef\xbb\xbffox owl",
        "english/_x.txt": "owl+ 12 café\n".encode(),
        "english/empty.txt": b"",
        "english/U.TXT": b"upper",
        "english/n.md": b"\xff",
        "english_stopwords.txt": b"the\ndon't\n\nowl \n",
        "german/a.txt": b"Die die\n",
        "german_stopwords.txt": b"die",
        "latin/a.txt": b"x",
        "polish_stopwords.txt": b"x",
        "dutch/bad.txt": b"ok\n\xff\xfe x\n",
        "dutch_stopwords.txt": b"x",
    }
    for name, content in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path)


def test_report_of_named_languages(spark, books, tmp_path):
    got = language_report_from_directory(spark, books, ["german", "english"], out_dir=f"{tmp_path}/out", partition_bytes=5).collect()
    rows = {r.lang_name: ([tuple(w) for w in r.top_words], r.total_words) for r in got}
    assert rows == {"english": ([("fox", 3), ("owl", 2), ("café", 1), ("dont", 1), ("run", 1)], 8), "german": ([], 0)}
    report = [r.value for r in spark.read.text(f"{tmp_path}/out/report").collect()]
    assert report == [
        "top 10 words for language german: [] ", "total number of words: 0", "-" * 46,
        "top 10 words for language english: [fox=3, owl=2, café=1, dont=1, run=1] ", "total number of words: 8", "-" * 46,
    ]


@pytest.mark.parametrize("language", ["latin", "polish"])
def test_missing_directory_or_list_is_named(spark, books, language):
    with pytest.raises(FileNotFoundError, match=language):
        language_report_from_directory(spark, books, ["english", language])


def test_invalid_bytes_are_named(spark, books, tmp_path):
    with pytest.raises(Exception, match="dutch/bad.txt"):
        language_report_from_directory(spark, books, ["dutch"], out_dir=f"{tmp_path}/out")


def test_command_line_writes_the_report(spark, books, tmp_path, capsys):
    assert main(["report", books, "english", "--out", f"{tmp_path}/out"]) == 0
    assert "fox" in capsys.readouterr().out
    assert spark.read.text(f"{tmp_path}/out/report").count() == 3


@pytest.mark.parametrize("text", [b"", b"\n", b"ab\r\ncd\re\n\nf", b"\r\n\r\n\r", b"no break", b"\r\rlong line here\r\n"])
@pytest.mark.parametrize("ahead", [1, 3, 100])
def test_every_line_belongs_to_one_range(monkeypatch, text, ahead):
    monkeypatch.setattr(text_tree, "READ_AHEAD", ahead)
    for size in range(1, len(text) + 2):
        parts = [text_tree.lines_beginning_in(io.BytesIO(text), at, min(at + size, len(text))) for at in range(0, len(text), size)]
        assert b"".join(parts) == text
        assert all(re.search(b"[\r\n]$", part) for part in parts[:-1] if part and any(parts[parts.index(part) + 1 :]))


def test_small_files_share_a_partition():
    cut = text_tree.cut_into_partitions([("a", "x", 4), ("a", "y", 5), ("b", "z", 25), ("b", "e", 0)], 10)
    assert [[(r.path, r.start, r.end) for r in p.ranges] for p in cut] == [[("x", 0, 4), ("y", 0, 5)], [("z", 0, 10)], [("z", 10, 20)], [("z", 20, 25)]]
