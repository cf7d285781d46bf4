"""Decoding stored files into lines, file audits and the directory reader."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wordloom.operators import audit
from wordloom.sources import files as src_files

SCHEMA = "file_id long, lang_dir string, rel_path string, content binary, size_bytes long, modified_at timestamp"
WHEN = datetime(2026, 3, 1)


def _table(spark, entries):
    rows = [(i, d, p, bytearray(b), len(b), WHEN) for i, (d, p, b) in enumerate(entries)]
    return spark.createDataFrame(rows, SCHEMA)


TREE = [
    ("english", "a b.txt", b"one\rtwo\r\nthree\n"),
    ("english", "sub/deeper/n.txt", b"nested"),
    ("english", "empty.txt", b""),
    ("english", "U.TXT", b"upper"),
    ("english", "__h.txt", b"hidden"),
    ("english", ".d.txt", b"dot"),
    ("english", "_d/x.txt", b"underscore dir"),
    ("english", "bom.txt", b"\xef\xbb\xbfThe\n"),
    ("english", "blank lines.txt", b"\n\nx\n"),
    ("english", "notes.md", b"markdown"),
]


def test_text_files_keep_only_case_sensitive_txt(spark):
    kept = {r.rel_path for r in src_files.text_files(_table(spark, TREE)).collect()}
    assert "U.TXT" not in kept and "notes.md" not in kept
    assert {"__h.txt", ".d.txt", "_d/x.txt", "sub/deeper/n.txt"} <= kept


def test_file_lines(spark):
    lines = src_files.file_lines(src_files.text_files(_table(spark, TREE)))
    got = {}
    for r in lines.collect():
        got.setdefault(r.rel_path, []).append((r.line_no, r.text))
    for v in got.values():
        v.sort()
    assert got["a b.txt"] == [(1, "one"), (2, "two"), (3, "three")]
    assert got["sub/deeper/n.txt"] == [(1, "nested")]
    assert "empty.txt" not in got
    assert got["__h.txt"] == [(1, "hidden")]
    assert got["bom.txt"] == [(1, "The")]
    assert got["blank lines.txt"] == [(1, ""), (2, ""), (3, "x")]


def test_invalid_utf8_fails_naming_the_file(spark):
    # Deliberately broken bytes, made up for the test.
    bad = _table(spark, [("polish", "bad.txt", b"ok\n\xff\xfe x\n")])
    with pytest.raises(Exception, match="polish/bad.txt"):
        src_files.file_lines(bad).collect()


def test_missing_language_directory_fails_naming_the_language(spark):
    files = _table(spark, TREE)
    requested = spark.createDataFrame([("xx", "nowhere")], "lang_code string, corpus_dir string")
    with pytest.raises(FileNotFoundError, match="xx"):
        src_files.require_files(files, requested)


def test_file_audit_line_breaks_and_counts(spark):
    entries = [
        ("d", "lf.txt", b"a\nb\n"),
        ("d", "crlf.txt", b"a\r\nb"),
        ("d", "cr.txt", b"a\rb\r"),
        ("d", "mixed.txt", b"a\r\nb\nc"),
        ("d", "none.txt", b"abc"),
        ("d", "empty.txt", b""),
        ("d", "bom.txt", b"\xef\xbb\xbfx"),
        ("d", "bad.txt", b"\xff\n"),
    ]
    got = {r.rel_path: r for r in audit.file_audit(_table(spark, entries)).collect()}
    assert [got[p].line_break for p in ("lf.txt", "crlf.txt", "cr.txt", "mixed.txt", "none.txt", "empty.txt")] == [
        "lf", "crlf", "cr", "mixed", "none", "none"
    ]
    assert [got[p].lines for p in ("lf.txt", "crlf.txt", "cr.txt", "mixed.txt", "none.txt", "empty.txt")] == [
        2, 2, 2, 3, 1, 0
    ]
    assert got["bom.txt"].has_bom and not got["lf.txt"].has_bom
    assert got["bad.txt"].valid_utf8 is False and got["bad.txt"].lines is None
    assert got["empty.txt"].valid_utf8 is True


def test_line_count_matches_decoded_lines(spark):
    files = src_files.text_files(_table(spark, TREE))
    counted = {r.rel_path: r.n for r in files.select("rel_path", audit.line_count("content").alias("n")).collect()}
    decoded = {}
    for r in src_files.file_lines(files).collect():
        decoded[r.rel_path] = decoded.get(r.rel_path, 0) + 1
    for path, n in counted.items():
        assert decoded.get(path, 0) == n, path


def _write_tree(entries):
    root = tempfile.mkdtemp(prefix="wordloom-tree-")
    for lang_dir, rel_path, data in entries:
        path = os.path.join(root, lang_dir, rel_path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    return root


def test_directory_tree_reader_sees_hidden_names(spark):
    root = _write_tree(TREE + [("english", "a b+c.txt", b"one two\n")])
    df = src_files.read_directory_tree(spark, root)
    got = {(r.lang_dir, r.rel_path): bytes(r.content) for r in df.collect()}
    assert got == {(d, p): b for d, p, b in TREE + [("english", "a b+c.txt", b"one two\n")]}
    from_tree = sorted(tuple(r) for r in src_files.file_lines(src_files.text_files(df)).collect())
    from_table = sorted(tuple(r) for r in src_files.file_lines(src_files.text_files(_table(spark, TREE + [("english", "a b+c.txt", b"one two\n")]))).collect())
    assert from_tree == from_table


def test_native_directory_reader_skips_hidden_names(spark):
    root = _write_tree([("english", "a b+c.txt", b"one two\n"), ("english", "sub/n.txt", b"three"), ("english", "_h.txt", b"x")])
    df = src_files.read_directory_tree(spark, root, include_hidden=False)
    got = sorted((r.lang_dir, r.rel_path, bytes(r.content)) for r in df.collect())
    assert got == [("english", "a b+c.txt", b"one two\n"), ("english", "sub/n.txt", b"three")]
    lines = src_files.file_lines(src_files.text_files(df)).where(F.col("rel_path") == "a b+c.txt").collect()
    assert [r.text for r in lines] == ["one two"]
