"""Stored files: selecting corpus text files and decoding them into lines.

A file table has one row per file with ``lang_dir`` (top-level directory),
``rel_path`` (path below it, ``/``-separated) and ``content`` (the bytes).
Such a table is what a landing job produces, and :func:`read_directory_tree`
builds the same shape from a real directory tree with Spark's
``binaryFile`` source.

Corpus text files are those whose name ends in ``.txt`` (case-sensitive), at
any depth; names starting with ``_`` or ``.`` are ordinary books.  Their
bytes must be UTF-8: a file that is not fails the job with its name.  A
leading byte order mark is dropped and lines are cut at CRLF, CR or LF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import split_lines, strip_byte_order_mark

TEXT_SUFFIX = ".txt"


def is_text_file(rel_path: Column | str = "rel_path") -> Column:
    """True for names ending in '.txt' exactly (not '.TXT', '.md', ...)."""
    p = F.col(rel_path) if isinstance(rel_path, str) else rel_path
    return p.endswith(TEXT_SUFFIX)


def text_files(files: DataFrame) -> DataFrame:
    """The files that count as corpus text."""
    return files.where(is_text_file("rel_path"))


def file_name(lang_dir: Column | str = "lang_dir", rel_path: Column | str = "rel_path") -> Column:
    """``lang_dir/rel_path``, the name used in error messages."""
    d = F.col(lang_dir) if isinstance(lang_dir, str) else lang_dir
    p = F.col(rel_path) if isinstance(rel_path, str) else rel_path
    return F.concat_ws("/", d, p)


def book_title(rel_path: Column) -> Column:
    """The title a text file's name gives: up to its last " - ", or all of it."""
    name = F.regexp_replace(F.substring_index(rel_path, "/", -1), r"\.txt$", "")
    return F.when(name.contains(" - "), F.regexp_extract(name, "(?s)^(.*) - ", 1)).otherwise(name)


def decoded_text(content: Column | str = "content", name: Column | None = None) -> Column:
    """File bytes decoded as UTF-8, byte order mark dropped.

    Invalid UTF-8 raises an error naming the file when the row is evaluated.
    """
    c = F.col(content) if isinstance(content, str) else content
    raw = c.cast("string")
    who = name if name is not None else file_name()
    return F.when(
        F.is_valid_utf8(raw), strip_byte_order_mark(raw)
    ).otherwise(F.raise_error(F.concat(F.lit("invalid UTF-8 in file "), who)))


def file_lines(files: DataFrame, keep: tuple[str, ...] = ("lang_dir", "rel_path")) -> DataFrame:
    """One row per line of each file: ``keep`` columns, line_no, text.

    ``line_no`` is 1-based within the file.  An empty file has no lines and
    a final line break adds no empty line.  The input is not filtered; pass
    :func:`text_files` first to keep corpus text only.

    A file is one row, so one task decodes it and works on its lines; a
    Spark binary value is at most 2 GB, which bounds that task.  Lines are
    not reshuffled, because spreading the few large files would mean
    scanning or shuffling all file contents once more.
    """
    return files.select(
        *keep, F.posexplode(split_lines(decoded_text("content"))).alias("_pos", "text")
    ).select(*keep, (F.col("_pos") + 1).cast("long").alias("line_no"), "text")


def language_files(files: DataFrame, requested: DataFrame) -> DataFrame:
    """Corpus text files of the requested languages' directories, tagged
    with ``lang_code``."""
    dirs = requested.select("lang_code", F.col("corpus_dir").alias("lang_dir"))
    return text_files(files).join(dirs, "lang_dir")


def require_files(files: DataFrame, requested: DataFrame) -> None:
    """Fail, naming the language, when a requested language's directory
    holds no stored files at all."""
    present = files.select("lang_dir").distinct()
    missing = requested.join(
        present, requested["corpus_dir"] == present["lang_dir"], "left_anti"
    ).select("lang_code", "corpus_dir")
    first = missing.limit(1).collect()
    if first:
        raise FileNotFoundError(
            f"no files for language {first[0]['lang_code']} in directory {first[0]['corpus_dir']}"
        )


def read_directory_tree(spark: SparkSession, root: str, include_hidden: bool = True) -> DataFrame:
    """Files below ``root`` as a file table (lang_dir, rel_path, content,
    size_bytes, modified_at); ``lang_dir`` is the first directory below
    ``root``.

    With ``include_hidden`` (the default) the tree is read by
    :mod:`wordloom.sources.tree`, which also sees names starting with ``_``
    or ``.``.  Without it, Spark's native ``binaryFile`` source is used,
    whose listing leaves such names out; use that for trees written by Spark
    jobs, whose ``_temporary`` and ``_SUCCESS`` entries are not books.
    """
    if include_hidden:
        from wordloom.sources.tree import read_tree

        return read_tree(spark, root)
    base = root.rstrip("/")
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
    )
    # Paths come back as URIs; decode percent-escapes ('+' is literal).
    path = F.url_decode(F.regexp_replace(F.col("path"), r"\+", "%2B"))
    rel = F.regexp_extract(path, r"^.*?" + _escape(base.split("://")[-1]) + r"/(.*)$", 1)
    return df.select(
        F.regexp_extract(rel, r"^([^/]+)/", 1).alias("lang_dir"),
        F.regexp_extract(rel, r"^[^/]+/(.*)$", 1).alias("rel_path"),
        "content",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def _escape(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch)
    return "".join(out)
