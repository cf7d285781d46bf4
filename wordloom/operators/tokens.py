"""From lines to pieces, words and content words.

Every function is a narrow transformation (projection, explode, filter) plus,
for stopword removal, a broadcast anti-join against a list whose size has
been checked.  No step shuffles the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import clean_word, lower_text, split_pieces, word_pieces


def split_text(lines: DataFrame, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns plus ``pieces``, the array of a line's pieces."""
    return lines.where(F.col(text_col).isNotNull()).select(
        *keep, split_pieces(text_col).alias("pieces")
    )


def explode_pieces(lines: DataFrame, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """One row per piece: ``keep`` columns, pos (1-based), token (as in the
    text, possibly empty).  Null text gives no rows."""
    return lines.select(
        *keep, F.posexplode(split_pieces(text_col)).alias("_pos", "token")
    ).select(*keep, (F.col("_pos") + 1).alias("pos"), "token")


def lowercase_tokens(tokens: DataFrame) -> DataFrame:
    """Distinct non-empty tokens with their lower case."""
    return (
        tokens.where(F.col("token") != "")
        .select("token")
        .distinct()
        .select("token", lower_text("token").alias("lowered"))
    )


def clean_tokens(tokens: DataFrame) -> DataFrame:
    """Distinct non-empty tokens with the word each cleans to (may be '')."""
    return (
        tokens.where(F.col("token") != "")
        .select("token")
        .distinct()
        .select("token", clean_word("token").alias("word"))
    )


def explode_words(lines: DataFrame, keep: Sequence[str], text_col: str = "text", with_pos: bool = True) -> DataFrame:
    """One row per word: ``keep`` columns, pos (1-based piece position,
    empty pieces counted) and word; pieces that clean to '' are dropped.

    The line is lower-cased and cleaned once, then split, which yields the
    same pieces as cleaning each piece after splitting.
    """
    exploded = lines.select(*keep, F.posexplode(word_pieces(text_col)).alias("_pos", "word")).where(
        F.col("word") != ""
    )
    if with_pos:
        return exploded.select(*keep, (F.col("_pos") + 1).alias("pos"), "word")
    return exploded.select(*keep, "word")


def remove_stopwords(
    words: DataFrame,
    stopwords: DataFrame,
    by: Sequence[str] = ("lang_code",),
) -> DataFrame:
    """Words that equal no entry of their group's list, byte for byte.

    ``stopwords`` has the ``by`` columns and ``word``.  Groups without a
    list keep all their words.  Spark broadcasts lists within its
    ``autoBroadcastJoinThreshold``, so that the words are not shuffled.
    """
    stop = stopwords.select(*by, "word")
    return words.join(stop, [*by, "word"], "left_anti")


def content_words(
    lines: DataFrame,
    stopwords: DataFrame,
    by: Sequence[str] = ("lang_code",),
    keep: Sequence[str] = (),
    text_col: str = "text",
    with_pos: bool = False,
) -> DataFrame:
    """Lines to content words: split, lower-case, clean, drop empties and
    remove each group's stopwords.  Returns ``keep`` + ``by`` columns,
    optionally pos, and word."""
    cols = list(dict.fromkeys([*keep, *by]))
    words = explode_words(lines, cols, text_col=text_col, with_pos=with_pos)
    return remove_stopwords(words, stopwords, by)
