"""Jobs over the shared ``documents`` table (doc_id, text, lang, ...).

Here ``lang`` is used exactly as stored, and the stopword lists are a small
fixed set given below rather than a table.  Words follow
:mod:`wordloom.functions.text`; a language without a list keeps all words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import words_array
from wordloom.operators import frequency as freq
from wordloom.operators import tokens
from wordloom.sources import stopwords as src_stop
from wordloom.sources import tables

# Stopwords for the documents jobs, per language code, space separated.
DOCUMENT_STOPWORDS = {
    "en": "the of and to in is",
    "de": "der die das und den von",
    "fr": "le la les de des et",
    "es": "el la los de que y",
}

BY = ("lang",)


def _stopwords(spark: SparkSession) -> DataFrame:
    return src_stop.lists_from_mapping(spark, DOCUMENT_STOPWORDS, key="lang")


def content_words(spark: SparkSession, root: str) -> DataFrame:
    """One row per kept word: doc_id, pos (1-based piece position), lang, word."""
    docs = tables.documents(spark, root).select("doc_id", "lang", "text")
    return tokens.content_words(docs, _stopwords(spark), by=BY, keep=("doc_id",), with_pos=True).select(
        "doc_id", "pos", "lang", "word"
    )


def _counts(spark: SparkSession, root: str) -> DataFrame:
    docs = tables.documents(spark, root).select("lang", "text")
    words = tokens.content_words(docs, _stopwords(spark), by=BY)
    return freq.word_counts(words, BY)


def documents_word_counts_by_language(spark: SparkSession, root: str) -> DataFrame:
    """lang, word, freq; a null lang forms its own group."""
    return _counts(spark, root).select("lang", "word", "freq")


def documents_top_words_by_language(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent content words of each non-null lang."""
    counts = _counts(spark, root).where(F.col("lang").isNotNull())
    return freq.top_words(counts, k, BY)


def documents_language_summary(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per non-null lang: distinct content words, top ``k`` and total."""
    counts = _counts(spark, root).where(F.col("lang").isNotNull())
    langs = tables.documents(spark, root).where(F.col("lang").isNotNull()).select("lang").distinct()
    summary = freq.summarize(counts, k, BY, groups=langs)
    return summary.select("lang", "distinct_words", "top_words", "total_words")


def likelihood_ratio(both: Column, first: Column, second: Column, pairs: Column) -> Column:
    """How unlikely it is by chance that of so many ``pairs``, ``first`` begin with
    one word, ``second`` end with another and ``both`` do both."""
    both, first, second, pairs = (c.cast("double") for c in (both, first, second, pairs))  # products of counts pass 64 bits

    def part(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * pairs / (row * column))).otherwise(0.0)

    rest = pairs - first - second + both
    return 2 * (
        part(both, first, second) + part(first - both, first, pairs - second)
        + part(second - both, pairs - first, second) + part(rest, pairs - first, pairs - second)
    )


def documents_phrases_by_language(
    spark: SparkSession, root: str, min_freq: int = 5, min_score: float = 10.83
) -> DataFrame:
    """Neighbouring content words that occur together more often than chance:
    ``score`` is the log-likelihood ratio of the pair's two-by-two table.

    Pairs with a stopword do not count.  The counts are stored once, as the totals
    of each word and language are taken from them too."""
    words = tables.documents(spark, root).where("lang is not null").select("lang", words_array("text").alias("w"))
    others = F.greatest(F.size("w") - 1, F.lit(0))
    neighbours = F.arrays_zip(F.slice("w", F.lit(1), others).alias("first"), F.slice("w", F.lit(2), others).alias("second"))
    # An outer explode: for an inner one, Spark would first clean each text once more to see whether it has words.
    pairs = (
        words.select("lang", F.inline_outer(neighbours).alias("first", "second"))
        .where("first is not null")
        .groupBy("lang", "first", "second")
        .agg(F.count("*").alias("freq"))
    )
    for side in ("first", "second"):
        pairs = pairs.join(_stopwords(spark).withColumnRenamed("word", side), ["lang", side], "left_anti")
    pairs = pairs.checkpoint()
    both, r, k, n = (F.col(c) for c in ("freq", "r", "k", "n"))
    return (
        pairs.where(both >= min_freq)
        .join(pairs.groupBy("lang", "first").agg(F.sum("freq").alias("r")), ["lang", "first"])
        .join(pairs.groupBy("lang", "second").agg(F.sum("freq").alias("k")), ["lang", "second"])
        .join(pairs.groupBy("lang").agg(F.sum("freq").alias("n")), "lang")
        .where(both.cast("double") * n > r.cast("double") * k)
        .select("lang", "first", "second", "freq", likelihood_ratio(both, r, k, n).alias("score"))
        .where(F.col("score") >= min_score)
    )
