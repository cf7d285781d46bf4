"""Jobs that compare and index books: what sets each book apart, which words
a language uses everywhere, where each word stands, and counts per title.

A book is the exact value of ``book`` within one language.  Each function
takes the session and the folder ``root`` of the tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.text import words_array
from wordloom.operators import frequency as freq
from wordloom.operators import tokens
from wordloom.plans.lines import LANG, content_words, known_lines
from wordloom.sources import files as src_files
from wordloom.sources import lines as src_lines
from wordloom.sources import stopwords as src_stop
from wordloom.sources import tables
from wordloom.storage import location_key, shared_path

BOOK = ("lang_code", "book")


def keywords_by_book(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each book apart from the others of its
    language: frequency times the logarithm of (books / books with the word).
    Words that every book has are left out."""
    counts = freq.word_counts(content_words(spark, root, keep=("book",)), BOOK)
    spread = counts.groupBy("lang_code", "word").agg(F.count("*").alias("holders"))
    books = counts.select(*BOOK).distinct().groupBy("lang_code").agg(F.count("*").alias("books"))
    best = Window.partitionBy(*BOOK).orderBy(F.desc(F.round("score", 6)), "word")
    return (
        counts.join(spread.join(books, "lang_code").where("holders < books"), ["lang_code", "word"])
        .withColumn("score", F.col("freq") * F.log(F.col("books") / F.col("holders")))
        .withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= k)
        .select(*BOOK, "rank", "word", "freq", "score")
    )


def stopword_candidates_by_language(
    spark: SparkSession, root: str, one_in: int = 1000, min_evenness: float = 0.8
) -> DataFrame:
    """Words that a language's stopword list lacks although they make up at
    least one in ``one_in`` words and spread evenly over its books.

    Evenness is 1 if each book holds the word in proportion to its length and
    falls to 0 as the word gathers in few books.  At most ``one_in`` words of a
    language are frequent enough, so only they are compared book by book."""
    words = tokens.explode_words(known_lines(spark, root), list(BOOK), with_pos=False)
    counts = freq.word_counts(words, BOOK)
    sizes = counts.groupBy(*BOOK).agg(F.sum("freq").alias("size"))
    totals = sizes.groupBy("lang_code").agg(F.sum("size").alias("total"))
    frequent = (
        counts.groupBy("lang_code", "word")
        .agg(F.sum("freq").alias("all"), F.count("*").alias("books"))
        .join(totals, "lang_code")
        .where(F.col("all") * one_in >= F.col("total"))
    )
    lists = src_stop.lists_by_code(tables.stopword_entries(spark, root))
    share = F.col("size") / F.col("total")
    apart = F.sum(F.abs(F.col("freq") / F.col("all") - share)) + 1 - F.sum(share)  # the rest: books without the word
    return (
        counts.join(frequent.join(lists, ["lang_code", "word"], "left_anti"), ["lang_code", "word"])
        .join(sizes, list(BOOK))
        .groupBy("lang_code", "word", F.col("all").alias("freq_all"), "books")
        .agg((1 - apart / 2).alias("evenness"))
        .where(F.col("evenness") >= min_evenness)
        .select("lang_code", "word", F.col("freq_all").alias("freq"), "books", "evenness")
    )


def word_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """For every content word, the ids of the lines of each book that hold it,
    ascending.  Written as a table partitioned by language to ``out_dir``
    (default: below the shared checkpoint folder) and returned read back."""
    out = out_dir or shared_path(spark, "word_index", location_key(root))
    once = F.explode(F.array_distinct(words_array("text"))).alias("word")
    words = known_lines(spark, root).select(*BOOK, "line_id", once)
    lists = src_stop.lists_by_code(tables.stopword_entries(spark, root))
    index = (
        tokens.remove_stopwords(words, lists, LANG)
        .groupBy("lang_code", "word", "book")
        .agg(F.sort_array(F.collect_set("line_id")).alias("line_ids"))
    )
    index.write.mode("overwrite").partitionBy("lang_code").parquet(out)
    return spark.read.parquet(out).select(F.col("lang_code").cast("string"), "word", "book", "line_ids")


def word_counts_by_book_and_language_from_files(
    spark: SparkSession, root: str, codes: Iterable[str] | None = None
) -> DataFrame:
    """Content words per language and title over all files of the title, with
    the number of files that hold each.  The title is the file's name up to
    its last " - ", or the whole name."""
    languages = tables.languages(spark, root)
    columns = ("lang_dir", "rel_path", "content")
    files = tables.corpus_files(spark, root).select(*columns).unionByName(
        tables.read_table(spark, root, "volume_files").select(*columns)
    )
    tagged = src_files.language_files(files, src_lines.requested_languages(languages, codes))
    lines = src_files.file_lines(tagged, keep=("lang_code", "lang_dir", "rel_path"))
    title = src_files.book_title(F.col("rel_path"))
    lists = src_stop.lists_by_code(tables.stopword_entries(spark, root))
    words = tokens.content_words(lines, lists, keep=("lang_dir", "rel_path"))
    return (
        freq.word_counts(words, ("lang_code", "lang_dir", "rel_path"))
        .groupBy("lang_code", title.alias("title"), "word")
        .agg(F.sum("freq").alias("freq"), F.count("*").alias("files"))
    )
