"""Lines that mix languages, cut into stretches of one language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import words_array
from wordloom.operators import frequency as freq
from wordloom.operators import tokens
from wordloom.plans.lines import LANG, known_lines
from wordloom.sources import tables


def cheapest_stretches(sizes: np.ndarray, pos: np.ndarray, cost: np.ndarray, switch_cost: float) -> tuple[np.ndarray, np.ndarray]:
    """Where the cheapest choice of languages begins a stretch, and each word's language.

    ``sizes`` has the number of words of every line, ``pos`` and ``cost`` have a
    row for each word, line by line; ``cost`` has a column for each language.
    The first words of all lines are taken together, then the second ones, and
    so on, so the work is a few array operations for each place in a line."""
    longest_first = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[longest_first]
    having = np.searchsorted(-sizes[longest_first], -np.arange(sizes.max(initial=0)), side="left")
    ways, languages = np.zeros((len(sizes), cost.shape[1])), np.arange(cost.shape[1], dtype=np.int32)
    begins, before = np.zeros(cost.shape, bool), np.zeros(cost.shape, np.int32)
    for place, lines in enumerate(having):
        rows, way = first[:lines] + place, ways[:lines]
        best = way.argmin(axis=1)
        changed = way[np.arange(lines), best][:, None] + switch_cost
        opening = (pos[rows] == 1)[:, None]
        begins[rows] = anew = opening | (way > changed)
        before[rows] = np.where(anew, best[:, None], languages)
        ways[:lines] = np.where(opening, 0.0, np.where(anew, changed, way)) + cost[rows]
    chosen, language = ways.argmin(axis=1), np.zeros(len(pos), np.int64)
    for place, lines in reversed(list(enumerate(having))):
        rows = first[:lines] + place
        language[rows] = chosen[:lines]
        chosen[:lines] = before[rows, chosen[:lines]]
    return begins[np.arange(len(pos)), language], language


def language_switches_in_lines(spark: SparkSession, root: str, switch_cost: float = 4.0) -> DataFrame:
    """Every line's longest stretches of one language: line_id, start_pos,
    lang_code, words.

    Each word costs the less in a language the more often the lines known to be
    in that language have it, and every change of language within a line costs
    ``switch_cost``.  The cheapest choice for the whole line is found word by
    word: the cheapest way to end in each language either goes on in it or comes
    from the cheapest way of all.  The languages are those configured, so every
    word carries a short list of numbers."""
    counts = freq.word_counts(tokens.explode_words(known_lines(spark, root), ["lang_code"], with_pos=False), LANG).checkpoint()
    totals = sorted((r.lang_code, r.total) for r in counts.groupBy("lang_code").agg(F.sum("freq").alias("total")).collect())
    if not totals:
        return spark.createDataFrame([], "line_id bigint, start_pos int, lang_code string, words bigint")
    distinct = counts.select("word").distinct().count()
    unseen = np.log([float(total + distinct) for _, total in totals])
    known = counts.groupBy("word").agg(
        F.array(*(F.coalesce(F.max(F.when(F.col("lang_code") == code, F.col("freq"))), F.lit(0)) for code, _ in totals)).alias("known")
    )
    lines = tables.text_lines(spark, root).select("line_id", F.posexplode(words_array("text")).alias("i", "word"))
    seen = F.coalesce("known", F.array_repeat(F.lit(0).cast("bigint"), len(totals)))
    words = lines.join(known, "word", "left").select("line_id", F.struct((F.col("i") + 1).alias("pos"), seen.alias("seen")).alias("word"))
    codes = pa.array([code for code, _ in totals], pa.string())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["words"]).to_numpy(zero_copy_only=False).astype(np.int64)
            pos, seen = batch["words"].flatten().flatten()
            line, pos = np.repeat(np.arange(len(sizes)), sizes), pos.to_numpy(zero_copy_only=False)
            order = np.lexsort((pos, line))
            pos, freqs = pos[order], seen.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(codes))[order]
            begins, language = cheapest_stretches(sizes, pos, unseen - np.log(freqs + 1.0), switch_cost)
            start = np.flatnonzero(begins)
            line, language, begin = line[start], language[start], pos[start].astype(np.int64)
            last = np.append(line[1:] != line[:-1], True)[: len(line)]
            end = np.where(last, sizes[line] + 1, np.append(begin[1:], 0)[: len(line)])
            columns = [batch["line_id"].take(pa.array(line)), pa.array(begin, pa.int32()), codes.take(pa.array(language)), pa.array(end - begin)]
            yield pa.RecordBatch.from_arrays(columns, ["line_id", "start_pos", "lang_code", "words"])

    grouped = words.groupBy("line_id").agg(F.collect_list("word").alias("words"))
    return grouped.mapInArrow(cut, f"line_id {grouped.schema['line_id'].dataType.simpleString()}, start_pos int, lang_code string, words bigint")
