"""Token ids of whole texts, their way back to text, and token counts for
every context limit.

The rank file is read once where the job is planned and travels with it, so
executors need no copy.  Each Python worker keeps one encoder and fills its
memory of words as texts arrive.  The functions count as non-deterministic so
that Spark runs each once, however many later expressions use its result.
"""

from __future__ import annotations

import gc
from array import array
from collections.abc import Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm import bpe


@lru_cache(maxsize=1)
def _encoder(rank_lines: bytes) -> bpe.Encoder:
    return bpe.Encoder(bpe.parse_ranks(rank_lines))


@lru_cache(maxsize=1)
def _decoder(rank_lines: bytes) -> bpe.Decoder:
    return bpe.Decoder(bpe.parse_ranks(rank_lines))


def _without_gc(function):
    """The encoder's memory is millions of small tuples and no cycles; searching
    them for cycles takes longer than encoding."""

    @wraps(function)
    def run(*args):
        gc.disable()
        try:
            return function(*args)
        finally:
            gc.enable()

    return run


def _rank_lines(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _strings(texts: pa.Array) -> Iterator[str]:
    return (text.as_py() or "" for text in texts)


def encode(text: Column, ranks_path: str) -> Column:
    """Token ids of ``text`` as array<int>; null and empty texts have none."""
    lines = _rank_lines(ranks_path)

    @_without_gc
    def ids(texts: pa.Array) -> pa.Array:
        encoder, out, ends = _encoder(lines), array("i"), [0]
        for stretches in encoder.encode_all(_strings(texts)):
            for stretch in stretches:
                out.extend(stretch)
            ends.append(len(out))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(out, np.int32)))

    return F.arrow_udf(ids, "array<int>").asNondeterministic()(text)


def round_trip(text: Column, ranks_path: str) -> Column:
    """``tokens`` of ``text`` and the text ``decoded`` from them, as a struct.
    One worker does both and holds the tables once; null counts as an empty text."""
    lines = _rank_lines(ranks_path)

    @_without_gc
    def both(texts: pa.Array) -> pa.Array:
        encoder, decoder, out, ends, decoded = _encoder(lines), _decoder(lines), array("i"), [0], []
        for stretches in encoder.encode_all(_strings(texts)):
            for stretch in stretches:
                out.extend(stretch)
            decoded.append(decoder.decode(out[ends[-1] :]))
            ends.append(len(out))
        tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(out, np.int32)))
        return pa.StructArray.from_arrays([tokens, pa.array(decoded, pa.string())], ["tokens", "decoded"])

    return F.arrow_udf(both, "tokens array<int>, decoded string").asNondeterministic()(text)


def decode(tokens: Column, ranks_path: str) -> Column:
    """The text of ``tokens``; null gives an empty text."""
    lines = _rank_lines(ranks_path)

    def texts(ids: pa.Array) -> pa.Array:
        decoder = _decoder(lines)
        return pa.array([decoder.decode(row.values.to_numpy().tolist()) if row.is_valid else "" for row in ids], pa.string())

    return F.arrow_udf(texts, "string").asNondeterministic()(tokens)


def count(text: Column, ranks_path: str) -> Column:
    """Number of tokens of ``text``; 0 for null and empty texts."""
    lines = _rank_lines(ranks_path)

    @_without_gc
    def lengths(texts: pa.Array) -> pa.Array:
        encoder = _encoder(lines)
        return pa.array([sum(map(len, stretches)) for stretches in encoder.encode_all(_strings(texts))], pa.int64())

    return F.arrow_udf(lengths, "bigint").asNondeterministic()(text)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``tokens`` of every row of ``docs``, repeated rows included."""
    return docs.select("doc_id", encode(F.col("text"), ranks_path).alias("tokens"))


def context_limits(lengths: DataFrame, block: int = 1024) -> DataFrame:
    """What every context limit means for a collection, from the column
    ``n_tokens`` of ``lengths`` (one row per document).

    One row for each length that occurs, as the limit: ``documents`` of just
    that length, ``documents_within`` it, ``quantile`` (their share),
    ``tokens_within`` (all tokens of documents within the limit),
    ``truncated_tokens`` (all tokens if longer documents are cut at the limit)
    and ``total_tokens``.  Between two rows, the truncated total grows by the
    number of longer documents for each token.  An empty table gives no rows;
    null lengths are left out.

    Documents are aggregated by length first.  The running sums are taken in
    blocks of lengths, so that only one row per block meets in a single task.
    """
    by_length = (
        lengths.where(F.col("n_tokens").isNotNull())
        .groupBy(F.col("n_tokens").alias("context_limit"))
        .agg(F.count("*").alias("documents"))
        .withColumn("block", F.floor(F.col("context_limit") / block))
        .checkpoint()
    )
    tokens = F.col("documents") * F.col("context_limit")
    blocks = by_length.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(before), F.lit(0)).alias("d_before"),
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("t_before"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("total_tokens"),
    )
    inside = Window.partitionBy("block").orderBy("context_limit").rowsBetween(Window.unboundedPreceding, 0)
    within, tokens_within = F.col("documents_within"), F.col("tokens_within")
    return (
        by_length.join(blocks, "block")
        .withColumn("documents_within", F.col("d_before") + F.sum("documents").over(inside))
        .withColumn("tokens_within", F.col("t_before") + F.sum(tokens).over(inside))
        .select(
            "context_limit",
            "documents",
            "documents_within",
            (within / F.col("all_documents")).alias("quantile"),
            "tokens_within",
            (tokens_within + F.col("context_limit") * (F.col("all_documents") - within)).alias("truncated_tokens"),
            "total_tokens",
        )
    )
