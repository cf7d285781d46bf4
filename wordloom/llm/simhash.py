"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in few bits are found by the pigeonhole
principle: cut into two blocks more than the bits that may differ, they must
agree on at least two blocks.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.components import connected_components

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint_of(text: str, words: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of ``text``.

    A-Z count as lower case, words are what ASCII white space separates, and a
    shingle is so many successive words joined by a space, each occurrence by
    itself (a shorter text is one shingle).  A bit is 1 if it is set in more
    than half of the shingles' XXH64 values.  Without words all bits are 0.
    """
    parts = text.encode("utf-8").translate(LOWER).split()
    if not parts:
        return 0
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    words = min(words, len(parts))
    slices = map(slice, starts[: len(parts) - words + 1].tolist(), (ends[words - 1 :] - 1).tolist())
    shingles = map(b" ".join(parts).__getitem__, slices)
    n = len(parts) - words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 255 * 64):  # so few that bytes can hold the first sums
        block = hashes[at : at + 255 * 64]
        block = np.append(block, np.zeros(-len(block) % 64, np.uint64))
        bits = np.unpackbits(block.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.reshape(-1, 64, 64).sum(axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprint(text: Column, words: int = 4) -> Column:
    """SimHash of each text as bigint (the same bits, signed); null is empty."""

    def of(texts: pa.Array) -> pa.Array:
        prints = [fingerprint_of(t.as_py() or "", words) for t in texts]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return F.arrow_udf(of, "bigint").asNondeterministic()(text)


def _signed(values: list[int]) -> list[int]:
    """Unsigned 64-bit values as the signed ones with the same bits."""
    return np.array(values, np.uint64).view(np.int64).tolist()


def _block_pairs(max_bits: int) -> list[int]:
    """Masks of all pairs of blocks, of which there are two more than bits that may differ."""
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return _signed([a | b for a, b in combinations(blocks, 2)])


def near_links(prints: DataFrame, max_bits: int = 4, crowd: int = 50) -> DataFrame:
    """Links that connect all fingerprints with at most ``max_bits`` differing bits.

    ``prints`` has one column ``fp`` of distinct values.  Returns ``a`` and
    ``b``.  Fingerprints that share two blocks are joined, on the first two that
    they share, and their distance is verified.  Where more than ``crowd`` fingerprints share the same two blocks
    (a large family of edited copies), pairing them all would grow with the
    square of the family.  Instead each is listed under every value within half
    of ``max_bits`` of it: two close fingerprints meet at a value between them,
    and all that meet there are close to each other, so linking each to the
    smallest is exact and takes one link each.
    """
    masks = F.lit(_block_pairs(max_bits))
    keyed = prints.select("fp", F.posexplode(masks).alias("pair", "mask")).select("fp", "pair", F.col("fp").bitwiseAND(F.col("mask")).alias("bits"))
    crowded = keyed.groupBy("pair", "bits").count().where(F.col("count") > crowd).drop("count").checkpoint()
    calm = keyed.join(crowded, ["pair", "bits"], "left_anti")
    other = calm.withColumnRenamed("fp", "other")
    differing = F.col("fp").bitwiseXOR(F.col("other"))
    first = F.forall(F.slice(masks, F.lit(1), F.col("pair")), lambda mask: differing.bitwiseAND(mask) != 0)
    close = F.bit_count(differing) <= max_bits
    pairs = calm.join(other, ["pair", "bits"]).where((F.col("fp") < F.col("other")) & close & first)
    links = pairs.select(F.col("fp").alias("a"), F.col("other").alias("b"))
    if crowded.isEmpty():
        return links

    flips = [sum(1 << i for i in bits) for n in range((max_bits + 1) // 2 + 1) for bits in combinations(range(64), n)]
    family = keyed.join(crowded, ["pair", "bits"], "left_semi").select("fp").distinct()
    between = family.select("fp", F.explode(F.lit(_signed(flips))).alias("mask")).select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("between"))
    meeting = between.groupBy("between").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    met = meeting.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    )
    return links.union(met.distinct())


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fingerprint and group of every document.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored but for
    those named in ``keep``.  Returns them after doc_id, then ``fp`` and ``component_id``, the smallest id among the documents
    that a chain of close fingerprints reaches (null if none of them has an
    id).  Repeated rows stay, null and empty texts form one group, an empty
    table gives no rows.

    Equal fingerprints are one row before any joining, so a group of identical
    copies, however large, costs no more than one document.
    """
    prints = docs.select("doc_id", *keep, fingerprint(F.col("text"), words).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    component = connected_components(near_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    member = distinct.join(component, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(member.join(smallest, "component").select("fp", "component_id"), "fp").select("doc_id", *keep, "fp", "component_id")
