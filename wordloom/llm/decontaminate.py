"""Benchmark passages in documents, with up to a share of characters edited.

If a passage was copied with at most k edits and is cut into k + 1 pieces, one
piece at least is untouched.  All pieces of all benchmark items are looked up
in one go over a text; where one is found, the whole item is compared with the
text around it by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\r\v\f\x85\xa0\u2028\u2029"
MATCHES = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"


def plain(text: str) -> str:
    """``text`` in lower case with every white space a space, character for character."""
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals have longer lower-case forms
        lower = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    for space in WHITE_SPACE:
        lower = lower.replace(space, " ")
    return lower


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into some stretch of ``text``, and the
    first place where such a stretch ends."""
    size = len(pattern)
    ones, top, places = (1 << size) - 1, 1 << size - 1, defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    rise, fall, edits, best = ones, 0, size, (size, 0)
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        across = (((equal & rise) + rise) ^ rise) | equal
        up = fall | (ones & ~(across | rise))
        down = rise & across
        edits += bool(up & top) - bool(down & top)
        if edits < best[0]:
            best = edits, end
        up, down = up << 1 & ones, down << 1 & ones
        equal |= fall
        rise, fall = down | (ones & ~(equal | up)), up & equal
    return best


#: Items with fewer characters must stand as whole words, without edits.
SHORT = 40


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether the stretch from start to end neither begins nor ends inside a word."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


class Finder:
    """Looks for ``items`` (id and text) with at most ``error_rate`` of their
    characters edited, and for short ones as they are."""

    def __init__(self, items: tuple[tuple[int, str], ...], error_rate: float):
        self.items = [(i, plain(text), int(len(text) * error_rate) if len(text) >= SHORT else 0) for i, text in items]
        pieces = defaultdict(list)
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((number, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str) -> list[dict]:
        text, starts = plain(text), defaultdict(set)
        for at, places in self.pieces.iter(text):
            for number, end in places:
                starts[number].add(at + 1 - end)
        found = []
        for number, places in starts.items():
            item_id, item, budget = self.items[number]
            done = -len(item)
            for start in sorted(places):
                if start <= done:
                    continue  # within the stretch of a match or of the last comparison
                if len(item) < SHORT:
                    if stands_alone(text, start, start + len(item)):
                        found.append({"item_id": item_id, "start": start, "end": start + len(item), "edits": 0})
                        done = start + len(item) - 1
                    continue
                low = max(0, start - budget)
                edits, end = best_match(item, text[low : start + len(item) + budget])
                if edits <= budget:
                    back = text[low : low + end][::-1][: len(item) + budget]
                    first = low + end - best_match(item[::-1], back)[1]
                    found.append({"item_id": item_id, "start": first, "end": low + end, "edits": edits})
                    done = low + end - 1
        return sorted(found, key=lambda match: (match["start"], match["item_id"]))


@lru_cache(maxsize=2)
def _finder(items: tuple[tuple[int, str], ...], error_rate: float) -> Finder:
    return Finder(items, error_rate)


def item_blocks(benchmark: DataFrame, min_chars: int = 1, block_chars: int = 4_000_000) -> Iterator[tuple[tuple[int, str], ...]]:
    """The benchmark's items (``item_id``, ``text``) in blocks of bounded size.

    Repeated texts count once, under their smallest id; white space around them
    does not count.  Null texts, texts without a letter or digit and texts shorter
    than ``min_chars`` are left out.
    """
    items = benchmark.select("item_id", F.regexp_replace("text", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "").alias("text"))
    items = items.where((F.length("text") >= min_chars) & F.col("text").rlike(r"[\p{L}\p{N}]"))
    items = items.groupBy("text").agg(F.min("item_id").alias("item_id"))
    block, size = [], 0
    for row in items.orderBy("item_id", "text").toLocalIterator():
        if size + len(row["text"]) > block_chars and block:
            yield tuple(block)
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    if block:
        yield tuple(block)


def matches(text: Column, items: tuple[tuple[int, str], ...], error_rate: float = 0.05) -> Column:
    """Places in each text where one of ``items`` stands: item, start and end in
    characters, and number of edits.  Null texts have none."""

    def find(texts: pa.Array) -> pa.Array:
        finder = _finder(items, error_rate)
        found = [finder.find(t.as_py() or "") for t in texts]
        kind = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])
        return pa.array(found, pa.list_(kind))

    return F.arrow_udf(find, MATCHES).asNondeterministic()(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """Every benchmark passage in ``docs``: doc_id, item_id, start, end, edits.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; further columns are ignored and repeated documents are reported
    again.  Items under 40 characters are found where they stand as whole words,
    without edits.  The documents are read once for each block of benchmark items.
    """
    found = None
    for items in item_blocks(benchmark):
        here = docs.select("doc_id", F.explode(matches(F.col("text"), items, error_rate)).alias("match")).select("doc_id", "match.*")
        found = here if found is None else found.union(here)
    if found is None:
        return docs.select("doc_id", F.explode(F.array().cast(MATCHES)).alias("match")).select("doc_id", "match.*")
    return found


def remove_leaked(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 20) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage, columns unchanged.
    Items shorter than ``min_chars`` remove nothing: a document that says "yes" has
    not leaked the answer "yes"."""
    for items in item_blocks(benchmark, min_chars):
        docs = docs.where(F.size(matches(docs["text"], items, error_rate)) == 0)
    return docs
