"""Passages that repeat across documents.

A passage may stand anywhere, also in the middle of another paragraph.  So every
stretch of 50 words counts as a paragraph, and paragraphs are found alike by
MinHash: of a stretch's five-word shingles, each band takes the one with the
lowest hash.  Overlapping stretches mostly share it, so a document gives only
about one row per band and 23 words.  Equal stretches always meet, and those
with a Jaccard similarity of 0.8 meet with a chance of 0.96 in one of two bands.

Rows with the same lowest shingle are verified against each other by exact
Jaccard similarity of their stretches, smallest document first, until all that a
row shares is found.  Every passage found so names the document it was compared
with, the first one that has just this text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE, STRETCH = 5, 50
SHINGLES = STRETCH - SHINGLE + 1
#: Places of the words kept with a row, from its shingle's first word.
AROUND = np.arange(1 - SHINGLES, STRETCH)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.default_rng(7)
BYTE = _random.integers(1, 1 << 63, 256, np.uint64)
BYTE[65:91] = BYTE[97:123]
ODD = _random.integers(1, 1 << 62, 8, np.uint64) * np.uint64(2) + np.uint64(1)
SECTION = 1 << 20
#: So many different rows of a shingle are compared as they are; of more, words that no other row has are blanked first.
CROWD = 32
WORD = re.compile(rb"[^\x20\x09-\x0d]+")


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


POWER = _powers(0x9E3779B97F4A7C15, SECTION)
INVERSE = _powers(pow(0x9E3779B97F4A7C15, -1, 1 << 64), SECTION)


def _mix(values: np.ndarray, odd: np.uint64) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * odd
    return values ^ (values >> np.uint64(29))


def _overlong_word(data: np.ndarray) -> np.ndarray:
    """The hash of a word that is longer than a section: the sums of its sections, combined in order."""
    total = np.array([len(data)], np.uint64)
    for at in range(0, len(data), SECTION):
        part = data[at : at + SECTION]
        total = _mix(total, ODD[1]) + np.sum(BYTE[part] * POWER[: len(part)], dtype=np.uint64)
    return total


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of ``texts`` and the number of the text it stands in.
    Words are what ASCII white space separates; the case of A-Z is ignored."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    solid = ~SPACE[data]
    edges = np.flatnonzero(np.diff(solid, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    hashes, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):  # a polynomial over the bytes, in sections of bounded size
        base = starts[first]
        if ends[first] - base > SECTION:
            hashes[first : first + 1] = _overlong_word(data[base : ends[first]])
            first += 1
            continue
        last = int(np.searchsorted(ends, base + SECTION, side="right"))
        end = ends[last - 1]
        sums = np.zeros(end - base + 1, np.uint64)
        np.cumsum(BYTE[data[base:end]] * POWER[: end - base], out=sums[1:])
        at, to = starts[first:last] - base, ends[first:last] - base
        hashes[first:last] = (sums[to] - sums[at]) * INVERSE[at] + (ends[first:last] - starts[first:last]).astype(np.uint64)
        first = last
    bounds = np.cumsum([len(text) + 1 for text in texts])
    return _mix(hashes, ODD[0]), np.searchsorted(bounds, starts, side="right")


def _slide(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values, width = pick(values[:-width], values[width:]), 2 * width
    return pick(values[: len(values) - (size - width)], values[size - width :])


def lowest_shingles(words: np.ndarray, text: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the shingles that are lowest in some stretch."""
    if len(words) < STRETCH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    count = len(words) - SHINGLE + 1
    shingles = sum((words[i : i + count] * ODD[i + 1] for i in range(SHINGLE)), np.zeros(count, np.uint64))
    hashes = _mix(_mix(shingles, ODD[6]) + np.uint64(band), ODD[7])
    lowest = _slide(hashes, SHINGLES, np.minimum)
    lowest[text[: len(lowest)] != text[STRETCH - 1 :]] = 0
    edge = np.zeros(SHINGLES - 1, np.uint64)
    chosen = np.flatnonzero((_slide(np.concatenate((edge, lowest, edge)), SHINGLES, np.maximum) == hashes) & (hashes > 0))
    keys = hashes[chosen]
    # Text that repeats itself has the same lowest shingle again and again: one in 40 words is enough.
    new = np.ones(len(chosen), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (np.diff(chosen) > SHINGLES) | (text[chosen[1:]] != text[chosen[:-1]])
    run = np.maximum.accumulate(np.where(new, np.arange(len(chosen)), 0))
    step = (chosen - chosen[run]) // 40 if len(chosen) else chosen
    new[1:] |= step[1:] != step[:-1]
    return chosen[new], keys[new]


def _rows(ids: np.ndarray, hashes: np.ndarray, texts: list[bytes], bands: int) -> Iterator[pa.RecordBatch]:
    words, text = word_hashes(texts)
    first = np.searchsorted(text, np.arange(len(texts)))
    codes = ((words >> np.uint64(40)) % np.uint64(255)).astype(np.uint8) + np.uint8(1)
    for band in range(bands):
        places, keys = lowest_shingles(words, text, band)
        around = places[:, None] + AROUND
        inside = np.clip(around, 0, max(0, len(words) - 1))
        near = np.where((around == inside) & (text[inside] == text[places][:, None]), codes[inside], 0).astype(np.uint8)
        context = pa.FixedSizeBinaryArray.from_buffers(pa.binary(near.shape[1]), len(near), [None, pa.py_buffer(np.ascontiguousarray(near))])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys.view(np.int64)), context.cast(pa.binary()), pa.array(ids[text[places]]), pa.array(hashes[text[places]]),
                pa.array((places - first[text[places]]).astype(np.int32)),
            ],
            ["key", "context", "doc_id", "text_hash", "word"],
        )


def alike(one: np.ndarray, other: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows of words around a shared shingle have a stretch in common, and
    from which to which place it reaches.

    A stretch's shingles count as shared where the other side has the same one
    at most two words further or nearer, so a word put in or left out costs no
    more than the shingles it stands in.
    """
    count = one.shape[1] - SHINGLE + 1
    shared = np.zeros((len(one), count), bool)
    for shift in range(-2, 3):
        moved = np.zeros_like(other)
        moved[:, max(0, -shift) : other.shape[1] - max(0, shift)] = other[:, max(0, shift) : other.shape[1] - max(0, -shift)]
        same = (one == moved) & (one > 0)
        shared |= np.logical_and.reduce([same[:, i : i + count] for i in range(SHINGLE)])
    sums = np.pad(np.cumsum(shared, axis=1, dtype=np.int16), ((0, 0), (1, 0)))
    common = sums[:, SHINGLES:] - sums[:, :-SHINGLES]
    good = common >= similarity * (2 * SHINGLES - common) - 1e-9
    within = _slide(np.pad(good, ((0, 0), (SHINGLES - 1, SHINGLES - 1))).T, SHINGLES, np.logical_or).T & shared
    return good.any(axis=1), within.argmax(axis=1), count - within[:, ::-1].argmax(axis=1) + SHINGLE - 1


def _blank_own_words(keys: np.ndarray, near: np.ndarray) -> np.ndarray:
    """``near`` without the words that are in no shingle which another row of the
    same key has at most two words further or nearer.  They can't count as shared,
    so nothing changes for ``alike``, but rows that differ only there become equal."""
    count = near.shape[1] - SHINGLE + 1
    kept = np.zeros(near.shape, bool)

    def shingles(i: int) -> np.ndarray:
        packed = sum((near[:, i + j].astype(np.uint64) << np.uint64(8 * j) for j in range(SHINGLE)), np.zeros(len(near), np.uint64))
        return _mix(_mix(packed, ODD[3]) + keys.view(np.uint64), ODD[4])

    hashes = {i: shingles(i) for i in range(2)}
    for i in range(count):
        hashes.pop(i - 3, None)
        if i + 2 < count:
            hashes[i + 2] = shingles(i + 2)
        _, at, times = np.unique(np.concatenate([hashes[i], *(h for j, h in hashes.items() if j != i)]), return_inverse=True, return_counts=True)
        kept[:, i : i + SHINGLE] |= (times[at[: len(near)]] > 1)[:, None]
    return np.where(kept, near, 0).astype(np.uint8)


def _compare(keys: np.ndarray, ids: np.ndarray, near: np.ndarray, similarity: float) -> tuple[np.ndarray, ...]:
    """``earlier_spans`` of rows that all differ.  The rows of a key meet its first
    one, then its second and so on, while they have words that are not yet found."""
    order = np.lexsort((ids, keys))
    keys, ids, near = keys[order], ids[order], near[order]
    first = np.searchsorted(keys, keys)
    rank, missing, found = np.arange(len(keys)) - first, near > 0, []
    left, turn = np.arange(len(keys)), 0
    while len(left := left[rank[left] > turn]):
        for part in np.array_split(left, len(left) // 8192 + 1):
            part = part[ids[part] > ids[first[part] + turn]]
            good, start, end = alike(near[part], near[first[part] + turn], similarity)
            part, start, end = part[good], start[good], end[good]
            places = np.arange(near.shape[1])
            new = missing[part] & (places >= start[:, None]) & (places < end[:, None])
            missing[part] &= ~new
            adds = new.any(axis=1)
            found.append((order[part[adds]], start[adds], end[adds], ids[first[part[adds]] + turn]))
        left, turn = left[missing[left].any(axis=1)], turn + 1
    return tuple(np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 4, *found))


def earlier_spans(keys: np.ndarray, ids: np.ndarray, near: np.ndarray, similarity: float, blanked: bool = False) -> tuple[np.ndarray, ...]:
    """What rows share with rows of the same key and a smaller id: number of the
    row, start and end among its words, and the smallest id that has this span."""
    padded = np.pad(near, ((0, 0), (0, -near.shape[1] % 8))).view(np.uint64)
    marks = keys.view(np.uint64)
    for column in padded.T:
        marks = _mix(marks + column, ODD[5]) + ODD[6]
    order = np.lexsort((ids, marks))
    heads = np.flatnonzero(np.concatenate(([True], marks[order][1:] != marks[order][:-1]))[: len(order)])
    sizes = np.diff(np.append(heads, len(order)))
    some = order[heads]  # of equal rows, the one with the smallest id

    _, group, members = np.unique(keys[some], return_inverse=True, return_counts=True)
    crowded = members[group] > CROWD if not blanked else np.zeros(len(some), bool)
    found = []
    if crowded.any():
        many = np.flatnonzero(crowded)
        shared = _blank_own_words(keys[some[many]], near[some[many]])
        rest = np.concatenate([alike(x, x, similarity)[0] for x in np.array_split(shared, len(shared) // 8192 + 1)])
        many, shared = many[rest], shared[rest]
        if len(many):
            row, *spans = earlier_spans(keys[some[many]], ids[some[many]], shared, similarity, blanked=True)
            found.append((many[row], *spans))
    few = np.flatnonzero(~crowded)
    row, *spans = _compare(keys[some[few]], ids[some[few]], near[some[few]], similarity)
    row, start, end, first = (np.concatenate(x) for x in zip((few[row], *spans), *found))

    # Equal rows share the same with others, and with the first of them all they have.
    copies = sizes[row]
    each = np.repeat(heads[row], copies) + np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    spread = (order[each], *(np.repeat(x, copies) for x in (start, end, first)))
    several = np.flatnonzero(sizes > 1)
    good, low, high = (np.concatenate(x) for x in zip(*(alike(near[some[x]], near[some[x]], similarity) for x in np.array_split(several, len(several) // 8192 + 1))))
    own = np.zeros((3, len(some)), np.int64)
    own[:, several] = good, low, high
    own[0, row[(start <= own[1, row]) & (end >= own[2, row])]] = 0  # an earlier row has all of it
    kind = np.repeat(np.arange(len(some)), sizes)
    later = (own[0, kind] > 0) & (ids[order] > ids[some[kind]])
    kind = kind[later]
    return tuple(np.concatenate(x) for x in zip(spread, (order[later], own[1, kind], own[2, kind], ids[some[kind]])))


def repeated_passages(docs: DataFrame, similarity: float = 0.8, bands: int = 2) -> DataFrame:
    """Passages of 50 words and more that an earlier document has too.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored.  Returns
    doc_id, ``text_hash`` (xxhash64 of the text, which tells rows with the same id
    apart), ``first_doc_id`` (the document that keeps the passage), ``start`` and
    ``end``, counted in words from 0.  Passages of a document may overlap.
    Text that only repeats within one document is left alone, and so are null,
    empty and shorter texts and rows without an id; what rows with the same id
    share with each other stays too.
    """

    def rows(batches):
        for batch in batches:
            ids, hashes, texts = batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy(), batch["text"].cast(pa.binary())
            sizes, start = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64), 0
            while start < len(ids):
                end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SECTION)))
                yield from _rows(ids[start:end], hashes[start:end], [t or b"" for t in texts[start:end].to_pylist()], bands)
                start = end

    def verified(batches):
        held = []  # rows of the last key, which may go on in the next batch
        for batch in chain(batches, [None]):
            if batch is None:
                whole = held
            elif not batch.num_rows:
                continue
            else:
                keys = batch["key"].to_numpy()
                last = int(np.searchsorted(keys, keys[-1]))
                if not last and held and held[-1]["key"][0].as_py() == keys[-1]:
                    held.append(batch)
                    continue
                whole, held = [*held, batch.slice(0, last)], [batch.slice(last)]
            if not whole:
                continue
            table = pa.Table.from_batches(whole)
            keys = table["key"].to_numpy()
            same = keys[1:] == keys[:-1]
            table = table.filter(pa.array(np.append(same, False) | np.insert(same, 0, False))) if len(keys) else table
            if not table.num_rows:
                continue
            keys, ids, hashes, places = (table[c].to_numpy() for c in ("key", "doc_id", "text_hash", "word"))
            near = np.frombuffer(b"".join(table["context"].to_pylist()), np.uint8).reshape(len(keys), -1)
            row, start, end, first = earlier_spans(keys, ids, near, similarity)
            low = places[row].astype(np.int64) + AROUND[0]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[row], hashes[row], low + start, low + end, first)], ["doc_id", "text_hash", "start", "end", "first_doc_id"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = texts.mapInArrow(rows, "key bigint, context binary, doc_id bigint, text_hash bigint, word int")
    found = found.repartition(parts, "key").sortWithinPartitions("key")
    found = found.mapInArrow(verified, "doc_id bigint, text_hash bigint, start bigint, end bigint, first_doc_id bigint")
    return found.groupBy("doc_id", "text_hash", "start", "end").agg(F.min("first_doc_id").alias("first_doc_id"))


def merged_passages(passages: DataFrame) -> DataFrame:
    """One row per document with its repeated passages joined where they touch:
    doc_id, text_hash, ``first_doc_ids`` and ``spans`` (start and end in words)."""
    span = F.struct("start", "end")
    grouped = passages.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(span)).alias("all"), F.sort_array(F.collect_set("first_doc_id")).alias("first_doc_ids"))

    def add(spans: Column, span: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joined = F.concat(F.slice(spans, F.lit(1), F.size(spans) - 1), F.array(longer))
        return F.when(span["start"] <= last["end"], joined).otherwise(F.concat(spans, F.array(span)))

    empty = F.array().cast("array<struct<start: bigint, end: bigint>>")
    return grouped.select("doc_id", "text_hash", "first_doc_ids", F.aggregate("all", empty, add).alias("spans"))


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words from start to end of each span, and without
    the white space after them."""
    raw = text.encode("utf-8")
    words = [word.start() for word in WORD.finditer(raw)] + [len(raw)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at : words[min(start, len(words) - 1)]])
        at = words[min(end, len(words) - 1)]
    return b"".join([*kept, raw[at:]]).decode("utf-8")


def remove_repeats(docs: DataFrame, similarity: float = 0.8, bands: int = 2) -> DataFrame:
    """``docs`` with each repeated passage only in its first document.

    Columns stay as they are but for ``text`` and, if there is one, ``n_chars``,
    its length.  A document of which nothing is left goes.
    """

    def texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts, spans)
        return pa.array([cut(t.as_py(), [(s["start"], s["end"]) for s in found.as_py()]) if t.is_valid else None for t, found in pairs], pa.string())

    repeats = merged_passages(repeated_passages(docs, similarity, bands))
    spans = repeats.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("spans").alias("__spans"))
    joined = docs.join(spans, (docs["doc_id"] == spans["__id"]) & (F.xxhash64(docs["text"]) == spans["__hash"]), "left")
    # Only texts that get shorter are sent to Python.
    repeating = F.col("__spans").isNotNull()
    rest = F.arrow_udf(texts, "string").asNondeterministic()(F.when(repeating, docs["text"]), F.col("__spans"))
    shorter = joined.withColumn("text", F.when(repeating, rest).otherwise(docs["text"]))
    shorter = shorter.where(F.col("__spans").isNull() | (F.trim(F.col("text")) != ""))
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.select(*docs.columns)
