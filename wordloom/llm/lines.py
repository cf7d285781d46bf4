"""Lines that repeat across documents, such as menus, notices and licences.

Which documents have a line is looked up in arrays rather than by joining lines.
Lines are known by a 128-bit hash, and the hashes are dealt out to shards.  In
each shard a minimal perfect hash gives every distinct line its own place in
compact arrays: a fingerprint, the number of documents and the first of them.

The documents' hashes reach the shards packed, one row for each shard and batch
of documents, so a line that half of all documents have makes no shard's task
longer in rows, and a task only ever holds the distinct lines of one shard.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
HASH = np.dtype([("low", "<u8"), ("high", "<u8")])
#: Slots for each key on a level of the perfect hash; more slots make fewer levels.
SLOTS_PER_KEY = 2


def line_hashes(text: str, min_chars: int) -> list[bytes]:
    """A hash of each line, without white space at its ends and the case of A-Z;
    empty for lines of fewer than ``min_chars`` code points."""
    keys = [line.strip(SPACE) for line in text.split("\n")]
    return [hashlib.blake2b(k.encode("utf-8").lower(), digest_size=16).digest() if len(k) >= min_chars else b"" for k in keys]


class PerfectHash:
    """Numbers from 0 to n - 1 for n distinct hashes.

    On every level, a key alone in its slot takes it; the others go on to the
    next level.  A key's number is the count of taken slots before its own."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        self.size = 0
        while len(keys):
            count = SLOTS_PER_KEY * len(keys) + 1
            slots = self._slots(keys, len(self.levels), count)
            taken = np.bincount(slots, minlength=-(-count // 64) * 64) == 1
            bits = np.packbits(taken, bitorder="little").view(np.uint64)
            before = self.size + np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))
            self.levels.append((count, bits, before))
            self.size = int(before[-1])
            keys = keys[~taken[slots]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, count: int) -> np.ndarray:
        mixed = keys["low"] + keys["high"] * np.uint64(2 * level + 1)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(count)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; other keys get any number, or -1."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (count, bits, before) in enumerate(self.levels):
            slots = self._slots(keys[left], level, count)
            words, bit = bits[slots >> 6], np.uint64(1) << (slots & 63).astype(np.uint64)
            taken = words & bit > 0
            found[left[taken]] = (before[slots >> 6] + np.bitwise_count(words & (bit - np.uint64(1))))[taken]
            left = left[~taken]
        return found


class LineArrays:
    """Fingerprint, documents and first document of every distinct line of a shard."""

    def __init__(self, keys: np.ndarray, documents: np.ndarray, first: np.ndarray):
        self.place = PerfectHash(keys)
        at = self.place(keys)
        self.fingerprint, self.documents, self.first = (np.empty(len(keys), t) for t in (np.uint32, np.uint32, np.int64))
        self.fingerprint[at], self.documents[at], self.first[at] = keys["high"] >> np.uint64(32), np.minimum(documents, 0xFFFFFFFF), first

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many documents have each line, and the smallest id among them; 0 for unknown lines."""
        if not self.place.size:
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        at = self.place(keys)
        known = (at >= 0) & (self.fingerprint[at] == keys["high"] >> np.uint64(32))
        return np.where(known, self.documents[at], 0), self.first[at]


def _merged(keys: np.ndarray, documents: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums and smallest ids of equal keys."""
    order = np.lexsort((keys["low"], keys["high"]))
    keys, documents, first = keys[order], documents[order], first[order]
    heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)])
    if not len(heads):
        return keys, documents, first
    return keys[heads], np.add.reduceat(documents, heads), np.minimum.reduceat(first, heads)


def repeated_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2, shards: int | None = None) -> DataFrame:
    """Lines that an earlier document has too: ``doc_id`` and ``line``, the
    line's hash, once for each document that must drop it.

    ``docs`` has ``doc_id`` and ``text``.  A line counts from ``min_chars`` code
    points on and repeats if ``min_documents`` rows have it; the smallest doc_id
    keeps it.  Rows that repeat an id keep the same lines.  Rows without an id
    are left alone, null texts have no lines.  ``shards`` (default: the session's
    shuffle partitions) bounds a task's memory: it holds the distinct lines of one.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                lines = set(line_hashes(text.as_py() or "", min_chars)) - {b""}
                found += lines
                ids += [doc_id] * len(lines)
            keys, ids = np.frombuffer(b"".join(found), HASH), np.array(ids, np.int64)
            shard = (keys["low"] % np.uint64(shards)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            some, starts = np.unique(shard[order], return_index=True)
            parts = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some), pa.array([keys[p].tobytes() for p in parts], pa.binary()), pa.array([ids[p].tobytes() for p in parts], pa.binary())],
                ["shard", "lines", "ids"],
            )

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _by_shard(batches):
            held, waiting, size = _merged(np.zeros(0, HASH), np.zeros(0, np.int64), np.zeros(0, np.int64)), [], 0
            for row in rows:
                keys = np.frombuffer(row["lines"], HASH)
                waiting.append((keys, np.ones(len(keys), np.int64), np.frombuffer(row["ids"], np.int64)))
                size += len(keys)
                if size > max(1 << 16, len(held[0])):  # merge when the new rows outnumber the held ones
                    held, waiting, size = _merged(*(np.concatenate(x) for x in zip(held, *waiting))), [], 0
            held = _merged(*(np.concatenate(x) for x in zip(held, *waiting)))
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([pickle.dumps(LineArrays(*held))], pa.binary())], ["shard", "arrays"])

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_shard(batches):
            known = pickle.loads(next(rows)["arrays"])
            for row in rows:
                keys, ids = np.frombuffer(row["lines"], HASH), np.frombuffer(row["ids"], np.int64)
                documents, first = known.look_up(keys)
                drop = (documents >= min_documents) & (ids != first)
                lines = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), int(drop.sum()), [None, pa.py_buffer(keys[drop].tobytes())])
                yield pa.RecordBatch.from_arrays([pa.array(ids[drop]), lines.cast(pa.binary())], ["doc_id", "line"])

    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), "text")
    rows = rows.mapInArrow(packed, "shard int, lines binary, ids binary").checkpoint()
    built = rows.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(arrays, "shard int, arrays binary")
    both = built.select("shard", "arrays", F.lit(None).cast("binary").alias("lines"), F.lit(None).cast("binary").alias("ids")).unionByName(
        rows.withColumn("arrays", F.lit(None).cast("binary"))
    )
    sorted_rows = both.repartition(shards, "shard").sortWithinPartitions("shard", F.col("arrays").isNull())
    return sorted_rows.mapInArrow(probed, "doc_id bigint, line binary")


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    """The rows of each shard, of batches that are sorted by it."""
    rows = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
    return groupby(rows, key=lambda row: row["shard"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2, shards: int | None = None) -> DataFrame:
    """``docs`` with each repeated line only in its first document.

    Other columns stay as they are.  Two are added, or replaced if they exist:
    ``n_lines`` of the text as it was (a null or empty one has one empty line)
    and ``n_dropped``.  ``text`` is
    never null; it is empty if every line goes.
    """
    repeats = repeated_lines(docs, min_chars, min_documents, shards)
    repeats = repeats.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_list("line").alias("__lines"))

    def kept(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, repeated.to_pylist()):
            text, drop = text.as_py() or "", set(found or ())
            lines = left = text.split("\n")
            if drop:
                left = [line for line, key in zip(lines, line_hashes(text, min_chars)) if key not in drop]
            out.append(("\n".join(left), len(lines), len(lines) - len(left)))
        text, before, dropped = zip(*out) if out else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(text, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    function = F.arrow_udf(kept, "text string, n_lines bigint, n_dropped bigint").asNondeterministic()
    done = docs.join(repeats, docs["doc_id"] == repeats["__id"], "left").withColumn("__kept", function(docs["text"], F.col("__lines")))
    columns = [F.col("__kept.text") if c == "text" else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return done.select(*columns, "__kept.n_lines", "__kept.n_dropped")
