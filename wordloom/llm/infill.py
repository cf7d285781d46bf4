"""Fill-in-the-middle training texts.

A text is cut in three, and the middle goes to the end behind a marker, so that
a model learns to fill gaps.  Two layouts are made, with the markers ``<P>``,
``<S>`` and ``<M>``:

    psm   <P>prefix<S>suffix<M>middle
    spm   <S>suffix<P>prefix<M>middle

Cuts fall between lines or between any two characters.  Lines are found in the
text's bytes and characters are counted in code points, so one has to be turned
into the other.  :class:`WideCharacters` does that with an index of the
exceptions: where the multibyte characters stand and how many bytes they have
beyond the first.  Between them, code points and bytes differ by a constant.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULT = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
HEX_DIGITS = 8


class WideCharacters:
    """The multibyte characters of a UTF-8 text: their positions and the bytes they add."""

    def __init__(self, data: np.ndarray):
        self.bytes_at = np.flatnonzero(data >= 0xC0)
        first = data[self.bytes_at]
        self.excess = np.concatenate(([0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))))
        self.chars_at = self.bytes_at - self.excess[:-1]

    def to_bytes(self, chars):
        """Byte offsets of the cuts after so many code points."""
        return chars + self.excess[np.searchsorted(self.chars_at, chars)]

    def to_chars(self, offsets):
        """Code points before byte offsets, which lie between characters."""
        return offsets - self.excess[np.searchsorted(self.bytes_at, offsets)]


def _rearranged(raw: bytes, one: int, other: int, plain: bool, suffix_first: bool, lines: bool) -> tuple:
    """``RESULT`` of one text and its four draws; the output as bytes."""
    data = np.frombuffer(raw, np.uint8)
    wide = WideCharacters(data)
    if lines:
        ends = np.flatnonzero(data == 10) + 1
        if len(data) and data[-1] != 10:
            ends = np.append(ends, len(data))
        ends = np.concatenate(([0], ends))
        n = len(ends) - 1
    else:
        n = int(wide.to_chars(len(data)))
    if plain or not raw or any(mark.encode() in raw for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, raw
    units = np.sort([one % (n + 1), other % (n + 1)])
    start, end = ends[units] if lines else wide.to_bytes(units)
    before, middle = wide.to_chars(start), wide.to_chars(end) - wide.to_chars(start)
    prefix, suffix = PREFIX.encode() + raw[:start], SUFFIX.encode() + raw[end:]
    parts = (suffix, prefix) if suffix_first else (prefix, suffix)
    return n, "spm" if suffix_first else "psm", before, middle, b"".join([*parts, MIDDLE.encode(), raw[start:end]])


def fill_in_middle(
    text: Column, key: Column, seed: int, percent: int = 100, suffix_first_percent: int = 50, lines: bool = True
) -> Column:
    """``text`` rearranged for filling in its middle, as a struct: ``n`` (its
    lines, or its code points if ``lines`` is off), ``form`` (plain, psm or spm),
    ``prefix_chars`` and ``middle_chars`` (code points; null if plain) and ``output``.

    Both cuts and the form depend on ``seed`` and ``key`` alone, so a rerun
    gives the same texts; rows that repeat a key are cut by the same draws, and
    a null key counts as an empty one.  ``percent`` of the texts are rearranged,
    ``suffix_first_percent`` of those as spm.  The others stay plain, and so do
    null texts (as empty ones), empty texts and texts that hold a marker.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    one, other, rearrange, order = (
        F.conv(F.substring(digest, 1 + i * HEX_DIGITS, HEX_DIGITS), 16, 10).cast("bigint") for i in range(4)
    )

    def rearranged(texts: pa.Array, ones: pa.Array, others: pa.Array, plain: pa.Array, suffix_first: pa.Array) -> pa.Array:
        draws = zip(texts, ones.to_pylist(), others.to_pylist(), plain.to_pylist(), suffix_first.to_pylist())
        rows = [_rearranged((t.as_py() or "").encode("utf-8"), *row, lines) for t, *row in draws]
        n, form, before, middle, output = zip(*rows) if rows else [[]] * 5
        whole = [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(before, pa.int64()), pa.array(middle, pa.int64())]
        return pa.StructArray.from_arrays([*whole, pa.array(output, pa.binary()).cast(pa.string())], ["n", "form", "prefix_chars", "middle_chars", "output"])

    function = F.arrow_udf(rearranged, RESULT).asNondeterministic()  # so that Spark runs it once for all fields
    return function(text, one, other, rearrange % 100 >= percent, order % 100 < suffix_first_percent)


def restore(output: Column, form: Column) -> Column:
    """The text that was rearranged, from the output and its form."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    part = [F.get(parts, F.lit(i)) for i in range(4)]
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
