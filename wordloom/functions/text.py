"""Column expressions for turning text into words.

All of these are built-in Spark SQL expressions (Java regular expressions
evaluated inside whole-stage code generation); none of them calls Python.

The word rules, in order:

1. A line is cut into *pieces* at every space (U+0020), CR and LF.  Nothing
   else separates: a tab or a no-break space stays inside its piece.
2. A piece is lower-cased with the locale-neutral Unicode full lower case
   (final sigma and dotted capital I included).
3. Tab, vertical tab, form feed, the ASCII digits, ``+`` and every Unicode
   punctuation character (general category P) are deleted.  Other symbols
   (``$ | < > = №``) and combining marks stay.
4. A piece that cleans down to the empty string is not a word.

Because steps 2 and 3 never create or remove a separator, the whole line can
be lower-cased and cleaned once before it is split; that gives the same
pieces at the same positions and costs one regex pass per line instead of
one per piece.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three characters that separate pieces within a line.
PIECE_SEPARATORS = "[ \r\n]"

# Characters deleted from a lower-cased piece: tab, VT, FF, ASCII digits,
# '+' and Unicode punctuation.  Space, CR and LF never reach this step.
DELETED_CHARACTERS = r"[\t\x0B\f0-9+\p{P}]"

# Cleaning applied to a stopword entry to decide whether it can ever match a
# word: the same deletion plus the separators, which a word never contains.
ENTRY_DELETED_CHARACTERS = r"[ \t\n\x0B\f\r0-9+\p{P}]"

# Line breaks inside stored files: CRLF, a lone CR or a lone LF.
LINE_BREAK = "\r\n|\r|\n"

# Byte order mark as decoded from the UTF-8 bytes EF BB BF.
BYTE_ORDER_MARK = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_pieces(text: Column | str) -> Column:
    """Array of the pieces of ``text``, empty pieces kept ('' gives [''])."""
    return F.split(_col(text), PIECE_SEPARATORS, -1)


def lower_text(text: Column | str) -> Column:
    """Locale-neutral Unicode lower case."""
    return F.lower(_col(text))


def delete_non_word_characters(text: Column | str) -> Column:
    """Delete tab, VT, FF, ASCII digits, '+' and Unicode punctuation."""
    return F.regexp_replace(_col(text), DELETED_CHARACTERS, "")


def clean_word(piece: Column | str) -> Column:
    """The word a single piece cleans to; may be ''."""
    return delete_non_word_characters(lower_text(piece))


def clean_text(text: Column | str) -> Column:
    """A whole line lower-cased and cleaned, separators untouched."""
    return delete_non_word_characters(lower_text(text))


def word_pieces(text: Column | str) -> Column:
    """Array of cleaned pieces of a line, positions preserved, empties kept."""
    return split_pieces(clean_text(text))


def words_array(text: Column | str) -> Column:
    """Array of the words of a line in order, empty results removed."""
    return F.filter(word_pieces(text), lambda w: w != F.lit(""))


def clean_entry(entry: Column | str) -> Column:
    """What a stopword entry would become if it were cleaned like a word."""
    return F.regexp_replace(F.lower(_col(entry)), ENTRY_DELETED_CHARACTERS, "")


def is_live_entry(entry: Column | str) -> Column:
    """True when a stopword entry can equal some cleaned word."""
    e = _col(entry)
    return (e != F.lit("")) & (clean_entry(e) == e)


def normalize_language(lang: Column | str) -> Column:
    """A line's language code: trimmed of spaces and lower-cased."""
    return F.lower(F.trim(_col(lang)))


def strip_byte_order_mark(text: Column | str) -> Column:
    """Drop one leading byte order mark."""
    return F.regexp_replace(_col(text), "^" + BYTE_ORDER_MARK, "")


def split_lines(text: Column | str) -> Column:
    """Lines of a decoded file: cut at CRLF, CR or LF.

    An empty text has no lines, and a final line break does not start an
    extra empty line.
    """
    parts = F.split(_col(text), LINE_BREAK, -1)
    return F.when(
        F.element_at(parts, -1) == F.lit(""),
        F.slice(parts, 1, F.size(parts) - 1),
    ).otherwise(parts)
