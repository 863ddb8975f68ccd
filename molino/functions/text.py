"""Column expressions for cleaning and tokenising text lines.

Cleaning follows the word count this library reproduces: lower-case the line,
then delete (never replace by a space) every character outside the kept set.
In ``ascii`` mode the kept set is ASCII letters, ASCII digits, underscore and
whitespace, so accented letters vanish (``señor`` becomes ``seor``).  In
``unicode`` mode letters, marks and digits of every script are kept.

Whitespace is always the six characters space, tab, LF, VT, FF and CR; a
no-break space is not whitespace and is deleted, which joins the words on
either side of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six whitespace characters as a Java regex character-class body.
WHITESPACE_CLASS = " \\t\\n\\x0B\\f\\r"

# Characters deleted by cleaning, per mode (Java regex, applied after lower()).
_DELETE_PATTERN = {
    "ascii": f"[^A-Za-z0-9_{WHITESPACE_CLASS}]",
    "unicode": f"[^\\p{{L}}\\p{{M}}\\p{{N}}_{WHITESPACE_CLASS}]",
}

_WORD_RUN = f"[^{WHITESPACE_CLASS}]+"
_BLANK_LINE = f"\\A[{WHITESPACE_CLASS}\\uFEFF]*\\z"
BOM = "\ufeff"


def _check_mode(charset: str) -> str:
    if charset not in _DELETE_PATTERN:
        raise ValueError(f"charset must be 'ascii' or 'unicode', not {charset!r}")
    return charset


def normalize(value: Column, charset: str = "ascii") -> Column:
    """Lower-case ``value`` and delete punctuation and, in ascii mode, non-ASCII letters.

    NULL stays NULL.  The result is idempotent: cleaning twice changes nothing.
    """
    return F.regexp_replace(F.lower(value), _DELETE_PATTERN[_check_mode(charset)], "")


def letters_only(value: Column) -> Column:
    """Lower-case ``value`` and delete everything but letters and marks of every script and whitespace."""
    return F.regexp_replace(F.lower(value), f"[^\\p{{L}}\\p{{M}}{WHITESPACE_CLASS}]", "")


def split_words(cleaned: Column) -> Column:
    """The words of an already cleaned line: its maximal runs of non-whitespace.

    This equals splitting on whitespace runs and dropping empty pieces, but
    stays in generated code together with the explode and the partial count
    (a lambda filter over the split would not).  Returns ``array<string>``;
    NULL input gives NULL.
    """
    return F.regexp_extract_all(cleaned, F.lit(_WORD_RUN), 0)


def tokenize(value: Column, charset: str = "ascii") -> Column:
    """The word list of a raw line: ``split_words(normalize(value))``."""
    return split_words(normalize(value, charset))


def ascii_fold(token: Column) -> Column:
    """Delete every character of a token other than ASCII letters, digits and underscore."""
    return F.regexp_replace(token, "[^A-Za-z0-9_]", "")


def strip_bom(value: Column) -> Column:
    """Remove one U+FEFF byte-order mark at the very start of a value."""
    return F.regexp_replace(value, "\\A\\uFEFF", "")


def is_blank(value: Column) -> Column:
    """True when ``value`` is empty or holds only whitespace or U+FEFF; NULL for NULL."""
    return value.rlike(_BLANK_LINE)


def code_points(value: Column) -> Column:
    """Length in Unicode code points; a NULL value has length 0."""
    return F.coalesce(F.char_length(value), F.lit(0)).cast("int")


def trim_edges(value: Column) -> Column:
    """Strip spaces, tabs and U+FEFF from both ends of a value."""
    return F.trim(value, F.lit(" \t" + BOM))


def file_stem(path: Column) -> Column:
    """Output-name stem of a path: the file name after the last '/', cut before its first dot.

    ``/in/book.v2.txt`` gives ``book``; ``/in/.hidden`` gives the empty string.
    """
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1)
