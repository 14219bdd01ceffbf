"""Column expressions for the two tokenizers of the word report.

Two different notions of a "word" coexist on purpose:

* **words** (line and word totals) are maximal runs of ASCII letters, digits
  and apostrophes, or maximal runs of CJK unified ideographs; an ASCII run glued
  to a CJK run gives two words and case is kept.
* **terms** (frequency tables) come from replacing every other non-whitespace
  character with a space, lowercasing and splitting at ASCII whitespace, so an
  ASCII run glued to a CJK run stays one term.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a run of ASCII letters, digits and apostrophes, or a run of CJK ideographs.
WORD_PATTERN = r"[A-Za-z0-9']+|[\u4e00-\u9fff]+"

# Characters the term cleaner turns into a space: all but ASCII letters, digits,
# apostrophe, CJK ideographs and ASCII whitespace.
NON_TERM_CHAR = r"[^\u4e00-\u9fffA-Za-z0-9'\s]"

# A term after cleaning is a maximal run of the kept non-space characters.
TERM_PATTERN = r"[A-Za-z0-9'\u4e00-\u9fff]+"

# Java's \s is ASCII whitespace: space, tab, LF, VT, FF and CR.
ASCII_WHITESPACE_RUN = r"\s+"

# Token edges stripped by the normalizer: anything that is not a lowercase ASCII letter or digit.
NON_ALNUM_EDGES = r"^[^a-z0-9]+|[^a-z0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(value: Column | str) -> Column:
    """Replace every non-term character with one space, then lowercase.

    Replacing before lowercasing matters: some non-ASCII letters lowercase to
    ASCII ones (the Kelvin sign, dotted capital I), which must still split.
    The result keeps the length of the input in code points.
    """
    return F.lower(F.regexp_replace(_col(value), NON_TERM_CHAR, " "))


def split_clean(line: Column | str) -> Column:
    """Split a cleaned line at runs of ASCII whitespace, dropping empty pieces."""
    pieces = F.split(_col(line), ASCII_WHITESPACE_RUN)
    return F.filter(pieces, lambda p: F.length(p) > 0)


def term_array(value: Column | str) -> Column:
    """All terms of a raw line, in order, in one regex pass.

    Extracting maximal runs of term characters from the raw text and then
    lowercasing each run equals cleaning, lowercasing and splitting: every
    character outside a run would have become (or already was) whitespace.
    """
    runs = F.regexp_extract_all(_col(value), F.lit(TERM_PATTERN), 0)
    return F.transform(runs, F.lower)


def word_array(value: Column | str) -> Column:
    """All words of a raw line, in order, case kept."""
    return F.regexp_extract_all(_col(value), F.lit(WORD_PATTERN), 0)


def word_count(value: Column | str) -> Column:
    """Number of words of a line; 0 for null."""
    return F.coalesce(F.regexp_count(_col(value), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def term_count(value: Column | str) -> Column:
    """Number of terms of a line; 0 for null."""
    return F.coalesce(F.regexp_count(_col(value), F.lit(TERM_PATTERN)), F.lit(0)).cast("long")


def strip_token_edges(lowered: Column | str) -> Column:
    """Remove leading and trailing characters that are not [a-z0-9]."""
    return F.regexp_replace(_col(lowered), NON_ALNUM_EDGES, "")
