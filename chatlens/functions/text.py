"""Tokenizer and stop-list cleaning as Spark column expressions.

Word rules:

* every ASCII apostrophe (U+0027) becomes a space, so elisions split
  (``l'école`` gives two pieces);
* the text splits at runs of the six ASCII white-space characters
  (space, tab, LF, VT, FF, CR);
* each piece loses every character other than ``A-Za-z0-9_`` and is lowercased.
  Everything else is deleted rather than separating: ``peut-être`` gives
  ``peuttre``, ``très`` gives ``trs``, ``c’est`` (U+2019) gives ``cest``;
* empty results are dropped.

The deletion happens once on the whole text before the split.  That gives the
same words as cleaning each piece after the split (deleting a character never
creates or removes white space) at a fraction of the cost, and keeps the work in
a few whole-stage-generated string expressions.

With ``unicode=True`` a piece keeps every Unicode letter, mark and number and
the underscore (Java's ``\\p{L}``, ``\\p{M}``, ``\\p{N}``), so accented words
survive.  Spelling is not normalized: composed and decomposed forms stay
distinct words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate words: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = " \\t\\n\\x0B\\f\\r"
SPLIT_PATTERN = f"[{WHITESPACE_CLASS}]+"
ASCII_DELETE_PATTERN = f"[^A-Za-z0-9_{WHITESPACE_CLASS}]+"
UNICODE_DELETE_PATTERN = f"[^\\p{{L}}\\p{{M}}\\p{{N}}_{WHITESPACE_CLASS}]+"
# Characters a cleaned ASCII token can hold.
PLAIN_TOKEN_PATTERN = "^[a-z0-9_]*\\z"


def split_elisions(text: Column) -> Column:
    """Turn each ASCII apostrophe into a space."""
    return F.translate(text, "'", " ")


def strip_non_word(text: Column, unicode: bool = False) -> Column:
    """Delete every character that is neither a word character nor ASCII white space."""
    return F.regexp_replace(text, UNICODE_DELETE_PATTERN if unicode else ASCII_DELETE_PATTERN, "")


def lowercase_token(text: Column) -> Column:
    """Lowercase with the locale-independent Unicode full mapping, final sigmas included."""
    return F.lower(text)


def clean_text(text: Column, unicode: bool = False) -> Column:
    """Apostrophes to spaces, delete non-word characters, lowercase."""
    return lowercase_token(strip_non_word(split_elisions(text), unicode))


def token_array(text: Column, unicode: bool = False) -> Column:
    """The non-empty cleaned words of ``text`` as an array, in text order.

    A null or empty text gives an empty array.
    """
    pieces = F.split(clean_text(F.coalesce(text, F.lit("")), unicode), SPLIT_PATTERN)
    return F.filter(pieces, lambda w: w != "")


def sorted_tokens(text: Column, unicode: bool = False) -> Column:
    """The cleaned words of ``text``, sorted (input for :func:`count_runs`)."""
    return F.array_sort(token_array(text, unicode))


def count_runs(words: Column) -> Column:
    """Collapse a sorted word array into ``array<struct<word string, n bigint>>``.

    Each run of equal words becomes one entry with its length, so counting
    the words of one message stays inside the row: no shuffle, and O(n log n)
    per text even for very long messages.  ``words`` must be a column reference
    (materialize :func:`sorted_tokens` first); an expression would be
    recomputed for every element the lambdas touch.
    """
    size = F.size(words)
    positions = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(
        F.array().cast("array<int>"))
    # 1-based positions where a run of equal words starts, and where it ends.
    run_starts = F.filter(
        positions,
        lambda i: (i == 1) | (F.element_at(words, i) != F.element_at(words, F.greatest(i - 1, F.lit(1)))))
    run_ends = F.filter(
        positions,
        lambda i: (i == size) | (F.element_at(words, i) != F.element_at(words, F.least(i + 1, size))))
    return F.zip_with(
        run_starts, run_ends,
        lambda first, last: F.struct(
            F.element_at(words, first).alias("word"), (last - first + 1).cast("bigint").alias("n")))


def trim_controls(line: Column) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020.

    This is Java's ``String.trim``: spaces, tabs, CR and other control
    characters go; a byte-order mark or a no-break space stays.
    """
    return F.regexp_replace(line, "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


def clean_stop_word(line: Column) -> Column:
    """A stop-list line as an entry: trimmed of controls and lowercased, nothing else."""
    return lowercase_token(trim_controls(line))


def is_plain_token(word: Column) -> Column:
    """True when ``word`` consists only of ``a-z``, ``0-9`` and ``_``."""
    return word.rlike(PLAIN_TOKEN_PATTERN)
