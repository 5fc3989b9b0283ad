"""Quality rules that clean line by line before they judge a document.

Lines that look like navigation, decoration or shouting, notices of copyright
or licence, and repeated lines, are removed.  A document that loses too much text that way is rejected, as is
one that is very short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.text_words import with_value, words

WORD = r"[^ \t-\r]+"
SYMBOL = "[#*$%&|<>]"
SENTENCE_MARK = "[.,;:!?…]"
#: What notices of copyright and licence say; a longer line is prose that mentions them.
NOTICE = (r"(?i)\ball rights reserved\b|^\W*(copyright|\(c\))\W*(\(c\)\W*)?\d{4}\b|^\s*(copyright\s*)?©"
          r"|\b(licen[sc]ed|released|distributed|available) under\b.*\b(licen[sc]e|CC0|CC[ -]BY|L?GPL|MIT|Apache|BSD)\b")
MOST_NOTICE_WORDS = 30
#: Words in a window that must not occur twice.
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: A document is rejected when its good lines hold a smaller share of its characters.
LEAST_KEPT_PERCENT = 50


def is_good_line(line: Column) -> Column:
    """Whether a line reads like prose.

    It has words and a sentence mark, at most one symbol in ten words, as menus
    and tables have, and at most one double exclamation mark in three.  It is no
    notice of copyright or licence.
    """
    n_words = F.regexp_count(line, F.lit(WORD))
    return ((n_words > 0) & line.rlike(SENTENCE_MARK)
            & (10 * F.regexp_count(line, F.lit(SYMBOL)) <= n_words)
            & (3 * F.regexp_count(line, F.lit("!!")) <= n_words)
            & ~((n_words <= MOST_NOTICE_WORDS) & line.rlike(NOTICE)))


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a window of eight that occurs at least twice; ``hashes`` has one entry per word."""
    def covered(places: Column) -> Column:
        gaps = F.zip_with(places, F.slice(places, F.lit(2), F.size(places)), lambda here, after: F.least(F.lit(WINDOW), after - here))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + F.coalesce(gap, F.lit(WINDOW)))

    def found_twice(ordered: Column) -> Column:
        def same(place: Column, other: Column) -> Column:
            return F.coalesce(F.get(ordered, place)["window"] == F.get(ordered, other)["window"], F.lit(False))
        repeated = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda place: same(place, place - 1) | same(place, place + 1))
        return F.sort_array(F.transform(repeated, lambda place: F.get(ordered, place)["place"]))

    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda window, place: F.struct(window.alias("window"), place.alias("place"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            with_value(with_value(ordered, found_twice), covered))

    def windows_of(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1), lambda first: F.xxhash64(F.slice(hashes, first, WINDOW)))

    return with_value(hashes, lambda hashes: F.when(F.size(hashes) <= WINDOW, 0).otherwise(with_value(windows_of(hashes), count)))


def with_quality_rules(documents: DataFrame) -> DataFrame:
    """Documents with counts, ``clean_text``, ``base_failed`` and ``kept``; columns of these names are replaced.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` describe the whole text.  ``clean_text`` has the good
    lines, each once.  A null or empty text has no words and fails.  Repeated
    rows stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    tokens = words(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    good = F.filter(F.array_distinct(lines), is_good_line)
    counted = documents.withColumns({
        "n_words": F.size(tokens).cast("long"),
        "word_chars": F.length(F.array_join(tokens, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_words(F.transform(tokens, lambda word: F.xxhash64(word))).cast("long"),
        "clean_text": F.array_join(good, "\n"),
    })
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (100 * F.length("clean_text") >= LEAST_KEPT_PERCENT * F.length(text)))
