"""Words of a text as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The six ASCII white-space characters separate words.
WHITE_SPACE = r"[ \t-\r]+"


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of every word in lower case, in order."""
    return F.transform(words(F.lower(text)), lambda word: F.xxhash64(word))


def with_value(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)``, where ``value`` is computed once however often the function's lambdas use it."""
    return F.transform(F.array(value), function)[0]
