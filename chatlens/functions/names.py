"""Null handling for the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_name(nickname: Column, member_name: Column, user_id: Column) -> Column:
    """The nickname, else the member name, else the raw user id; values as they are."""
    return F.coalesce(nickname, member_name, user_id)


def zero_fill(count: Column) -> Column:
    """A missing count is zero."""
    return F.coalesce(count, F.lit(0).cast("bigint"))
