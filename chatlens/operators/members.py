"""Member directory clean-up, joins with the author counts and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.events import month_key, parse_event_time
from chatlens.functions.names import display_name, zero_fill
from chatlens.schemas import MEMBER_SCHEMA

MEMBER_COLUMNS = MEMBER_SCHEMA.names


def current_members(members: DataFrame) -> DataFrame:
    """One row per ``member_id`` (compared exactly): the latest join.

    Among an id's rows the greatest ``joined_at`` wins (as text, nulls last),
    then the least ``member_name``, then the least ``nickname`` (nulls last).

    Two aggregations, so that an id with a very large number of rows is reduced
    map-side: the least row of each join time, then the latest of these.
    """
    least = members.groupBy("member_id", "joined_at").agg(F.min(F.struct(
        F.col("member_name").isNull().alias("_no_name"), "member_name",
        F.col("nickname").isNull().alias("_no_nick"), "nickname",
        F.col("roles").isNull().alias("_no_roles"), "roles")).alias("_row"))
    latest = least.groupBy("member_id").agg(F.max(F.struct("joined_at", "_row")).alias("_latest"))
    return latest.select("member_id", "_latest.joined_at", "_latest._row.*").select(*MEMBER_COLUMNS)


def duplicate_members(members: DataFrame) -> DataFrame:
    """Member ids on more than one directory row, with their number of rows."""
    return (members.groupBy("member_id").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def enrich_users(user_stats: DataFrame, members: DataFrame) -> DataFrame:
    """Left join of the author counts with every directory row of the same id.

    Ids match exactly (no trimming or case folding); a user with k rows appears
    k times, a user without any, and the null id, once with null member columns.
    """
    m = members.select(*MEMBER_COLUMNS)
    return (user_stats.join(m, user_stats["UserID"] == m["member_id"], "left")
            .select("UserID", "count", *MEMBER_COLUMNS))


def user_display_names(user_stats: DataFrame, members: DataFrame) -> DataFrame:
    """Each author's count with a display name: nickname, else member name, else the id."""
    current = current_members(members)
    joined = user_stats.join(current, user_stats["UserID"] == current["member_id"], "left")
    return joined.select("UserID", "count",
                         display_name(F.col("nickname"), F.col("member_name"),
                                      F.col("UserID")).alias("User"))


def unknown_users(user_stats: DataFrame, members: DataFrame) -> DataFrame:
    """Posting users with no directory row, whose reports fall back to the raw id."""
    ids = members.select(F.col("member_id"))
    return (user_stats.where(F.col("UserID").isNotNull())
            .join(ids, user_stats["UserID"] == ids["member_id"], "left_anti")
            .select("UserID", "count"))


def membership_messages(messages: DataFrame, members: DataFrame) -> DataFrame:
    """How many messages each member wrote in each of their memberships.

    A membership lasts from one ``joined_at`` of a member to the next.  Messages
    from before the first one form a further row, with ``joined`` null.  Ids
    match exactly; messages without a ``Date`` or a directory row are left out.

    Each message finds its membership in its author's few joins, without a join
    on ranges, and is counted before the next shuffle.  Adaptive execution splits
    the messages of a very busy author.
    """
    joins = members.groupBy("member_id").agg(F.sort_array(F.collect_set(parse_event_time(F.col("joined_at")))).alias("joins"))
    written = messages.where(F.col("Date").isNotNull()).select("UserID", "Date")
    number = F.size(F.filter("joins", lambda joined: joined <= F.col("Date")))
    counted = (written.join(joins, written["UserID"] == joins["member_id"])
               .groupBy("member_id", number.alias("number")).agg(F.count(F.lit(1)).alias("messages")))
    # Number 0 is the time before the first join.
    spans = joins.select("member_id", F.explode(F.sequence(F.lit(0), F.size("joins"))).alias("number"), "joins").select(
        "member_id", "number", F.get("joins", F.col("number") - 1).alias("joined"), F.get("joins", F.col("number")).alias("rejoined"))
    return (spans.join(counted, ["member_id", "number"], "left").where("number > 0 OR messages > 0")
            .select("member_id", "joined", "rejoined", zero_fill(F.col("messages")).alias("messages")))


def member_activity(messages: DataFrame, members: DataFrame) -> DataFrame:
    """How much every member wrote and when, those who never posted included.

    Messages are counted by author and month first, so a busy author is reduced
    before the shuffle and no set of months is gathered.
    """
    monthly = messages.groupBy("UserID", month_key(F.col("Date")).alias("_month")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("Date").alias("_first"), F.max("Date").alias("_last"))
    authors = monthly.groupBy("UserID").agg(
        F.sum("_n").alias("messages"), F.count("_month").alias("active_months"),
        F.min("_first").alias("first_message"), F.max("_last").alias("last_message"))
    current = current_members(members)
    return (current.join(authors, current["member_id"] == authors["UserID"], "left")
            .select("member_id",
                    display_name(F.col("nickname"), F.col("member_name"), F.col("member_id")).alias("User"),
                    zero_fill(F.col("messages")).alias("messages"),
                    zero_fill(F.col("active_months")).alias("active_months"),
                    "first_message", "last_message"))
