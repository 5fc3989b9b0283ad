"""Rankings, member handling and the monthly series."""

import os

from chatlens.operators import members, reports
from chatlens.schemas import MEMBER_SCHEMA


def word_table(spark, pairs):
    return spark.createDataFrame(pairs, "word string, count bigint")


def user_table(spark, pairs):
    return spark.createDataFrame(pairs, "UserID string, count bigint")


def member_table(spark, rows):
    return spark.createDataFrame(rows, MEMBER_SCHEMA)


def monthly_table(spark, pairs):
    return spark.createDataFrame(pairs, "Month string, count bigint")


def test_top_words_ties_break_by_word(spark):
    pairs = [(w, 5) for w in "kiwi apple fig date banana cherry grape lemon mango nut olive".split()]
    got = reports.top_words(word_table(spark, pairs + [("zzz", 9)])).collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    assert [r["word"] for r in got] == ["zzz", "apple", "banana", "cherry", "date", "fig", "grape",
                                       "kiwi", "lemon", "mango"]


def test_top_words_fewer_than_k(spark):
    assert reports.top_words(word_table(spark, [("a", 1)])).count() == 1
    assert reports.top_words(word_table(spark, [])).count() == 0


def test_current_members_latest_join_then_name(spark):
    # Made-up directory rows: repeated ids, nulls and a trailing-space id.
    rows = [("1", "b", None, "2023-01-01 00:00:00", None),
            ("1", "a", None, "2023-03-01 00:00:00", "x"),
            ("1", "c", "n", "2023-03-01 00:00:00", None),
            ("2", None, None, None, None),
            ("2", "z", None, None, None),
            ("3 ", "trailing", None, "2020-01-01", None),
            ("3", "plain", None, None, None)]
    got = {r["member_id"]: r for r in members.current_members(member_table(spark, rows)).collect()}
    assert got["1"]["member_name"] == "a" and got["1"]["roles"] == "x"
    assert got["2"]["member_name"] == "z"
    assert set(got) == {"1", "2", "3", "3 "}


def test_display_names_and_top_users(spark):
    users = user_table(spark, [("100", 3), ("200", 3), ("300", 1), (None, 2), ("400", 1)])
    # A made-up member directory.
    dir_rows = [("100", "user_a", "Nick A", "2023-01-01 00:00:00", "admin"),
                ("200", "user_b", None, "2023-02-01 00:00:00", None),
                ("200", "user_b", None, "2023-03-01 00:00:00", None),
                ("400", "NA", "  spaced", None, None)]
    m = member_table(spark, dir_rows)
    names = {r["UserID"]: r["User"] for r in members.user_display_names(users, m).collect()}
    assert names == {"100": "Nick A", "200": "user_b", "300": "300", None: None, "400": "  spaced"}
    top = [(r["rank"], r["User"], r["count"]) for r in reports.top_users(users, m).collect()]
    assert top == [(1, "Nick A", 3), (2, "user_b", 3), (3, None, 2)]
    enriched = members.enrich_users(users, m)
    assert enriched.where("UserID = '200'").count() == 2 and enriched.count() == 6
    unknown = {r["UserID"] for r in members.unknown_users(users, m).collect()}
    assert unknown == {"300"}
    dups = {r["member_id"]: r["rows"] for r in members.duplicate_members(m).collect()}
    assert dups == {"200": 2}


def test_monthly_series(spark):
    monthly = monthly_table(spark, [("2024-01", 3), ("2024-03", 2), ("2023-12", 1), (None, 7)])
    series = reports.monthly_series(monthly).orderBy("Month").collect()
    assert [(r["Month"], r["count"]) for r in series] == [
        ("01", 3), ("02", 0), ("03", 2)] + [(f"{m:02d}", 0) for m in range(4, 13)]
    chosen = reports.monthly_series(monthly, "1999").collect()
    assert len(chosen) == 12 and all(r["count"] == 0 for r in chosen)
    every = reports.monthly_series_all_years(monthly).collect()
    assert len(every) == 24 and sum(r["count"] for r in every) == 6
    only_null = monthly_table(spark, [(None, 4)])
    assert reports.monthly_series(only_null).count() == 0
    assert reports.latest_year(only_null).count() == 0
