"""File sources: export CSV files, the member directory, stop-list files."""

from chatlens.sources.exports import file_ingest_summary, read_messages_csv, valid_records
from chatlens.sources.members import read_members
from chatlens.sources.stop_words import read_stop_word_file
from tests.helpers import EXPORT_LINES


def test_read_messages_csv(spark, scratch):
    path = f"{scratch}/export.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(EXPORT_LINES) + "\n")
    raw = read_messages_csv(spark, path)
    try:
        row = file_ingest_summary(raw).first()
        assert (row["accepted"], row["skipped"]) == (7, 2)
        valid = valid_records(raw).collect()
        assert valid[2]["Message"] == "line one\nspark"
        assert valid[4]["Message"] == 'say "kafka"'
        assert valid[3]["Message"] == "" and valid[0]["Attachments"] == ""
    finally:
        raw.unpersist()


def test_read_members_file(spark, scratch):
    path = f"{scratch}/members.csv"
    # A made-up directory: one duplicated id and a member named NA.
    with open(path, "w", encoding="utf-8") as out:
        out.write("Member ID;Member Name;Nickname;Joined At;Roles\n"
                  "100;user_a;Nick A;2023-01-01 00:00:00;admin\n"
                  "200;user_b;;2023-02-01 00:00:00;\n"
                  "200;user_b;;2023-03-01 00:00:00;\n"
                  "300;NA;;;\n")
    rows = read_members(spark, path).collect()
    assert [r["member_id"] for r in rows] == ["100", "200", "200", "300"]
    assert rows[1]["nickname"] is None and rows[3]["member_name"] == "NA"
    assert read_members(spark, f"{scratch}/missing.csv").count() == 0


def test_read_stop_word_file(spark, scratch):
    path = f"{scratch}/stop.txt"
    with open(path, "w", encoding="utf-8") as out:
        out.write("﻿Le\nla \r\n\n  \nLA\ntélé\n")
    words = sorted(r["word"] for r in read_stop_word_file(spark, path).collect())
    # The file reader drops the byte-order mark at the start of the file.
    assert words == ["la", "le", "télé"]


def test_folder_topic_offsets_are_unique_across_publishes(spark, scratch):
    from chatlens.sources.envelopes import publish_envelopes, read_envelopes

    rows = spark.createDataFrame([(f"u{i % 3}".encode(), b"{}") for i in range(50)],
                                 "key binary, value binary")
    publish_envelopes(rows, f"{scratch}/topic", partitions=3)
    publish_envelopes(rows, f"{scratch}/topic", partitions=3)
    env = read_envelopes(spark, f"{scratch}/topic")
    assert env.count() == 100
    assert env.select("topic_partition", "topic_offset").distinct().count() == 100
    from pyspark.sql import functions as F

    per_key = env.groupBy("key").agg(F.countDistinct("topic_partition")).collect()
    assert all(r[1] == 1 for r in per_key)


def test_ingest_export_files_counts_while_publishing(spark, scratch):
    from chatlens.operators.decode import decode_messages
    from chatlens.plans.ingest import ingest_export_files
    from chatlens.sources.envelopes import read_envelopes

    path = f"{scratch}/export.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(EXPORT_LINES) + "\n")
    report = ingest_export_files(spark, path, f"{scratch}/topic", partitions=2)
    assert report == {"accepted": 7, "skipped": 2}
    users = sorted(r["UserID"] for r in decode_messages(
        read_envelopes(spark, f"{scratch}/topic"), ["UserID"]).collect())
    assert users == ["100", "100", "100", "200", "200", "200", "300"]


def test_file_reader_agrees_with_record_table(spark, scratch, data_root):
    from pyspark.sql import functions as F

    from chatlens.operators.exports import ingest_summary, valid_export_records
    from chatlens.sources.tables import read_table

    records = read_table(spark, f"{data_root}/sf0.001", "export_records")
    first = records.agg(F.min("export_id")).first()[0]
    one = records.where(F.col("export_id") == first)
    lines = [r["record"] for r in one.orderBy("record_no").collect()]
    path = f"{scratch}/export.csv"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("".join(line + "\n" for line in lines))
    raw = read_messages_csv(spark, path)
    try:
        from_file = file_ingest_summary(raw).first()
        from_table = ingest_summary(one).first()
        blank = sum(1 for line in lines[1:] if line == "")
        assert from_file["accepted"] == from_table["accepted"]
        assert from_file["skipped"] == from_table["skipped"] - blank
        table_rows = sorted(tuple(r) for r in valid_export_records(one).drop(
            "export_id", "record_no").collect())
        file_rows = sorted(tuple(r) for r in valid_records(raw).collect())
        assert file_rows == table_rows
    finally:
        raw.unpersist()
