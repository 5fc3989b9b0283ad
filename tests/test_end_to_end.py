"""The sample export through validation, encoding, decoding and the three counts."""

from chatlens.operators import counts, exports, reports, words
from chatlens.operators.decode import decode_envelopes
from chatlens.sources.stop_words import load_stop_words
from tests.helpers import as_dict, export_records, stop_lines

from pyspark.sql import functions as F


def test_ingest_summary(spark):
    row = exports.ingest_summary(export_records(spark)).first()
    assert (row["accepted"], row["skipped"]) == (7, 2)


def test_malformed_records_keep_text(spark):
    bad = exports.malformed_export_records(export_records(spark)).orderBy("record_no").collect()
    assert [(r["record_no"], r["n_fields"]) for r in bad] == [(6, 5), (7, 8)]


def test_encode_then_decode_gives_the_counts(spark):
    records = export_records(spark)
    envelopes = exports.export_envelopes(records).select(
        F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("topic_offset"),
        F.current_timestamp().alias("broker_ts"), "key", "value")
    messages = decode_envelopes(envelopes)
    stops = load_stop_words(stop_lines(spark))
    assert as_dict(words.word_counts(messages, stops), "word") == {
        "spark": 5, "kafka": 2, "cole": 1, "line": 1, "one": 1, "say": 1, "trs": 1}
    assert as_dict(counts.monthly_counts(messages), "Month") == {
        "2023-12": 1, "2024-01": 3, "2024-03": 2, None: 1}
    assert as_dict(counts.user_stats(messages), "UserID") == {"100": 3, "200": 3, "300": 1}
    monthly = counts.monthly_counts(messages)
    assert sorted(r[0] for r in reports.available_years(monthly).collect()) == ["2023", "2024"]
    assert reports.latest_year(monthly).first()[0] == "2024"


def test_decode_exports_matches_decode_of_envelopes(spark):
    records = export_records(spark)
    direct = exports.decode_exports(records).drop("export_id", "record_no")
    envelopes = exports.export_envelopes(records).select(
        F.lit(0).alias("topic_partition"), F.lit(0).cast("bigint").alias("topic_offset"),
        F.current_timestamp().alias("broker_ts"), "key", "value")
    round_trip = decode_envelopes(envelopes).drop("topic_partition", "topic_offset")
    assert sorted(map(tuple, direct.collect()), key=str) == \
        sorted(map(tuple, round_trip.collect()), key=str)


def test_header_pasted_mid_file_is_accepted(spark):
    lines = ["date,channel,serverid,servername,userid,message,attachments",
             "2024-01-01,a,1,d,5,hi,",
             "Date,Channel,ServerID,ServerName,UserID,Message,Attachments",
             ""]
    valid = exports.valid_export_records(export_records(spark, lines)).collect()
    assert [r["record_no"] for r in valid] == [1, 2]
    assert exports.ingest_summary(export_records(spark, lines)).first()["skipped"] == 1
