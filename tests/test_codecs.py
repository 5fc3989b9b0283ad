"""JSON payloads, event-time parsing and CSV record splitting."""

import csv
import datetime as dt
import io
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatlens.functions.csv_fields import split_record
from chatlens.functions.events import month_key, parse_event_time
from chatlens.functions.json_codec import encode_message, message_object, parse_payload, payload_problem, typed_fields
from chatlens.schemas import MESSAGE_FIELDS

UTC = dt.timezone.utc


def parse_dates(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return df.select(parse_event_time(F.col("t")).alias("d"),
                     month_key(parse_event_time(F.col("t"))).alias("m")).collect()


def test_date_forms(spark):
    rows = parse_dates(spark, [
        "2024-01-31 23:30:00", "2024-01-31", "2024-01-31T23:30:00.123-02:00",
        "2024-01-31T23:30:00Z", "31/01/2024 23:30", "", None, "2024-01-31  23:30:00",
        "2024-02-30", "2024-01-31T23:30:00+14:00", "2024-01-31 23:30:00.5"])
    months = [r["m"] for r in rows]
    assert months == ["2024-01", "2024-01", "2024-02", "2024-01", None, None, None, None, None,
                      "2024-01", "2024-01"]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[2]["d"] == dt.datetime(2024, 2, 1, 1, 30, 0, 123000)


def test_month_key_ignores_session_time_zone(spark):
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = parse_dates(spark, ["2024-01-31 23:30:00", "2024-03-01"])
        assert [r["m"] for r in rows] == ["2024-01", "2024-03"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Payloads below are made up for the tests, including truncated and non-object JSON.
def decode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    message = message_object(F.col("parsed"))
    return df.select("value", parse_payload(F.col("value")).alias("parsed")).select(
        *typed_fields(message), payload_problem(F.col("value").cast("binary"), message).alias("reason")).collect()


def test_json_decoding(spark):
    rows = decode(spark, [
        '{"Date": "2024-01-31", "UserID": 12, "x": 1, "Message": "a\\nb"}',
        '{"userid": "u"}', '{oops', None, "[]", '"Date"', "null", "",
        '{"Date": "2024-01-31", "Channel": null}', "{}",
        '{"Date": "2022-01-26 19:50:08", "Channel": "cut'])
    assert rows[0]["UserID"] == "12" and rows[0]["Message"] == "a\nb"
    assert rows[0]["Date"] is not None and rows[0]["Channel"] is None
    for row in rows[1:8]:
        assert all(row[f] is None for f in MESSAGE_FIELDS)
    assert [r["reason"] for r in rows] == [
        None, "no_fields", "not_object", "null_value", "not_object", "not_object", "not_object",
        "not_object", None, "no_fields", "not_object"]


def test_payload_must_be_one_valid_object(spark):
    rows = decode(spark, [
        '{"UserID":"1"} trailing', '{"UserID":"1"}]', "{'UserID':'1'}", '{"UserID":NaN}', '{"x":1} trailing', "{'x':1}",
        '{"x":"a\tb"}', '{"UserID":"1"},{"UserID":"2"}', '{"UserID":"1"}],[{"UserID":"2"}', '[{"UserID":"1"}]', '12',
        '{"UserID":"x"},{"_end":"1"}]', '{"UserID":"x"},{"_end":null}]'])
    assert {row["reason"] for row in rows} == {"not_object"}
    assert all(row[name] is None for row in rows for name in MESSAGE_FIELDS)
    assert decode(spark, [' {"UserID":"1","_end":"x"}\n'])[0]["UserID"] == "1"


def test_month_of_the_last_and_first_instants(spark):
    df = spark.sql("SELECT timestamp_micros(253402300799999999) AS last, timestamp_micros(-1) AS early")
    assert tuple(df.select(month_key(F.col("last")), month_key(F.col("early"))).head()) == ("9999-12", "1969-12")


def test_encode_round_trip(spark):
    # Made-up field values with quotes, backslashes, control characters and emoji.
    values = ['plain', 'say "hi"', "back\\slash", "line\nbreak\r\n\ttab", "emoji 😀 é", "", None,
              " sep\u0000nul"]
    rows = [tuple(values[(i + j) % len(values)] for j in range(7)) for i in range(len(values))]
    df = spark.createDataFrame(rows, ", ".join(f"`{f}` string" for f in MESSAGE_FIELDS))
    encoded = [r[0] for r in df.select(encode_message()).collect()]
    for row, text in zip(rows, encoded):
        decoded = json.loads(text)
        assert list(decoded) == MESSAGE_FIELDS
        assert tuple(decoded.values()) == tuple("" if v is None else v for v in row)


CSV_CASES = [
    ('a,b,c', ["a", "b", "c"]),
    ('', [""]),
    (',', ["", ""]),
    (',help,x', ["", "help", "x"]),
    ('a,"b,""c""",,"d"e,', ["a", 'b,"c"', "", '"d"e', ""]),
    ('"multi\nline",x', ["multi\nline", "x"]),
    (' spaced , "q" ', [" spaced ", ' "q" ']),
    ('"all","quoted","7"', ["all", "quoted", "7"]),
    ('"unterminated, x', ['"unterminated', " x"]),
]


def split(spark, records):
    df = spark.createDataFrame([(r,) for r in records], "record string")
    return [r[0] for r in df.select(split_record(F.col("record"))).collect()]


def test_csv_cases(spark):
    assert split(spark, [r for r, _ in CSV_CASES]) == [f for _, f in CSV_CASES]


def test_long_quoted_field(spark):
    text = "x" * 20000 + '""' + "y, " * 3000
    assert split(spark, [f'a,"{text}",b']) == [["a", text.replace('""', '"'), "b"]]


FIELD = st.text(alphabet=list('ab ,"\n\r\té'), max_size=8)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=8), min_size=1, max_size=6))
def test_round_trip_with_python_csv(spark, rows):
    records = []
    for fields in rows:
        out = io.StringIO()
        csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        records.append(out.getvalue())
    expected = [f if f != [""] or r != "" else [""] for f, r in zip(rows, records)]
    assert split(spark, records) == expected
