"""Small inputs built by the tests."""

from __future__ import annotations

import datetime as dt
import json

from chatlens.schemas import ENVELOPE_SCHEMA, MESSAGE_FIELDS

BASE_TS = dt.datetime(2024, 6, 1, 12, 0, 0)


def envelope_rows(payloads, partition: int = 0, start: int = 0):
    """Envelope tuples for payloads (dicts become JSON, str/None are used as is)."""
    rows = []
    for i, p in enumerate(payloads):
        text = json.dumps(p, ensure_ascii=False) if isinstance(p, dict) else p
        user = p.get("UserID") if isinstance(p, dict) else None
        rows.append((partition, start + i, BASE_TS + dt.timedelta(seconds=i),
                     None if user is None else str(user).encode(),
                     None if text is None else text.encode()))
    return rows


def envelopes(spark, payloads, partition: int = 0, start: int = 0):
    return spark.createDataFrame(envelope_rows(payloads, partition, start), ENVELOPE_SCHEMA)


def message(date, user, text, channel="general"):
    """A made-up chat message as a payload dict."""
    return dict(zip(MESSAGE_FIELDS, [date, channel, "1", "demo", user, text, ""]))


# A small export, made up for the tests: the header, accepted records and malformed ones.
EXPORT_LINES = [
    "Date,Channel,ServerID,ServerName,UserID,Message,Attachments",
    "2023-12-31 23:59:59,general,1,demo,100,L'école c'est TRÈS bien,",
    '2024-01-15 10:00:00,general,1,demo,100,"Spark, spark et SPARK!",',
    '2024-01-15 10:05:00,help,1,demo,200,"line one\nspark",',
    "2024-03-01 00:00:00,help,1,demo,300,,https://example.org/a.png",
    '2024-03-02 08:00:00,help,1,demo,200,"say ""kafka""",',
    "2024-03-02 08:01:00,help,1,demo,400",
    "2024-03-02 08:02:00,help,1,demo,400,too,many,fields",
    "not-a-date,general,1,demo,100,kafka,",
    "2024-01-02 00:00:00,general,1,demo,200,spark,",
]

STOP_LINES = ["l", "c", "est", "bien", "et", "très"]


def export_records(spark, lines=EXPORT_LINES, export_id: int = 1):
    return spark.createDataFrame([(export_id, i, line) for i, line in enumerate(lines)],
                                 "export_id bigint, record_no bigint, record string")


def stop_lines(spark, lines=STOP_LINES):
    return spark.createDataFrame([(i + 1, w) for i, w in enumerate(lines)],
                                 "line_no bigint, line string")


def as_dict(df, key, value="count"):
    return {r[key]: r[value] for r in df.collect()}
