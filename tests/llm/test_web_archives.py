"""Web archives written and read back."""

from __future__ import annotations

import gzip
import hashlib

from chatlens.llm.web_archives import decode_response, page_of, page_records, parse_archive, read_archives, write_archives


def test_round_trip(spark, tmp_path):
    long, shared = "é\r\n\r\nWARC/1.1\r\n" * 4000, "s" * 1500
    rows = [(1, "u", long), (2, "u", shared), (3, "u\r\nv", shared), (4, None, "small"), (5, "u", "small"), (6, "u", None), (6, "u", None),
            (7, "u", long + "x"), (7, "u", long + "x"), (None, "u", "no id")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/archives")
    read = read_archives(spark, f"{tmp_path}/archives").withColumns({"page": page_of("record_id"), "keeper": page_of("refers_to")}).collect()
    expected = [(page, hashlib.sha1((html or "").encode()).hexdigest(), len((html or "").encode()), 3 if page == 2 else None) for page, _, html in rows]
    order = lambda row: str(row)
    assert sorted(((row["page"], row["payload_digest"], row["payload_bytes"], row["keeper"]) for row in read), key=order) == sorted(expected, key=order)
    assert {row["record_type"] for row in read if row["page"] == 2} == {"revisit"}


def test_missing_segment_gives_no_payload(spark, tmp_path):
    records = page_records(1, "u", b"x" * 50_000, "0" * 40, None, "1970-01-01T00:00:00Z")
    assert len(records) > 2
    (tmp_path / "part.gz").write_bytes(gzip.compress(b"\r\n\r\n".join(records[:1] + records[2:]) + b"\r\n\r\n"))
    row = read_archives(spark, str(tmp_path)).head()
    assert (row["record_type"], row["payload"], row["payload_bytes"]) == ("response", None, None)


def test_separately_compressed_records_and_plain_responses():
    records = page_records(1, "u", b"abc", "0" * 40, None, "1970-01-01T00:00:00Z") * 2
    parsed = list(parse_archive(b"".join(gzip.compress(record + b"\r\n\r\n") for record in records)))
    assert [decode_response(record["block"]) for record in parsed] == [b"abc", b"abc"]
    assert decode_response(b"HTTP/1.1 200 OK\r\n\r\nplain") == b"plain"
