"""Reference SQL (DuckDB dialect) stating what each batch job returns.

Each constant is a complete query over the tables registered as views under
their own names.  The tests run them in DuckDB and compare the results with the
Spark jobs; they are written independently of the Spark code (the export CSV
parser, for example, is a field-by-field recursive walk instead of one regular
expression scan).
"""

from __future__ import annotations

_WS = r"[ \t\n\x0B\f\r]"
_DATE = r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z|[+-]\d{2}:\d{2})?)?"


def _parse_date(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{_DATE}') THEN TRY_CAST("
            f"regexp_extract({text}, '{_DATE}', 1) || 'T' || "
            f"coalesce(nullif(regexp_extract({text}, '{_DATE}', 2), ''), '00:00:00') || "
            f"coalesce(nullif(regexp_extract({text}, '{_DATE}', 3), ''), '+00:00') "
            f"AS TIMESTAMPTZ) END")


_FIELDS = ["Date", "Channel", "ServerID", "ServerName", "UserID", "Message", "Attachments"]

# Decoded topic records: msgs(topic_partition, topic_offset, broker_ts, key, txt, is_obj,
# date_text, Date, Channel, ..., Attachments).
_DECODED = f"""
env AS (
  SELECT topic_partition, topic_offset, broker_ts, key, value,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
  FROM chat_envelopes),
obj AS (
  SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_obj
  FROM env),
raw AS (
  SELECT topic_partition, topic_offset, broker_ts, key, value, txt, is_obj,
         {", ".join(f"CASE WHEN is_obj THEN json_extract_string(txt, '$.\"{f}\"') END AS \"{'date_text' if f == 'Date' else f}\"" for f in _FIELDS)}
  FROM obj),
msgs AS (
  SELECT *, {_parse_date('date_text')} AS "Date" FROM raw)
"""

_STOPS = r"""
stops AS (
  SELECT DISTINCT lower(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
  FROM stop_word_lines
  WHERE lower(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> '')
"""


def _tokens(source: str, ids: str, keep: str) -> str:
    return f"""
toks AS (
  SELECT {ids} unnest(regexp_split_to_array(
           lower(replace(regexp_replace(replace(coalesce("Message", ''), '''', ' '), '{keep}', '', 'g'),
                         'İ', 'i' || chr(775))),
           '{_WS}+')) AS word
  FROM {source})
"""


_ASCII_KEEP = r"[^A-Za-z0-9_ \t\n\x0B\f\r]+"
_UNICODE_KEEP = r"[^\p{L}\p{M}\p{N}_ \t\n\x0B\f\r]+"

_WORDS = f"""
words AS (
  SELECT word FROM toks WHERE word <> '' AND word NOT IN (SELECT word FROM stops))
"""

_MONTHS = """
months AS (
  SELECT strftime(timezone('UTC', "Date"), '%Y-%m') AS "Month" FROM msgs)
"""

DECODE_ENVELOPES_SQL = f"""
WITH {_DECODED}
SELECT topic_partition, topic_offset, "Date", {", ".join(f'"{f}"' for f in _FIELDS[1:])}
FROM msgs
"""

UNDECODABLE_ENVELOPES_SQL = f"""
WITH {_DECODED}
SELECT topic_partition, topic_offset,
       CASE WHEN value IS NULL THEN 'null_value' WHEN NOT is_obj THEN 'not_object'
            ELSE 'no_fields' END AS reason
FROM msgs
WHERE {" AND ".join(f'"{"date_text" if f == "Date" else f}" IS NULL' for f in _FIELDS)}
"""

READ_STOP_WORDS_SQL = f"WITH {_STOPS} SELECT word FROM stops"

DEAD_STOP_WORDS_SQL = f"WITH {_STOPS} SELECT word FROM stops WHERE NOT regexp_full_match(word, '[a-z0-9_]*')"

MESSAGE_WORDS_SQL = f"""
WITH {_DECODED}, {_STOPS}, {_tokens('msgs', 'topic_partition, topic_offset,', _ASCII_KEEP)}
SELECT topic_partition, topic_offset, word, CAST(count(*) AS BIGINT) AS n
FROM toks WHERE word <> '' AND word NOT IN (SELECT word FROM stops)
GROUP BY topic_partition, topic_offset, word
"""

WORD_COUNTS_SQL = f"""
WITH {_DECODED}, {_STOPS}, {_tokens('msgs', '', _ASCII_KEEP)}, {_WORDS}
SELECT word, CAST(count(*) AS BIGINT) AS "count" FROM words GROUP BY word
"""

WORD_COUNTS_UNICODE_SQL = f"""
WITH {_DECODED}, {_STOPS}, {_tokens('msgs', '', _UNICODE_KEEP)}, {_WORDS}
SELECT word, CAST(count(*) AS BIGINT) AS "count" FROM words GROUP BY word
"""

MONTHLY_COUNTS_SQL = f"""
WITH {_DECODED}, {_MONTHS}
SELECT "Month", CAST(count(*) AS BIGINT) AS "count" FROM months GROUP BY "Month"
"""

MEMBER_RETENTION_SQL = f"""
WITH {_DECODED},
active AS (
  SELECT DISTINCT "UserID", date_trunc('month', timezone('UTC', "Date")) AS month
  FROM msgs WHERE "UserID" IS NOT NULL AND "Date" IS NOT NULL),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY "UserID") AS first FROM active)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, month) AS INTEGER) AS months_after,
       CAST(count(*) AS BIGINT) AS users
FROM cohorts GROUP BY first, month
"""

USER_STATS_SQL = f"""
WITH {_DECODED}
SELECT "UserID", CAST(count(*) AS BIGINT) AS "count" FROM msgs GROUP BY "UserID"
"""

STOP_WORD_HITS_SQL = f"""
WITH {_DECODED}, {_STOPS}, {_tokens('msgs', '', _ASCII_KEEP)}
SELECT s.word, CAST(count(t.word) AS BIGINT) AS hits
FROM stops s LEFT JOIN toks t ON t.word = s.word
GROUP BY s.word
"""


def _top_words(counts_sql: str) -> str:
    return f"""
WITH wc AS ({counts_sql})
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, word) AS INTEGER) AS rank, word, "count"
FROM wc ORDER BY "count" DESC, word LIMIT 10
"""


TOP_WORDS_SQL = _top_words(WORD_COUNTS_SQL)
TOP_WORDS_UNICODE_SQL = _top_words(WORD_COUNTS_UNICODE_SQL)

_YEARS = f"""
ym AS (
  SELECT split_part("Month", '-', 1) AS "Year", split_part("Month", '-', 2) AS "Month", "count"
  FROM ({MONTHLY_COUNTS_SQL}) WHERE "Month" IS NOT NULL)
"""

AVAILABLE_YEARS_SQL = f"WITH {_YEARS} SELECT DISTINCT \"Year\" FROM ym"

LATEST_YEAR_SQL = f"WITH {_YEARS} SELECT max(\"Year\") AS \"Year\" FROM ym HAVING max(\"Year\") IS NOT NULL"


def _series(years: str, with_year: bool) -> str:
    year_col = '"Year", ' if with_year else ""
    return f"""
WITH {_YEARS}, yrs AS ({years}),
spine AS (SELECT y."Year", lpad(CAST(m AS VARCHAR), 2, '0') AS "Month"
          FROM yrs y, range(1, 13) r(m))
SELECT {"s." if with_year else ""}{year_col.replace('"Year"', '"Year"')}s."Month", CAST(coalesce(sum(ym."count"), 0) AS BIGINT) AS "count"
FROM spine s LEFT JOIN ym ON ym."Year" = s."Year" AND ym."Month" = s."Month"
GROUP BY s."Year", s."Month"
"""


MONTHLY_SERIES_SQL = _series('SELECT max("Year") AS "Year" FROM ym HAVING max("Year") IS NOT NULL', False)
MONTHLY_SERIES_FOR_YEAR_SQL = _series("SELECT '2023' AS \"Year\"", False)
MONTHLY_SERIES_ALL_YEARS_SQL = _series('SELECT DISTINCT "Year" FROM ym', True)

_CURRENT = """
cur AS (
  SELECT member_id, member_name, nickname, joined_at, roles FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id
             ORDER BY joined_at DESC NULLS LAST, member_name ASC NULLS LAST,
                      nickname ASC NULLS LAST, roles ASC NULLS LAST) AS rn
    FROM server_members) WHERE rn = 1)
"""

CURRENT_MEMBERS_SQL = f"WITH {_CURRENT} SELECT * FROM cur"

DUPLICATE_MEMBERS_SQL = """
SELECT member_id, CAST(count(*) AS BIGINT) AS "rows" FROM server_members
GROUP BY member_id HAVING count(*) > 1
"""

ENRICH_USERS_SQL = f"""
WITH us AS ({USER_STATS_SQL})
SELECT us."UserID", us."count", m.member_id, m.member_name, m.nickname, m.joined_at, m.roles
FROM us LEFT JOIN server_members m ON m.member_id = us."UserID"
"""

USER_DISPLAY_NAMES_SQL = f"""
WITH us AS ({USER_STATS_SQL}), {_CURRENT}
SELECT us."UserID", us."count", coalesce(cur.nickname, cur.member_name, us."UserID") AS "User"
FROM us LEFT JOIN cur ON cur.member_id = us."UserID"
"""

TOP_USERS_SQL = f"""
WITH dn AS ({USER_DISPLAY_NAMES_SQL})
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, "UserID" ASC NULLS LAST) AS INTEGER) AS rank,
       "User", "count"
FROM dn ORDER BY "count" DESC, "UserID" ASC NULLS LAST LIMIT 3
"""

UNKNOWN_USERS_SQL = f"""
WITH us AS ({USER_STATS_SQL})
SELECT "UserID", "count" FROM us
WHERE "UserID" IS NOT NULL AND "UserID" NOT IN (SELECT member_id FROM server_members)
"""

LATE_MESSAGES_SQL = f"""
WITH {_DECODED}
SELECT topic_partition, topic_offset, "Date", broker_ts,
       CAST(floor((epoch_us(broker_ts) - epoch_us("Date")) / 1000000) AS BIGINT) AS lag_seconds
FROM msgs
WHERE "Date" IS NOT NULL AND epoch_us(broker_ts) - epoch_us("Date") > 600000000
"""

REPUBLISHED_MESSAGES_SQL = """
SELECT decode(key) AS key, decode(value) AS value, CAST(count(*) AS BIGINT) AS copies,
       min(broker_ts) AS first_ts, max(broker_ts) AS last_ts
FROM chat_envelopes WHERE value IS NOT NULL
GROUP BY key, value HAVING count(*) > 1
"""

# Export records parsed field by field: each step consumes one quoted field
# (only when a comma or the end follows) or the verbatim text up to a comma.
_PARSED = """
walk(export_id, record_no, record, rest, fields, done) AS (
  SELECT export_id, record_no, record, record, CAST([] AS VARCHAR[]), false
  FROM export_records WHERE record_no <> 0
  UNION ALL
  SELECT export_id, record_no, record,
         CASE WHEN substr(rest, length(tok) + 1, 1) = ',' THEN substr(rest, length(tok) + 2) ELSE '' END,
         list_append(fields, CASE WHEN quoted THEN replace(substr(tok, 2, length(tok) - 2), '""', '"') ELSE tok END),
         substr(rest, length(tok) + 1, 1) <> ','
  FROM (SELECT *,
          regexp_extract(rest, '^("(?:[^"]|"")*")(?:,|$)', 1) <> '' AS quoted,
          CASE WHEN regexp_extract(rest, '^("(?:[^"]|"")*")(?:,|$)', 1) <> ''
               THEN regexp_extract(rest, '^("(?:[^"]|"")*")(?:,|$)', 1)
               ELSE regexp_extract(rest, '^([^,]*)', 1) END AS tok
        FROM walk WHERE NOT done)),
parsed AS (
  SELECT export_id, record_no, record, fields, CAST(len(fields) AS INTEGER) AS n_fields
  FROM walk WHERE done)
"""

READ_MESSAGE_EXPORTS_SQL = f"WITH RECURSIVE {_PARSED} SELECT export_id, record_no, fields, n_fields FROM parsed"

_VALID = f"""
{_PARSED},
valid AS (
  SELECT export_id, record_no, {", ".join(f'fields[{i + 1}] AS "{f}"' for i, f in enumerate(_FIELDS))}
  FROM parsed WHERE n_fields = 7)
"""

VALID_EXPORT_RECORDS_SQL = f"WITH RECURSIVE {_VALID} SELECT * FROM valid"

MALFORMED_EXPORT_RECORDS_SQL = f"""
WITH RECURSIVE {_PARSED}
SELECT export_id, record_no, n_fields, record FROM parsed WHERE n_fields <> 7
"""

INGEST_SUMMARY_SQL = f"""
WITH RECURSIVE {_PARSED}
SELECT CAST(count(*) FILTER (WHERE n_fields = 7) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE n_fields <> 7) AS BIGINT) AS skipped
FROM parsed
"""

_JSON_VALUE = "json_object(" + ", ".join(f"'{f}', \"{f}\"" for f in _FIELDS) + ")::VARCHAR"

ENCODE_MESSAGES_SQL = f"""
WITH RECURSIVE {_VALID}
SELECT export_id, record_no, "UserID" AS key, {_JSON_VALUE} AS value FROM valid
"""

INGEST_EXPORTS_SQL = f"""
WITH RECURSIVE {_VALID}
SELECT encode("UserID") AS key, encode({_JSON_VALUE}) AS value FROM valid
"""

DECODE_EXPORTS_SQL = f"""
WITH RECURSIVE {_VALID}
SELECT export_id, record_no, {_parse_date('"Date"')} AS "Date",
       {", ".join(f'"{f}"' for f in _FIELDS[1:])}
FROM valid
"""

EXPORT_COUNTS_SQL = f"""
WITH RECURSIVE {_VALID}, {_STOPS},
msgs AS (SELECT *, {_parse_date('"Date"')} AS ts FROM valid),
{_tokens('msgs', '', _ASCII_KEEP)}, {_WORDS}
SELECT 'word_counts' AS target, word AS key, CAST(count(*) AS BIGINT) AS "count" FROM words GROUP BY word
UNION ALL
SELECT 'monthly_counts', strftime(timezone('UTC', ts), '%Y-%m'), CAST(count(*) AS BIGINT) FROM msgs
GROUP BY strftime(timezone('UTC', ts), '%Y-%m')
UNION ALL
SELECT 'user_stats', "UserID", CAST(count(*) AS BIGINT) FROM msgs GROUP BY "UserID"
"""

CHAT_COUNTS_SQL = f"""
SELECT 'word_counts' AS target, word AS key, "count" FROM ({WORD_COUNTS_SQL})
UNION ALL
SELECT 'monthly_counts', "Month", "count" FROM ({MONTHLY_COUNTS_SQL})
UNION ALL
SELECT 'user_stats', "UserID", "count" FROM ({USER_STATS_SQL})
"""

UPSERT_EMISSIONS_SQL = """
SELECT target, key, arg_max("count", batch_id) AS "count" FROM batch_emissions GROUP BY target, key
"""

DASHBOARD_REPORTS_SQL = f"""
SELECT 'top_words' AS report, rank, word AS label, "count" FROM ({TOP_WORDS_SQL})
UNION ALL
SELECT 'top_users', rank, "User", "count" FROM ({TOP_USERS_SQL})
UNION ALL
SELECT 'monthly', CAST("Month" AS INTEGER), "Month", "count" FROM ({MONTHLY_SERIES_SQL})
"""


# Batch job name (in chatlens.plans.jobs) -> reference SQL.
REFERENCE_SQL = {
}
