"""Decoding topic envelopes into chat messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.json_codec import (
    message_object, parse_payload, payload_problem, payload_text, typed_fields)
from chatlens.schemas import MESSAGE_FIELDS

RECORD_ID = ["topic_partition", "topic_offset"]


def decode_messages(envelopes: DataFrame, fields: list[str] | None = None,
                    keep: list[str] | None = None) -> DataFrame:
    """Decode each envelope's payload into message fields (batch or stream).

    ``fields`` limits the decoded fields to those a job needs, which lets the
    JSON reader skip the others; ``keep`` carries envelope columns along.

    The payload is parsed once into a struct column, and the fields are typed
    inside a one-row ``inline``.  Catalyst neither merges that step into the
    parse nor pushes later filters below it, so a filter on, say, the month
    never re-parses the JSON or the date.
    """
    wanted = fields or MESSAGE_FIELDS
    carried = keep or []
    parsed = envelopes.select(*carried, parse_payload(payload_text(F.col("value")), wanted)
                              .alias("_payload"))
    return parsed.select(*carried, F.inline(F.array(F.struct(
        *typed_fields(message_object(F.col("_payload")), wanted)))))


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """One typed message per topic record, identified by partition and offset.

    Undecodable payloads give seven null fields; a ``Date`` that does not parse
    is null while the other fields are kept.  The envelope key is not used.
    """
    return decode_messages(envelopes, MESSAGE_FIELDS, RECORD_ID)


def undecodable_envelopes(envelopes: DataFrame) -> DataFrame:
    """Records whose payload yields no message field, with the reason.

    Reasons: ``null_value``, ``not_object`` (invalid JSON or not an object) and
    ``no_fields`` (an object without any of the seven names holding a value).
    Such records still count as messages under null keys.  The payload is
    parsed once.
    """
    parsed = envelopes.select(*RECORD_ID, "value",
                              parse_payload(payload_text(F.col("value"))).alias("_payload"))
    flagged = parsed.select(*RECORD_ID, F.inline(F.array(F.struct(
        payload_problem(F.col("value"), message_object(F.col("_payload"))).alias("reason")))))
    return flagged.where(F.col("reason").isNotNull())
