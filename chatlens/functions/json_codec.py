"""JSON envelope payloads: encoding messages and decoding them back.

Decoding follows the stream processor's rules.  The payload is read as UTF-8
JSON against the fixed seven-field schema.  A null payload, text that is not
valid JSON and valid JSON that is not an object all give seven null fields.
Otherwise each field takes the member of exactly that name (names are case
sensitive, unknown members are ignored): a JSON string gives its text, a number
its digits, an absent member or JSON null gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlens.functions.events import parse_event_time
from chatlens.schemas import MESSAGE_FIELDS

END_MARK = "_end"


def payload_text(value: Column) -> Column:
    """The payload bytes as a string (UTF-8)."""
    return value.cast("string")


def parse_payload(text: Column, fields: list[str] | None = None) -> Column:
    """Parse payload text for :func:`message_object`, with the requested fields as text.

    Spark's JSON reader stops at the end of the first value.  So the text
    becomes the first element of an array that ends with an object of our own,
    which is only found there when the text is one whole JSON value.  That object
    holds a hash of the text, which no text can hold itself.  Asking for fewer
    fields lets the reader skip converting the others.
    """
    names = ", ".join(f"`{name}`: string" for name in [*(fields or MESSAGE_FIELDS), END_MARK])
    mark = F.xxhash64(text).cast("string")
    values = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":"'), mark, F.lit('"}]')), f"array<struct<{names}>>",
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.struct(values.alias("values"), mark.alias("mark"))


def message_object(parsed: Column) -> Column:
    """The message struct of a parsed payload; null unless the text was one JSON object.

    ``parsed`` should be a column that holds :func:`parse_payload`, since it is used several times.
    """
    values = parsed.getField("values")
    whole = (F.size(values) == 2) & (F.get(values, F.lit(1)).getField(END_MARK) == parsed.getField("mark"))
    return F.when(whole, F.get(values, F.lit(0)))


def typed_fields(data: Column, fields: list[str] | None = None) -> list[Column]:
    """The requested fields of a decoded payload struct, with ``Date`` typed as a timestamp."""
    columns = []
    for name in fields or MESSAGE_FIELDS:
        field = data.getField(name)
        columns.append((parse_event_time(field) if name == "Date" else field).alias(name))
    return columns


def payload_problem(value: Column, message: Column) -> Column:
    """Why a payload yields no message field, or null when it yields at least one.

    ``null_value``: the payload is null.  ``not_object``: it is not valid JSON,
    or valid JSON that is not an object.  ``no_fields``: an object in which none
    of the seven names holds a non-null value.  ``message`` is the payload's
    :func:`message_object`.
    """
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(message.isNull(), F.lit("not_object"))
            .when(F.coalesce(*[message.getField(name) for name in MESSAGE_FIELDS]).isNull(), F.lit("no_fields")))


def encode_message(fields: dict[str, Column] | None = None) -> Column:
    """JSON object text with the seven message fields as JSON strings.

    Null fields are written as ``""`` so that every name is present; the
    encoder escapes quotes, backslashes and control characters, and decoding
    the text gives back the seven values exactly.
    """
    cols = fields or {name: F.col(name) for name in MESSAGE_FIELDS}
    return F.to_json(F.struct(*[F.coalesce(cols[name].cast("string"), F.lit("")).alias(name)
                                for name in MESSAGE_FIELDS]))
