"""RFC 4180 parsing of separated text, as column expressions: files into records, records into fields.

A field wholly enclosed in double quotes may hold separators, line breaks and
doubled quotes; it loses its enclosing quotes and each doubled quote becomes
one.  Any other field is taken verbatim, with no trimming.  A blank record has
one empty field.

The split of a record is one regular-expression scan over it with a separator
put in front: every match starts at a separator and takes either a complete
quoted field (only when a separator or the end of the record follows it) or the
verbatim text up to the next separator.  Since each match holds its separator,
no match is empty and an empty first field is not skipped.  A file is split into
records the same way, with line breaks in the place of separators.  Possessive
quantifiers keep the scans linear and free of deep backtracking, so
20,000-character fields are fine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED = '"(?:[^"]++|"")*+"'
WHOLLY_QUOTED = f'^{QUOTED}\\z'


def unquote_field(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble its quotes."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.rlike(WHOLLY_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))) \
        .otherwise(field)


def split_record(record: Column, separator: str = ",") -> Column:
    """The parsed field values of one record, in order, as ``array<string>``."""
    field = f"{separator}({QUOTED}(?={separator}|\\z)|[^{separator}]*+)"
    raw = F.regexp_extract_all(F.concat(F.lit(separator), record), F.lit(field), 1)
    return F.transform(raw, unquote_field)


def split_file(text: Column, separator: str = ",") -> Column:
    """The records of a whole file, unparsed and in order, as ``array<string>``.

    A record ends at a line feed outside quotes, with or without a carriage
    return before it, or at the end of the file.  A blank line is a record too;
    an empty file has none.
    """
    quoted = f"{QUOTED}(?={separator}|\\r?\\n|\\z)"
    field = f"(?:{quoted}|(?:[^{separator}\\r\\n]++|\\r(?!\\n))*+)"
    record = f"\\r?\\n(?!\\z)({field}(?:{separator}{field})*+)"
    return F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(record), 1)
