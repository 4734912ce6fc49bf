"""Strict parsing of delimited lines.

``from_csv`` needs one schema for all rows and silently repairs malformed quoting. Each delivered
file has its own header and must be rejected if its quoting is malformed, so it is parsed with these
functions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = '"'


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed.

    A field must either contain no quotes or be fully quoted with its inner quotes doubled.
    """
    if len(delimiter) != 1 or delimiter == QUOTE:
        raise ValueError(
            f"A delimiter is one character other than a quote, not {delimiter!r}."
        )
    separator = rf"\x{{{ord(delimiter):x}}}"
    # Possessive quantifiers prevent the regex engine from recursing on long fields.
    field = rf'"[^"]*+(?:""[^"]*+)*+"|[^"{separator}]*+'
    terminated_line = F.concat(line, F.lit(delimiter))
    return F.when(~line.contains(QUOTE), F.split(line, separator)).when(
        terminated_line.rlike(rf"^(?:(?:{field}){separator})++\z"),
        F.regexp_extract_all(terminated_line, F.lit(f"({field}){separator}")),
    )


def unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.replace(inner, F.lit(QUOTE * 2), F.lit(QUOTE))
    return F.when(field.startswith(QUOTE), unescaped).otherwise(field)


def strip_byte_order_mark(text: Column) -> Column:
    return F.regexp_replace(text, "^\N{BYTE ORDER MARK}", "")
