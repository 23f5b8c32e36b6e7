"""Strict parsing of CSV lines.

Spark's CSV reader repairs bad quoting and assumes the same column order for all files. Neither
suits submissions: each file has its own header, and malformed lines must be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"),
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),")),
    )


def unquote_field(field: Column) -> Column:
    """Unquote a field, then trim surrounding spaces."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    unquoted = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.trim(F.when(field.startswith('"'), unquoted).otherwise(field))


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd or dd/MM/yyyy date, returning null if it is invalid."""
    iso = F.regexp_replace(text, r"\A(\d{2})/(\d{2})/(\d{4})\z", "$3-$2-$1")
    return F.when(iso.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), iso.try_cast("date"))


def parse_decimal(text: Column, target_type: DecimalType) -> Column:
    """Parse a plain decimal, returning null unless it fits `target_type` without rounding."""
    integer_digits = target_type.precision - target_type.scale
    pattern = rf"\A-?\d{{1,{integer_digits}}}(?:\.\d{{1,{target_type.scale}}})?\z"
    return F.when(text.rlike(pattern), text.try_cast(target_type))
