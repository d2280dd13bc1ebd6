"""Strict parsers for numeric fields in search responses."""

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, try_variant_get, when


def parse_id(text: Column, signed: bool = False) -> Column:
    """Parse decimal digits as a BIGINT, returning null for invalid or out-of-range input.

    The value is never converted to floating point, so no precision is lost.
    """
    return when(
        text.rlike(r"\A-?\d+\z" if signed else r"\A\d+\z"), text.try_cast("bigint")
    )


def parse_count(value: Column) -> Column:
    """Extract a JSON integer that fits in an INT from a VARIANT.

    Return null for any other value, including "12" and 12.0.
    """
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "int")
    )
