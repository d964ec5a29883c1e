"""Column expressions for run history values, which are stored as JSON strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, length, lit, substr, to_json, when

_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"


def is_json_number(text: Column) -> Column:
    """Check whether the text is exactly a JSON number, with no quotes or whitespace."""
    return text.rlike(_JSON_NUMBER_PATTERN)


def parse_json_number(text: Column) -> Column:
    """Parse a JSON number as a double, returning null if it is invalid or overflows."""
    number = text.try_cast("double")
    return when(is_json_number(text) & (F.abs(number) < math.inf), number)


def to_json_text(value: Column | str) -> Column:
    """Serialize any value to JSON, wrapping it in an array because ``to_json`` rejects scalars."""
    json_array = to_json(array(value))
    return substr(json_array, lit(2), length(json_array) - 2)
