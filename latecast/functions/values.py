"""Column expressions for missing values, score rounding and deterministic random numbers."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    format_string,
    from_json,
    get,
    lit,
    shiftrightunsigned,
    xxhash64,
)

UNKNOWN = "unknown"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    return expr(f"if(abs({quoted(name)}) < double('inf'), {quoted(name)}, NULL)")


def as_number(name: str) -> Column:
    """Cast a numeric or boolean column to double, replacing non-finite values with null."""
    double_expr = f"double({quoted(name)})"
    return expr(f"if(abs({double_expr}) < double('inf'), {double_expr}, NULL)")


def as_category(name: str) -> Column:
    """Cast a column to string without normalizing it, replacing null with ``unknown``."""
    return expr(f"coalesce(string({quoted(name)}), '{UNKNOWN}')")


def round_score(score: Column | str) -> Column:
    """Round to nine decimals so that floating-point summation order does not affect comparisons."""
    return F.round(score, 9)


def round_significant(score: Column | str) -> Column:
    """Round to nine significant digits; like ``round_score``, but for scores of any magnitude."""
    return format_string("%.8e", score).try_cast("double")


def deterministic_uniform(salt: str, seed: int, *key_columns: Column | str) -> Column:
    """Hash ``key_columns`` to a pseudo-random number in [0, 1), independent of partitioning.

    Different salts produce independent values, even with the same seed.
    """
    hash_value = xxhash64(lit(salt), lit(seed), *key_columns)
    return shiftrightunsigned(hash_value, 11) / float(2**53)


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call instead of one call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def name_at(names: Iterable[str], position: Column | str) -> Column:
    """Look up the name for a zero-based position, as produced by ``posexplode``."""
    return get(array_literal(names, "string"), position)
