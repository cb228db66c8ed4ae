"""Type families of CSV cell text, as Python's own parsers would judge them.

A trimmed cell is INTEGER when ``int()`` accepts it, else NUMERIC when
``float()`` does, else TIMESTAMP for a valid ``Y-M-D h:m:s``, else DATE for a
valid ``Y-M-D``, else VARCHAR; blank cells have no kind.  Spark's casts differ
(``try_cast`` takes ``1d`` as a double and rejects ``1_000``), so the rules are
written as regular expressions plus strict date parsing.  Digits are ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quilha.functions.text import strip_whitespace

# Column types in resolution priority: the first one present wins.
TYPE_PRIORITY = ("VARCHAR", "NUMERIC", "TIMESTAMP", "DATE", "INTEGER")

_DIGITS = r"[0-9](?:_?[0-9])*"
INTEGER_PATTERN = rf"^[+-]?{_DIGITS}$"
NUMERIC_PATTERN = (
    rf"^[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    r"|(?i:nan|inf|infinity))$"
)
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
TIMESTAMP_FORMAT = "yyyy-M-d H:m:s"
DATE_FORMAT = "yyyy-M-d"
# Cell text read as missing by the loaders, besides the empty cell.
NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A")


def is_timestamp_text(text: Column) -> Column:
    return text.rlike(TIMESTAMP_PATTERN) & F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)).isNotNull()


def is_date_text(text: Column) -> Column:
    return text.rlike(DATE_PATTERN) & F.try_to_timestamp(text, F.lit(DATE_FORMAT)).isNotNull()


def cell_kind(value: Column | str) -> Column:
    """Kind label of a cell, judged on the value trimmed of white space; null when blank."""
    v = strip_whitespace(value)
    return (
        F.when(v.isNull() | (v == ""), F.lit(None).cast("string"))
        .when(v.rlike(INTEGER_PATTERN), F.lit("INTEGER"))
        .when(v.rlike(NUMERIC_PATTERN), F.lit("NUMERIC"))
        .when(is_timestamp_text(v), F.lit("TIMESTAMP"))
        .when(is_date_text(v), F.lit("DATE"))
        .otherwise(F.lit("VARCHAR"))
    )


def kind_rank(kind: Column) -> Column:
    """Rank of a kind in :data:`TYPE_PRIORITY` (higher wins); null for blanks."""
    ranks = {name: len(TYPE_PRIORITY) - i for i, name in enumerate(TYPE_PRIORITY)}
    expr = F.when(kind.isNull(), F.lit(None).cast("int"))
    for name, rank in ranks.items():
        expr = expr.when(kind == name, F.lit(rank))
    return expr


def rank_to_type(rank: Column) -> Column:
    """Inverse of :func:`kind_rank`; VARCHAR when no cell had a kind."""
    labels = F.array(*[F.lit(name) for name in reversed(TYPE_PRIORITY)])
    return F.coalesce(F.element_at(labels, rank), F.lit("VARCHAR"))


def has_leading_zero(text: Column) -> Column:
    """A zero followed by another digit at the start, after an optional sign."""
    return strip_whitespace(text).rlike(r"^[+-]?0[0-9]")


def is_clean_bigint(text: Column) -> Column:
    """Plain optionally negative digits, no leading zero, within 64 bits."""
    v = strip_whitespace(text)
    return v.rlike(r"^-?(0|[1-9][0-9]*)$") & v.try_cast("bigint").isNotNull()


def is_finite_number(text: Column) -> Column:
    return ~strip_whitespace(text).rlike(r"(?i)(nan|inf)")
