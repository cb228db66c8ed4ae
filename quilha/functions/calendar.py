"""Calendar expressions: sale dates, weekday numbers and names, month buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese weekday labels, Sunday (weekday 0) first.
WEEKDAY_NAMES = (
    "Domingo",
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
)


def sale_date(ts: Column | str) -> Column:
    """The calendar date of a timestamp (time of day dropped)."""
    return F.to_date(ts)


def weekday_number(day: Column | str) -> Column:
    """Sunday = 0 to Saturday = 6 (Spark's ``dayofweek`` starts at Sunday = 1)."""
    return (F.dayofweek(day) - 1).cast("int")


def weekday_name(number: Column | str) -> Column:
    """Portuguese name of a weekday number from :func:`weekday_number`."""
    labels = F.array(*[F.lit(name) for name in WEEKDAY_NAMES])
    return F.element_at(labels, F.col(number) + 1 if isinstance(number, str) else number + 1)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(ts), "month")


def month_label(month: Column | str) -> Column:
    """A month as text, ``YYYY-MM``."""
    return F.date_format(month, "yyyy-MM")


def parse_month(label: str) -> Column:
    """A ``YYYY-MM`` literal as the first day of that month."""
    return F.to_date(F.lit(f"{label}-01"))


def day_range(first: Column, last: Column) -> Column:
    """Array of every date from ``first`` to ``last``, both included."""
    return F.sequence(first, last, F.expr("INTERVAL 1 DAY"))


def month_range(first: Column, last: Column) -> Column:
    """Array of every month start from ``first`` to ``last``, both included."""
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
