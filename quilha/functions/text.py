"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def standard_channel(channel: Column | str) -> Column:
    """Channel spelling standardised: trimmed, lower-cased, hyphens removed.

    ``'POS'`` and ``' pos'`` become ``'pos'``; ``'e-commerce'`` and ``'Ecommerce '``
    become ``'ecommerce'``.
    """
    return F.replace(F.lower(strip_whitespace(channel)), F.lit("-"), F.lit(""))


def standard_status(status: Column | str) -> Column:
    """Order status trimmed and lower-cased."""
    return F.lower(strip_whitespace(status))


def digits_only(text: Column | str) -> Column:
    """Keep ASCII digits only, so ``'123.456.789-01'`` equals ``'12345678901'``."""
    return F.regexp_replace(text, r"[^0-9]", "")
