"""Presentation of report figures as text.

Numbers stay numeric in every job; these helpers only render them for
reports.  Java's formatter rounds halves up (0.125 -> "0.13") where Python's
``format`` rounds the binary value (0.125 -> "0.12"), so tests compare the
numbers, not the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Places used when reporting a forecast error and a similarity score.
ERROR_PLACES = 2
SCORE_PLACES = 4


def format_metric(value: Column | str, places: int) -> Column:
    """A number as text with ``places`` decimals (``%.{places}f``); null stays null."""
    return F.when(F.col(value).isNotNull() if isinstance(value, str) else value.isNotNull(),
                  F.format_string(f"%.{places}f", value))
