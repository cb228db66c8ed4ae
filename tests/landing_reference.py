"""Plain-Python versions of the landing-area jobs, used as brute-force oracles."""

from __future__ import annotations

import csv
import io
import re
from datetime import datetime
from itertools import islice

TOKENS = {"NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A"}

# What a trimmed cell must look like to be of a kind; the first that matches counts.
NUMBER = r"[0-9]+(?:_[0-9]+)*"
SHAPES = {
    "INTEGER": rf"[+-]?{NUMBER}",
    "NUMERIC": rf"[+-]?(?:(?:{NUMBER}\.?(?:{NUMBER})?|\.{NUMBER})(?:[eE][+-]?{NUMBER})?|(?i:nan|inf(?:inity)?))",
    "TIMESTAMP": r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)",
    "DATE": r"(\d{4})-(\d\d?)-(\d\d?)",
    "VARCHAR": r"(?s:.+)",
}
STRENGTH = ["INTEGER", "DATE", "TIMESTAMP", "NUMERIC", "VARCHAR"]


def exists(fields: tuple[str, ...]) -> bool:
    """Whether year, month, day and so on name a moment of the calendar; numbers have no fields."""
    try:
        return not fields or bool(datetime(*map(int, fields)))
    except ValueError:
        return False


def python_kind(value: str) -> str | None:
    matches = ((kind, re.fullmatch(shape, value.strip(), re.ASCII)) for kind, shape in SHAPES.items())
    return next((kind for kind, found in matches if found and exists(found.groups())), None)


def files_from_lines(pdf) -> dict[str, str]:
    """File text per path from a pandas frame of landing lines."""
    out = {}
    for path, group in pdf.sort_values(["path", "line_number"]).groupby("path"):
        out[path] = "\n".join(group["line"])
    return out


def records(text: str) -> list[list[str]]:
    return [r for r in csv.reader(io.StringIO(text)) if r != []]


def infer(text: str, sample: int | None = 1000) -> list[tuple[int, str, str]]:
    """Number, name and kind of every column: the strongest kind among its cells, or VARCHAR if it has none."""
    header, *data = records(text) or [[]]
    strongest = [-1] * len(header)
    for row in islice(data, sample):
        for i, value in enumerate(row[: len(header)]):
            if kind := python_kind(value):
                strongest[i] = max(strongest[i], STRENGTH.index(kind))
    return [(i + 1, name, STRENGTH[strongest[i]]) for i, name in enumerate(header)]
