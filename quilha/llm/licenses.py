"""Licence notices in texts, also where they are slightly misspelt.

A notice that may hold k errors is cut into k + 1 seeds.  By the pigeonhole
principle one of them stands in every such notice as written, so one pass for
all seeds at once finds every candidate.  A bounded-error match then checks the
candidate and gives its span.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quilha.llm.words import ASCII_MARKS


@dataclass(frozen=True)
class Notice:
    """Words of a notice in lower case, its label and the letters that may be wrong."""

    phrase: str
    label: str
    errors: int = 0


# Phrases that count only as written.
PHRASES = (
    Notice("cc by", "cc-by"),
    Notice("general public license", "gpl"),
    Notice("all rights reserved", "reserved"),
)
# Short notices that may hold errors.
NOTICES = (
    Notice("under the apache license", "apache", 3),
    Notice("under the mit license", "mit", 2),
    Notice("under the bsd license", "bsd", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("gnu general public license", "gnu-gpl", 3),
    Notice("gnu lesser general public license", "gnu-lgpl", 3),
    Notice("creative commons attribution", "creative-commons", 3),
    Notice("dedicated to the public domain", "public-domain", 3),
    Notice("permission is hereby granted free of charge", "permissive-grant", 4),
    Notice("this work is licensed under", "licensed-work", 3),
    Notice("no part of this publication may be reproduced", "no-reproduction", 4),
)

_FOUND = "array<struct<label:string,exact:boolean,first_word:long,n_words:long,errors:int,text:string>>"
_RESULT = f"struct<n_words:long,notices:{_FOUND}>"
_FOUND_TYPE = pa.list_(
    pa.struct(
        [
            ("label", pa.string()), ("exact", pa.bool_()), ("first_word", pa.int64()), ("n_words", pa.int64()),
            ("errors", pa.int32()), ("text", pa.string()),
        ]
    )
)
_TO_SPACE = bytes(0x20 if x in ASCII_MARKS else x for x in range(256))


def scan_notices(documents: DataFrame, text: str = "text", output: str = "licenses") -> DataFrame:
    """Adds ``output`` to ``documents``: the words of ``text`` and the notices in it.

    Each notice has its ``label``, whether it is one of the ``PHRASES`` taken as
    written (``exact``), its first word (from 0), words touched, ``errors`` and
    the words found.  Words are runs of ASCII letters, digits and all other
    characters beyond ASCII, with A-Z in lower case.  A null text has no words.
    """
    return documents.withColumn(output, F.arrow_udf(_scanned, _RESULT)(text))


def label_list(notices: Column) -> Column:
    """The distinct labels in order, joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x["label"]))), ",")


def seeds(notice: Notice) -> list[tuple[int, str]]:
    """Place and letters of the parts of which one is free of errors."""
    padded = f" {notice.phrase} " if not notice.errors else notice.phrase
    count = notice.errors + 1
    edges = [len(padded) * i // count for i in range(count + 1)]
    return [(a, padded[a:b]) for a, b in zip(edges, edges[1:])]


@lru_cache(maxsize=1)
def _searcher():
    """All seeds in one automaton, and a bounded-error pattern for each notice."""
    import ahocorasick
    import regex

    automaton, known = ahocorasick.Automaton(), {}
    for notice in (*PHRASES, *NOTICES):
        for place, letters in seeds(notice):
            known.setdefault(letters, []).append((notice, place))
    for letters, uses in known.items():
        automaton.add_word(letters, (len(letters), uses))
    automaton.make_automaton()
    patterns = {
        n: regex.compile(rf"(?b)(?<= )(?:{regex.escape(n.phrase, special_only=True)}){{e<={n.errors}}}(?= )")
        for n in NOTICES
    }
    return automaton, patterns


def find_notices(text: str | None) -> tuple[int, list[dict]]:
    """Number of words of one text, and its notices in order."""
    words = (text or "").encode().lower().translate(_TO_SPACE).split()
    joined = f" {b' '.join(words).decode()} "
    automaton, patterns = _searcher()
    found, checked = {}, {}
    for end, (size, uses) in automaton.iter(joined):
        for notice, place in uses:
            begin = end + 1 - size - place
            if not notice.errors:
                found[notice, begin + 1] = (notice.phrase, 0)
            elif begin >= checked.get(notice, 0):
                # The match may begin or end off by as many letters as it may have wrong.
                last = begin + len(notice.phrase) + 2 * notice.errors + 1
                match = patterns[notice].search(joined, max(0, begin - notice.errors), last)
                if match:
                    found[notice, match.start()] = (match[0], sum(match.fuzzy_counts))
                    checked[notice] = match.end()
    rows, place, word = [], 0, -1
    for (notice, start), (letters, errors) in sorted(found.items(), key=lambda x: (x[0][1], x[0][0].label)):
        word += joined.count(" ", place, start)
        place = start
        rows.append(
            {
                "label": notice.label, "exact": not notice.errors, "first_word": word,
                "n_words": letters.count(" ") + 1, "errors": errors, "text": letters,
            }
        )
    return len(words), rows


def _scanned(texts: pa.Array) -> pa.Array:
    counts, notices = [], []
    for text in texts:
        words, found = find_notices(text.as_py())
        counts.append(words)
        notices.append(found)
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(notices, _FOUND_TYPE)], names=["n_words", "notices"]
    )
