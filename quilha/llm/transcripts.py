"""Roles of chat transcripts by a hidden Markov model, and their canonical form.

A transcript is plain text whose lines belong to speakers; markers such as
``User:`` or a name are often there, sometimes missing.  Each line is in one of
six states: a role's first line or a later one.  What a line looks like and
which state tends to follow which is counted on labelled transcripts; the most
likely states of a new transcript follow by the Viterbi algorithm.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = tuple(f"{place}-{role}" for role in ROLES for place in ("first", "later"))
SMOOTHING = 0.1

# Words that name a role when a line begins with them and a colon.
MARKERS = {
    "system": "system", "instructions": "system", "context": "system",
    "user": "user", "human": "user", "customer": "user", "question": "user", "q": "user", "prompt": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "agent": "assistant", "answer": "assistant",
    "a": "assistant", "response": "assistant",
}
_MARKER = re.compile(r"^\s*(?:[#*>\[(<|-]+\s*)?(\w{1,20}(?: \w{1,20})?)(?:[\])*>|]+)?\s*:(?:\*+)?(?:\s+|$)")


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities of first states, of state pairs and of what lines show in each state."""

    first: dict[str, float]
    follow: dict[tuple[str, str], float]
    shown: dict[tuple[str, str], float]
    unseen: dict[str, float]


def line_features(lines: list[str]) -> list[list[str]]:
    """What each line shows: its speaker marker, its length, its end and the line before."""
    found, speakers, blank = [], [], True
    for line in lines:
        marker = _MARKER.match(line)
        if not marker:
            speaker = "none"
        elif (name := marker[1].lower()) in MARKERS:
            speaker = MARKERS[name]
        else:
            if name not in speakers:
                speakers.append(name)
            speaker = f"name {min(speakers.index(name), 2)}"
        text = line.strip()
        found.append(
            [
                f"speaker {speaker}",
                f"length {min(len(text), 1023).bit_length() // 2}",
                f"ends {text[-1:] if text[-1:] in '?.:!' else 'other'}",
                f"blank before {blank}",
            ]
        )
        blank = not text
    return found


def fit_roles(examples: DataFrame) -> RoleModel:
    """Counts states over all ``examples``: ``lines`` and the ``states`` of each, two equal arrays.

    Rows where either is null, or their sizes differ, are left out, as are
    unknown states.  Only the counts reach the driver.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str, str], int] = defaultdict(int)
        for batch in batches:
            for lines, states in zip(batch.column("lines").to_pylist(), batch.column("states").to_pylist()):
                if not lines or not states or len(lines) != len(states) or not set(states) <= set(STATES):
                    continue
                counts["first", states[0], ""] += 1
                for a, b in zip(states, states[1:]):
                    counts["follow", a, b] += 1
                for state, features in zip(states, line_features([x or "" for x in lines])):
                    for feature in features:
                        counts["shown", state, feature] += 1
        rows = [(*k, v) for k, v in counts.items()]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("kind", "state", "what", "n"), row)) for row in rows],
            schema=pa.schema([("kind", pa.string()), ("state", pa.string()), ("what", pa.string()), ("n", pa.int64())]),
        )

    parts = examples.select("lines", "states").mapInArrow(counted, "kind string, state string, what string, n long")
    totals = parts.groupBy("kind", "state", "what").agg(F.sum("n").alias("n")).collect()
    counts = {(r.kind, r.state, r.what): r.n for r in totals}
    per_state: dict[tuple[str, str], int] = defaultdict(int)
    for (kind, state, what), n in counts.items():
        per_state[kind, state if kind != "first" else ""] += n if kind != "shown" or what.startswith("speaker") else 0

    def log(kind: str, state: str, what: str, choices: int) -> float:
        total = per_state[kind, state if kind != "first" else ""]
        return math.log((counts.get((kind, state, what), 0) + SMOOTHING) / (total + SMOOTHING * choices))

    # A later line can only follow a line of the same role.
    allowed = {(a, b) for a in STATES for b in STATES if b.startswith("first") or a.split("-")[1] == b.split("-")[1]}
    return RoleModel(
        {s: log("first", s, "", 3) if s.startswith("first") else -math.inf for s in STATES},
        {(a, b): log("follow", a, b, 4) if (a, b) in allowed else -math.inf for a in STATES for b in STATES},
        {(s, what): log("shown", s, what, 8) for kind, s, what in counts if kind == "shown"},
        {s: log("shown", s, "never seen", 8) for s in STATES},
    )


def likely_states(model: RoleModel, lines: list[str]) -> list[str]:
    """The most likely states of all lines together; ties go to the state named first."""
    best: dict[str, float] = {}
    back: list[dict[str, str]] = []
    for features in line_features(lines):
        now, came = {}, {}
        for state in STATES:
            if best:
                before = max(STATES, key=lambda s: best[s] + model.follow[s, state])
                value = best[before] + model.follow[before, state]
                came[state] = before
            else:
                value = model.first[state]
            for feature in features:
                value += model.shown.get((state, feature), model.unseen[state])
            now[state] = value
        best = now
        back.append(came)
    states = [max(STATES, key=best.get)] if best else []
    for came in reversed(back[1:]):
        states.append(came[states[-1]])
    return states[::-1]


def turns_of(model: RoleModel, text: str | None) -> list[dict[str, str]]:
    """Roles and texts of a transcript's turns, without speaker markers.

    A marker names the role of its turn or a speaker.  Where speakers are marked
    by role, another name counts as one only if it begins several lines.
    """
    if not (text or "").strip():
        return []
    lines = text.split("\n")
    states = likely_states(model, lines)
    speakers = Counter(m[1].lower() for x in lines if (m := _MARKER.match(x)))
    by_name = speakers.total() > 1 and not {"user", "assistant"} & {MARKERS.get(x) for x in speakers}
    turns: list[tuple[str, list[str]]] = []
    for state, line in zip(states, lines):
        place, role = state.split("-")
        if place == "first":
            marker = _MARKER.match(line)
            name = marker[1].lower() if marker else ""
            # Other text before a colon, as in "Error: no file", is part of what was said.
            speaks = MARKERS[name] == role if name in MARKERS else by_name or speakers[name] > 1
            turns.append((role, [line[marker.end() :] if marker and speaks else line]))
        else:
            turns[-1][1].append(line)
    return [{"role": role, "text": "\n".join(own).strip()} for role, own in turns]


def parse_transcripts(transcripts: DataFrame, model: RoleModel, text: str = "text", output: str = "turns") -> DataFrame:
    """Adds ``output``, an array of ``role`` and ``text``, to transcripts; empty for null or blank ones."""

    def parsed(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([turns_of(model, x.as_py()) for x in texts], kind)

    return transcripts.withColumn(output, F.arrow_udf(parsed, "array<struct<role:string,text:string>>")(text))


def chat_text(turns: Column) -> Column:
    """Canonical form of an array of turns; text that looks like a delimiter is set apart by a space."""

    def one(turn: Column) -> Column:
        text = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
        return F.concat(F.lit("<|start|>"), turn["role"], F.lit("\n"), text, F.lit("<|end|>"))

    return F.array_join(F.transform(turns, one), "\n")
