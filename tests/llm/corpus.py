"""Small corpora made up for the tests, and plain Python versions of what the jobs compute."""

from __future__ import annotations

import random
import re

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sentence(rng: random.Random, n: int, vocabulary: int = 4000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def copies_corpus(seed: int) -> list[tuple[int, str | None]]:
    """Invented documents: exact copies, edited copies, shared passages, short, empty and null texts."""
    rng = random.Random(seed)
    passage = sentence(rng, 40)
    rows: list[str | None] = [None, "", "   ", "one two", "One, two!", "\n\n\t", "é " * 30]
    for group in range(12):
        base = sentence(rng, rng.choice([8, 30, 120, 300]))
        rows.append(" ".join(base))
        for _ in range(rng.randrange(6)):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(99)}"
            if rng.random() < 0.4:
                words[len(words) // 2 : len(words) // 2] = passage[: rng.choice([12, 13, 14, 40])]
            rows.append(rng.choice([" ", "\n", "  "]).join(words))
    rng.shuffle(rows)
    ids = rng.sample(range(10_000), len(rows))
    return list(zip(ids, rows))


def shingles(text: str | None, n: int = 5) -> frozenset:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < n:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i : i + n]) for i in range(len(words) - n + 1))


def brute_links(rows: list[tuple[int, str | None]], threshold: float = 0.8) -> dict[int, tuple[int, int]]:
    """Per id, the smallest id reachable over links and the number of links."""
    sets = {k: shingles(t) for k, t in rows}
    links = {k: set() for k in sets}
    for a, x in sets.items():
        for b, y in sets.items():
            if a != b and x and y and len(x & y) >= threshold * len(x | y):
                links[a].add(b)
    found = {}
    for start in sorted(links):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo.extend(links[node])
    return {k: (found[k], len(links[k])) for k in links}


def brute_unrepeated(rows: list[tuple[int, str | None]], window: int = 13) -> dict[int, tuple[int, int, str]]:
    """Per id: words, removed words and the kept words joined by one space."""
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in rows}
    first: dict[tuple, int] = {}
    for key in sorted(words):
        for i in range(len(words[key]) - window + 1):
            first.setdefault(tuple(words[key][i : i + window]), key)
    result = {}
    for key, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < key:
                gone.update(range(i, i + window))
        result[key] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return result
