import random
import re
from collections import Counter

import pytest

from quilha.llm import divergence
from quilha.llm.divergence import _document_counts, source_divergence

TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def gap(p: int, q: int) -> int:
    return (p - q) ** 2 // (p + q)


def brute_force(rows, least: int, top: int) -> set:
    """All counts of every pair of sources, term by term."""
    docs = [(lang or "", source or "", Counter(TERMS.findall((text or "").translate(SMALL)))) for text, lang, source in rows]
    found = set()
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        spread = Counter(term for d in own for term in d[2])
        kept = [term for term, n in spread.items() if n >= least]

        def shares(chosen):
            counts = sum((d[2] for d in chosen), Counter())
            size = sum(counts[t] for t in kept)
            return {t: (counts[t], 1 + 10**9 * (counts[t] + 2) // (size + 2 * len(kept))) for t in kept}

        whole = shares(own)
        by_source = {s: shares([d for d in own if d[1] == s]) for s in {d[1] for d in own}}
        for source, p in by_source.items():
            pairs = [(-sum(gap(p[t][1], q[t][1]) for t in kept), other.encode()) for other, q in by_source.items() if other != source]
            terms = [(-gap(p[t][1], whole[t][1]), t.encode()) for t in kept if p[t][0] and p[t][1] > whole[t][1]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, i.decode(), -v, k + 1) for k, (v, i) in enumerate(items)}
    return found


@pytest.mark.parametrize("block, size", [(4096, 2_000_000), (7, 20)])
def test_equals_brute_force(spark, monkeypatch, block, size):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(divergence, "SLICE_TERMS", size)
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "abcdefgÀñß水𝒳" for b in "xyzÉ"]
    rows = [(None, None, None), ("", "en", "empty"), ("a1B a-b", "zz", "s 1"), ("rare", "once only", "s")]
    for _ in range(300):
        lang, source = rng.choice(["en", "en", "de", None, "pt br"]), rng.choice(["s1", "s1", "s2", "S2", "é", None])
        text = rng.choice([" ", "\n", "7", "_"]).join(rng.choice(words[: rng.choice([9, 40])]) for _ in range(rng.randrange(30)))
        rows += [(text.upper() if rng.random() < 0.2 else text, lang, source)] * rng.choice([1, 1, 3])
    table = spark.createDataFrame([(*r, 5) for r in rows], "text string, lang string, source string, count int")
    got = [tuple(r) for r in source_divergence(table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, 10, 10)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_terms_are_counted_once_for_each_document(spark):
    # Invented texts: the same word in two languages, several times in a text and in texts of several parts.
    rows = [("One two TWO two", "en"), ("two", "en"), ("two two", "de"), (None, "de"), ("", "fr"), ("x two", "en")]
    table = spark.createDataFrame(rows, "text string, lang string").repartition(2)
    found = table.select("lang", "text").mapInArrow(_document_counts, "term string, hash long, documents long")
    totals = found.groupBy("term", "hash").sum("documents").collect()
    assert sorted((r[0], r[2]) for r in totals) == [("de two", 1), ("en one", 1), ("en two", 3), ("en x", 1)]
