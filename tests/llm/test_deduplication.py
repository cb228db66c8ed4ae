import re

import pytest

from quilha.llm import jaccard_join, repeats
from quilha.llm.components import connected_components
from quilha.llm.jaccard_join import jaccard_links
from quilha.llm.repeats import level_lengths, remove_repeats
from tests.llm.corpus import brute_links, brute_unrepeated, copies_corpus

DOCUMENT = "doc_id long, text string"


@pytest.mark.parametrize("seed", [1, 2])
def test_links_match_brute_force(spark, seed):
    rows = copies_corpus(seed)
    found = jaccard_links(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == brute_links(rows)


def test_large_buckets_are_split_and_tiled(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LEAF", 6)
    base = [f"t{i}" for i in range(80)]
    rows = [(i, " ".join([*base[: i % 70], f"new{i}", *base[i % 70 + 1 :]])) for i in range(30)]
    found = jaccard_links(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == brute_links(rows)


def test_links_of_odd_rows(spark):
    frame = "doc_id long, text string, size string, bucket string"
    rows = [(None, "a b c d e f", "x", "y"), (5, "a b c d e f", None, "y"), (5, "a b c d e f", "x", None), (7, None, "", "")]
    found = sorted(jaccard_links(spark.createDataFrame(rows, frame)).collect(), key=str)
    assert [(r.doc_id, r.class_id, r.n_links) for r in found] == [(5, 5, 0), (7, 7, 0), (None, None, 0)]
    assert jaccard_links(spark.createDataFrame([], frame)).count() == 0


@pytest.mark.parametrize("window", [2, 13, 30])
def test_unrepeated_words_match_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "CHUNK_DOCUMENTS", 5)
    monkeypatch.setattr(repeats, "CHUNKS_PER_PART", 2)
    rows = copies_corpus(3)
    found = remove_repeats(spark.createDataFrame(rows, DOCUMENT), window).collect()
    tidy = {r.doc_id: (r.n_words, r.n_removed, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text))) for r in found}
    assert tidy == brute_unrepeated(rows, window)


def test_unrepeated_words_of_odd_rows(spark):
    text = " ".join(f"x{i}" for i in range(20))
    rows = [(None, text, 1), (3, text, 2), (3, text, 3), (9, None, 4)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, chunk int")).collect()
    assert sorted(((r.doc_id, r.n_removed, r.text == text) for r in found), key=str) == [
        (3, 0, True), (3, 0, True), (9, 0, False), (None, 20, False),
    ]
    assert remove_repeats(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_levels_at_most_double():
    for window in (2, 7, 8, 13, 14, 15, 50, 100):
        lengths = level_lengths(window)
        assert lengths[-1] == window and len(lengths) > 1
        assert all(a < b <= 2 * a for a, b in zip(lengths, lengths[1:]))


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(8, 60)] + [(3, 7), (3, 3)]
    found = connected_components(spark.createDataFrame(chain + star, "a long, b long"))
    expected = {i: 100 for i in range(100, 141)} | {i: 3 for i in [3, *range(7, 60)]}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and dict(rows) == expected
