import os
import zlib
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from quilha.llm import packing
from quilha.llm.packing import Mixture, load_tokenizer, pack_documents, sequences


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_fast_tokenizer_gives_the_same_ids(tokenizer):
    text = open(tokenizer, encoding="utf-8").read()
    fast, general = load_tokenizer(text), packing._general(text)
    for sample in ["", " ", "a  b\n\n c<|endoftext|> d  ", "I'm here 12 é\t\tx", "ÑANDÚ'll    x" * 9, "aaaa" * 500]:
        assert fast(sample) == general(sample)


def test_very_long_white_space(tokenizer):
    text = open(tokenizer, encoding="utf-8").read()
    for sample in (" " * 2_000_000, "a" + "\n" * 1_500_000 + "b"):
        assert load_tokenizer(text)(sample) == packing._general(text)(sample)


@pytest.mark.parametrize("weights", [(1000003, 50, 7000, 1), (1, 1, 1, 1), (0.5, 3, 0.001, 10)])
def test_every_window_holds_the_mixture(monkeypatch, weights):
    monkeypatch.setattr(packing, "BLOCK", 5)
    packing._plan.cache_clear()
    mixture = Mixture((100003, 50, 7000, 1), tuple(map(Fraction, weights)), 4096)
    last, block = np.zeros(4, dtype=np.int64), 0
    while last.sum() < mixture.total:
        plan = mixture.plan(block)
        assert (plan[0] == last).all() and (np.diff(plan, axis=0) >= 0).all()
        served = np.diff(plan, axis=0)
        assert (served[:-1].sum(axis=1) == 4096).all()
        if (plan[-1] < mixture.sizes).all():  # no queue has run dry: shares hold to within two tokens
            assert np.abs(served - 4096 * np.array(weights) / sum(weights)).max() <= 2
        last, block = plan[-1], block + 1
    assert tuple(last) == mixture.sizes
    packing._plan.cache_clear()


def test_every_token_is_packed_once(spark, tokenizer):
    # Invented texts; sources include a null one and one that holds most rows.
    texts = ["", None, "word " * 900, "short text", "é" * 50]
    rows = [(i, texts[i % 5], [None, "a", "a", "a", "b"][i % 5 if i % 7 else 1], i) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, task int").repartition(5)
    pieces = pack_documents(docs, tokenizer, length=128, window=4)
    found = pieces.collect()
    encode = load_tokenizer(open(tokenizer, encoding="utf-8").read())
    own, packed = defaultdict(dict), defaultdict(dict)
    for r in found:
        own[r.doc_id][r.start] = r.ids
        packed[r.sequence_id][r.offset] = r.length
        assert len(r.ids) == 4 * r.length
    for doc, text, *_ in rows:
        ids = b"".join(v for _, v in sorted(own[doc].items()))
        assert zlib.crc32(ids) == zlib.crc32(np.array([*encode(text or ""), 1], dtype="<u4").tobytes())
    for sequence, parts in packed.items():
        end = 0
        for offset, size in sorted(parts.items()):
            assert offset == end
            end += size
        assert end == 128 or sequence == max(packed)
    whole = sequences(pieces, 128).collect()
    assert len(whole) == len(packed) and sum(r.n_padding for r in whole) < 128


def test_rare_sources_share_a_queue_and_empty_tables_pack_to_nothing(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "MOST_QUEUES", 2)
    docs = spark.createDataFrame([(i, f"text {i}", f"s{i}") for i in range(9)], "doc_id long, text string, source string")
    assert {r.doc_id for r in pack_documents(docs, tokenizer).collect()} == set(range(9))
    assert pack_documents(docs.limit(0), tokenizer).count() == 0
