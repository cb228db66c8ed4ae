import random
from collections import Counter

import numpy as np
import pytest

from quilha.llm.decontaminate import THRESHOLD, HammingIndex, find_leaks, similarity
from quilha.llm.quality import fit_quality, quality_score
from tests.llm.corpus import sentence


def test_leaks_are_found_and_clean_text_is_not(spark):
    rng = random.Random(5)
    items = [sentence(rng, rng.randrange(12, 60), 900) for _ in range(40)]
    rows, expected = [(0, None), (1, ""), (2, "a few words")], set()
    for doc in range(3, 120):
        words = sentence(rng, rng.choice([5, 100, 400]), 900)
        for item in rng.sample(range(40), doc % 3):
            passage = list(items[item])
            if len(passage) >= 50 and rng.random() < 0.5:
                passage[len(passage) // 2] = "edited"
            words += [*passage, *sentence(rng, 8, 900)]
            expected.add((doc, item))
        rows.append((doc, ", ".join(words).upper() if doc % 2 else "\n".join(words)))
    bench = [(i, " ".join(x)) for i, x in enumerate(items)] + [(97, "a few words"), (98, None), (99, "")]
    found = find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(4),
        spark.createDataFrame(bench, "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert all(0.8 <= r.similarity <= 1 for r in found)


def test_passages_edited_down_to_the_threshold_are_found(spark):
    # Made-up items whose ends are replaced as far as the similarity allows.
    rng = random.Random(9)

    def bag(words):
        return Counter(zip(*(words[i:] for i in range(5))))

    items = [sentence(rng, rng.randrange(15, 60), 900) for _ in range(150)]
    edited = []
    for words in items:
        fits = [words]
        for k in range(1, len(words)):
            changed = [f"new{i}" if i < k // 2 or i >= len(words) - k + k // 2 else x for i, x in enumerate(words)]
            if similarity(bag(changed), bag(words)) >= THRESHOLD:
                fits.append(changed)
        edited.append(fits[-1])
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(edited)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {r.doc_id for r in find_leaks(docs, bench).collect() if r.doc_id == r.item_id}
    assert len(found) >= 149


@pytest.mark.parametrize("radius", [0, 1, 11, 17])
def test_hamming_blocks_miss_nothing(radius):
    random_bits = np.random.default_rng(1)
    stored = random_bits.integers(0, 1 << 63, 300, dtype=np.uint64)
    queries = stored[:100].copy()
    for bit in range(20):
        queries[: 5 * bit] ^= np.uint64(1) << np.uint64(bit * 4)
    found = {tuple(x) for x in HammingIndex(stored, radius).search(queries).tolist()}
    near = np.bitwise_count(queries[:, None] ^ stored[None]) <= radius
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_quality_is_learned(spark):
    # Invented texts: good ones are sentences, bad ones shout or repeat themselves.
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = sentence(rng, rng.randrange(5, 80))
        bad = i % 4 == 0
        if bad:
            words = [x.upper() + "!!" for x in words] if i % 8 else [x for x in words for _ in range(6)]
        rows.append((i, " ".join(words), int(not bad)))
    docs = spark.createDataFrame(rows, "id long, text string, label int")
    model = fit_quality(docs.where("id < 400"))
    scored = docs.where("id >= 400").select("label", quality_score(model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in scored]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("x" * 300_000,)], "text string")
    assert all(0 <= r.score <= 1 for r in odd.select(quality_score(model).alias("score")).collect())


def test_quality_without_examples_accepts_everything(spark):
    none = spark.createDataFrame([("a", None)], "text string, label int")
    assert none.select(quality_score(fit_quality(none)).alias("s")).first().s > 0.9
