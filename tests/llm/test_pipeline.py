"""Each stage of the corpus pipeline on rows without id, repeated rows and repeated ids."""

import pytest

import corpus_pipeline as pipeline

LONG = " ".join(f"x{i}" for i in range(40))
OTHER = " ".join(f"y{i}" for i in range(40))
ROWS = [(None, LONG, "a"), (None, OTHER, None), (1, LONG, "b"), (1, LONG, "b"), (1, "z " + LONG, "c"), (2, OTHER, None),
        (2, f"{OTHER} {LONG}", ""), (3, None, "d"), (4, "", None), (5, "own words " + LONG, "e")]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, s, len(t or "")) for i, t, s in ROWS], "doc_id long, text string, source string, n_chars long")


def texts(rows) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


def test_repeated_passages_are_cut_row_by_row(spark, docs):
    found = pipeline.cut_repeated_passages(spark, docs, "")
    assert found.columns == docs.columns
    kept = [(None, ""), (None, ""), (1, LONG), (1, LONG), (1, "z " + LONG), (2, OTHER), (2, OTHER), (3, None), (4, ""), (5, "own words")]
    assert sorted(((i, t and t.strip()) for i, t in texts(found)), key=str) == sorted(kept, key=str)


def test_one_of_each_group_stays(spark, docs):
    found = pipeline.keep_one_of_each(spark, docs.where("doc_id is null or doc_id <> 2"), "")
    assert texts(found) == sorted([(i, t) for i, t, _ in ROWS if i not in (2, 5)], key=str)


def test_leaks_go_and_other_rows_stay(spark, docs, workdir):
    spark.createDataFrame([(7, OTHER)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    found = pipeline.drop_benchmark_leaks(spark, docs, workdir)
    assert texts(found) == sorted([(i, t) for i, t, _ in ROWS if i != 2 and t != OTHER], key=str)
