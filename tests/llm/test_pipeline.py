"""Each stage of the corpus pipeline on made-up documents: repeated ids and rows, nulls, and an empty table."""

from __future__ import annotations

import pytest

import corpus_pipeline

PROSE = " ".join(f"the word{i} of {i * 7919 % 1000}" for i in range(60))
OTHER = " ".join(f"in some{i} place and {i * 104729 % 1000}" for i in range(60))
ROWS = [(3, PROSE), (5, PROSE), (5, OTHER), (7, OTHER), (7, OTHER), (None, OTHER), (8, None), (9, "")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("q", "no such text"), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_one_row_of_each_group_stays(spark, docs, folder):
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert left.columns == docs.columns
    assert sorted((r.text or "")[:8] for r in left.collect()) == ["", OTHER[:8], PROSE[:8]]


def test_texts_without_words_go_first(spark, docs, folder):
    left = corpus_pipeline.keep_good_text(spark, docs, folder)
    assert left.count() == 6 and left.where("text is null or text = ''").isEmpty()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, docs, folder, stage):
    assert stage(spark, docs.limit(0), folder).count() == 0
    assert 0 < stage(spark, docs, folder).count() <= len(ROWS)


def test_whole_run(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 2
