"""Test each stage of the corpus pipeline."""

import pytest

import corpus_pipeline
from rateloom.llm.tables import SCHEMAS
from rateloom.sources.storage import checkpoint
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, make_df, collect_rows

STAGES = dict(corpus_pipeline.STAGES)


def make_documents_df(spark, texts):
    rows = [
        (doc_id, text, "en", f"source{doc_id % 2}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, SCHEMAS["documents"])


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, monkeypatch):
    # The secret key is synthetic test data.
    secret_text = f"{prose(1)} x9Qz7LmP2vKd8RtW4nYb"
    junk_text = " ".join(f"{word}$$$" for word in words(prose(2)))
    texts = [
        prose(0),
        secret_text,
        junk_text,
        "too short",
        prose(0) + " again",
        *map(prose, range(5, 20)),
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    stage_inputs = {}

    def spy_on_stage(name):
        def run_stage(session, docs, data_dir):
            stage_inputs[name] = docs.collect()
            return STAGES[name](session, docs, data_dir)

        return name, run_stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(spy_on_stage, STAGES)))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    _, filtered, deduplicated, masked, mixed = stage_inputs.values()
    assert sorted(row.doc_id for row in filtered) == [0, 1, *range(4, 20)]
    assert sorted(row.doc_id for row in deduplicated) == [0, 1, *range(5, 20)]
    assert set(masked) - set(deduplicated) == {
        (1, f"{prose(1)} [SECRET]", "en", "source1", len(prose(1)) + 9)
    }
    assert set(mixed) <= set(masked) and all(
        mixed.count(row) == 2 for row in masked if row.source == "source0"
    )
    assert_same_rows(
        pieces_df.filter("start = 0").select("doc_id"), [(row.doc_id,) for row in mixed]
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [3, 4, 5, 6, 8, 9, 50, 50, None, None]),
        (
            "ngram_jaccard_join",
            [-3, -2, -1, 0, 2, 3, 5, 7, 8, 9, 10, 11, 50, None, None, None],
        ),
        ("secret_scan", [row[0] for row in EDGE_CASE_DOCUMENTS]),
    ],
)
def test_filtering_stages_handle_edge_case_rows(spark, name, ids):
    result_df = STAGES[name](
        spark,
        with_conflicting_columns(
            make_df(spark, EDGE_CASE_DOCUMENTS, SCHEMAS["documents"])
        ),
        "",
    )
    assert result_df.dtypes == make_df(spark, [], SCHEMAS["documents"]).dtypes
    assert_same_rows(
        checkpoint(result_df).select("doc_id"), [(doc_id,) for doc_id in ids]
    )


def test_mixing_and_packing_handle_edge_case_rows(spark):
    documents = with_conflicting_columns(
        make_df(spark, EDGE_CASE_DOCUMENTS, SCHEMAS["documents"])
    )
    mixed = collect_rows(STAGES["source_mixing"](spark, documents, ""))
    assert mixed and all(
        words(row[1]) and mixed.count(row) <= 2 * EDGE_CASE_DOCUMENTS.count(row)
        for row in mixed
    )
    assert STAGES["packing"](spark, documents, "").filter("start = 0").count() == len(
        EDGE_CASE_DOCUMENTS
    )


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, name):
    assert STAGES[name](spark, make_documents_df(spark, []), "").collect() == []
