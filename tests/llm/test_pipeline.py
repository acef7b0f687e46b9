"""Tests for the pipeline on a synthetic corpus containing rows for each filter stage to drop."""

import pytest

import corpus_pipeline
from castmart.llm.tables import BENCHMARK, LABELS
from castmart.runtime.scratch import pin
from tests.llm.corpus import TextGenerator
from tests.support import assert_same_rows, write_rows

# The last two column names deliberately collide with columns the stages use internally.
DOC_SCHEMA = "doc_id long, text string, lang string, score string, predicted string"


def test_each_stage_drops_only_its_target_rows(spark, frame, tmp_path, as_if_large):
    generator = TextGenerator()
    item = generator.text(30)
    clean_texts = [generator.text(80, 160) for _ in range(200)]
    rejected_texts_by_stage = {
        "language_id": [None, "", "1 2 3"],
        "toxicity": [
            f"{generator.text(40)} glurk {generator.text(9)} glurk" for _ in range(40)
        ],
        "near_duplicates": [
            clean_texts[0],
            clean_texts[1].upper(),
            generator.edited(clean_texts[2], 1),
        ],
        "decontamination": [
            f"{generator.text(50)} {generator.edited(item, n)}" for n in (0, 2)
        ],
    }
    cases = [(text, None) for text in clean_texts]
    cases += [
        (text, stage)
        for stage, texts in rejected_texts_by_stage.items()
        for text in texts
    ]
    rows = [
        (doc_id, text, "aa", drop_stage, "mine")
        for doc_id, (text, drop_stage) in enumerate(cases)
    ]
    labels = [(row[0], 1, int(row[3] == "toxicity")) for row in rows[::2]]
    write_rows(tmp_path / "labels.parquet", LABELS.schema, labels)
    write_rows(tmp_path / "benchmark.parquet", BENCHMARK.schema, [(1, item)])

    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    docs = frame(DOC_SCHEMA, rows)
    for name, stage in filter_stages:
        docs, rows = pin(stage(spark, docs, str(tmp_path))), [
            r for r in rows if r[3] != name
        ]
        assert_same_rows(docs, rows)
    tokenized_df = tokenize(spark, docs, str(tmp_path))
    assert (
        tokenized_df.filter("round_trip AND n_tokens > 0").count()
        == len(rows)
        == len(clean_texts)
    )


@pytest.mark.parametrize(
    "data, kept", [("empty_corpus", []), ("odd_corpus", [3, 4, 6, 7, 8, 13])]
)
def test_runs_end_to_end_on_edge_case_and_empty_tables(request, spark, data, kept):
    result_df = corpus_pipeline.run(spark, request.getfixturevalue(data))
    assert sorted(row.doc_id for row in result_df.select("doc_id").collect()) == kept
