"""Tests for the predefined corpus queries on sample, edge-case and empty tables."""

import pytest

from castmart.llm import queries, statements
from castmart.llm.tables import DOCUMENTS, LABELS
from castmart.runtime.threads import map_concurrently
from tests.llm.corpus import assert_matches_sql, fetch_sql_rows
from tests.support import assert_same_rows

DATA_SETS = ["sample_dir", "odd_corpus", "empty_corpus"]
PER_DOCUMENT_QUERIES = [
    queries.benchmark_contamination,
    queries.document_licenses,
    queries.document_languages,
    queries.document_tokens,
    queries.document_toxicity,
]


@pytest.mark.parametrize("data", DATA_SETS)
def test_queries_match_reference_sql(request, spark, data):
    def get_url_rule_matches(*args):
        verdict_expr = "if(rule IS NULL, NULL, verdict)"
        return queries.url_verdicts(*args).selectExpr(
            "page_id", "host", "path", "rule", verdict_expr
        )

    data_dir = request.getfixturevalue(data)
    cases = {
        queries.archived_pages: statements.ARCHIVED_PAGES_SQL,
        queries.similar_documents: statements.SIMILAR_DOCUMENTS_SQL,
        get_url_rule_matches: statements.URL_RULE_MATCHES_SQL,
    }
    for query, result_df in map_concurrently(
        spark, lambda query_fn: query_fn(spark, data_dir), cases
    ).items():
        assert_matches_sql(result_df, cases[query], data_dir)


@pytest.mark.parametrize("data", ["odd_corpus", "empty_corpus"])
def test_returns_one_row_per_document(request, spark, data):
    data_dir = request.getfixturevalue(data)
    for rows in map_concurrently(
        spark,
        lambda query_fn: query_fn(spark, data_dir).collect(),
        PER_DOCUMENT_QUERIES,
    ).values():
        expected_ids = fetch_sql_rows("SELECT doc_id FROM documents", data_dir)
        assert_same_rows([(row.doc_id,) for row in rows], expected_ids)


@pytest.mark.parametrize("data", DATA_SETS)
def test_nearest_neighbours_meet_target_recall(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = fetch_sql_rows(statements.EXACT_NEIGHBOURS_SQL, data_dir)
    actual = (
        queries.embedding_neighbours(spark, data_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected)
    assert len(set(actual) & set(expected)) >= 0.9 * len(expected)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(DOCUMENTS.read(spark, sample_dir), "doc_id")
    assert labelled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.99


def test_toxicity_false_positive_rate_and_recall_on_held_out_documents(
    spark, sample_dir
):
    predictions_df = queries.document_toxicity(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(LABELS.read(spark, sample_dir), "doc_id")
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[0] <= 0.02 and positive_rate_by_label[1] >= 0.6
