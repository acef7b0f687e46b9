import numpy as np
import pytest

from castmart.llm import language
from castmart.llm.sampling import bounded_sample
from tests.llm.corpus import BLANK_TEXTS, SYLLABLES, TextGenerator
from tests.support import assert_same_rows

LABELLED_SCHEMA = "text string, lang string"


def generate_examples(count, min_words, max_words, seed):
    generators = {lang: TextGenerator(lang, seed) for lang in SYLLABLES}
    return [
        (generators[lang].text(min_words, max_words), lang)
        for lang in generators
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(frame):
    edge_cases = [(None, "aa"), ("123", "zz"), ("unlabelled", None)]
    return language.train_language_model(
        frame(LABELLED_SCHEMA, generate_examples(150, 5, 80, seed=1) + edge_cases)
    )


def test_sparse_model_classifies_unseen_texts(frame, model):
    predictions_df = language.identify_language(
        frame(LABELLED_SCHEMA, generate_examples(200, 6, 200, seed=2)), model
    )
    assert model.languages == ("aa", "bb", "cc")
    assert predictions_df.filter("lang != lang_pred OR score < 0.5").isEmpty()
    assert 0 < np.count_nonzero(model.weights) < 0.05 * model.weights.size


def test_scores_are_calibrated_where_languages_overlap(frame):
    def assign_noisy_labels(rows):
        return [
            (text, "aa" if n % 4 == 0 else "bb") for n, (text, _) in enumerate(rows)
        ]

    model = language.train_language_model(
        frame(
            LABELLED_SCHEMA, assign_noisy_labels(generate_examples(300, 10, 30, seed=3))
        )
    )
    held_out_df = frame(
        LABELLED_SCHEMA, assign_noisy_labels(generate_examples(300, 10, 30, seed=4))
    )
    predictions_df = language.identify_language(held_out_df, model)
    accuracy, confidence = predictions_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert model.temperature != 1
    assert confidence == pytest.approx(accuracy, abs=0.05)


def test_prediction_uses_full_text(frame, model):
    text = f"{TextGenerator('aa').text(500)} {TextGenerator('cc').text(400_000)}"
    assert (
        language.identify_language(frame("text string", [(text,)]), model).first()[1]
        == "cc"
    )


def test_handles_texts_without_letters_duplicates_and_column_collisions(frame, model):
    texts = [*BLANK_TEXTS, "12 + 3 = 15 😀", "", "\N{COMBINING ACUTE ACCENT}"]
    docs = frame("body string, score string", [(text, "mine") for text in texts])
    predictions_df = language.identify_language(docs, model, "body")
    assert predictions_df.columns == ["body", "score", "lang_pred"]
    assert_same_rows(predictions_df, [(text, 0.0, "und") for text in texts])


@pytest.mark.parametrize("label, verdict", [(None, ("und", 0.0)), ("aa", ("aa", 1.0))])
def test_trains_with_zero_or_one_label(frame, label, verdict):
    docs = frame(LABELLED_SCHEMA, [("some words", label)])
    predictions_df = language.identify_language(
        docs, language.train_language_model(docs, epochs=1)
    )
    assert predictions_df.first()[2:] == verdict


def test_learns_from_one_example_per_language(frame):
    model = language.train_language_model(
        frame(LABELLED_SCHEMA, generate_examples(1, 60, 60, seed=5))
    )
    predictions_df = language.identify_language(
        frame(LABELLED_SCHEMA, generate_examples(20, 30, 60, seed=6)), model
    )
    assert predictions_df.filter("lang != lang_pred").isEmpty()


def test_stronger_l1_penalty_increases_sparsity():
    linear_terms = np.linspace(-1, 1, 101)
    squared_gradients = np.ones(101)
    low_l1_weights, high_l1_weights = (
        language.FtrlSettings(l1=l1).weights(linear_terms, squared_gradients)
        for l1 in (0.105, 0.505)
    )
    assert (np.count_nonzero(low_l1_weights), np.count_nonzero(high_l1_weights)) == (
        90,
        50,
    )


def test_samples_are_bounded_distinct_and_independent_of_partitioning(spark):
    df = spark.range(9_000).selectExpr("least(id, 200) AS value", "id < 10 AS is_rare")
    sample_df = bounded_sample(df, 100, by="is_rare")
    assert dict(sample_df.distinct().groupBy("is_rare").count().collect()) == {
        True: 10,
        False: 100,
    }
    assert_same_rows(bounded_sample(df.repartition(3), 100, by="is_rare"), sample_df)
    assert bounded_sample(df, 100).count() == 100
