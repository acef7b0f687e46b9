"""The insults here are made up for the tests."""

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from castmart.llm import toxicity
from castmart.llm.toxicity import (
    find_maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import BLANK_TEXTS, TEXT_SCHEMA, TextGenerator
from tests.support import assert_same_rows, large_data_paths

INSULTS = ["glurk", "snivvy", "plaggo", "plaggish", "plagged"]
LABELLED_SCHEMA = f"{TEXT_SCHEMA}, toxic int"


def find_segments_reference(scores, offset=0):
    """Find the shortest maximum-sum segment by brute force, then recurse on both sides of it."""
    spans = [(start, stop) for stop in range(len(scores) + 1) for start in range(stop)]
    start, stop = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:stop]) <= 0:
        return []
    best_segment = offset + start, offset + stop - 1, sum(scores[start:stop])
    right_segments = find_segments_reference(scores[stop:], offset + stop)
    return [
        *find_segments_reference(scores[:start], offset),
        best_segment,
        *right_segments,
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_linear_scan_finds_all_maximal_segments(scores):
    positions = [position for position, score in enumerate(scores) if score > 0]
    result = find_maximal_segments(
        positions, [scores[position] for position in positions], cost=2
    )
    assert result == find_segments_reference(scores)


def generate_examples(count, seed):
    generator, rows = TextGenerator(seed=seed), []
    for doc_id in range(count):
        words = generator.text(5, 300).split()
        is_toxic = doc_id % 8 == 0
        for insult in generator.chance.choices(
            INSULTS, k=is_toxic * (1 + len(words) // 50)
        ):
            words.insert(generator.chance.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words), int(is_toxic)))
    return rows


@pytest.fixture(scope="module")
def model(frame):
    """Train on examples of which a third duplicate one toxic text, plus some edge-case rows."""
    rows = generate_examples(800, seed=1)
    rows += [(1_000 + n, rows[0][1], 1) for n in range(400)]
    rows += [(None, "glurk", 0), (2_000, None, 1), (2_001, "glurk", None), rows[1]]
    return train_toxicity_model(
        frame(LABELLED_SCHEMA, rows), frame(LABELLED_SCHEMA, rows)
    )


def test_classifies_unseen_texts(frame, model):
    result = score_toxicity(
        frame(LABELLED_SCHEMA, generate_examples(800, seed=2)), model
    ).collect()
    assert sum(row.predicted != row.toxic for row in result) <= 4
    assert all(0 <= row.score <= 1 for row in result)
    assert all(
        row.predicted == (row.score >= 0.5) == bool(row.passages) for row in result
    )


def test_locates_all_toxic_passages_in_long_text(frame, model):
    generator = TextGenerator(seed=3)
    passages = ["Glurk, you SNIVVY plaggo", "snivvy—plagging glurk"]
    text = f"é😀 {passages[0]}! {generator.text(100_000)}\n“{passages[1]}”"
    toxic_df = frame(TEXT_SCHEMA, [(1, text)])
    clean_df = frame(TEXT_SCHEMA, [(2, generator.text(100_000))])
    result = score_toxicity(toxic_df, model).first().passages
    assert [text[passage.start : passage.stop] for passage in result] == passages
    assert not score_toxicity(clean_df, model).first().predicted


def test_word_sharing_prefix_with_one_insult_is_not_toxic(frame, model):
    docs = frame(
        TEXT_SCHEMA, [(1, f"{TextGenerator().text(50)} glurkington {'snivel ' * 99}")]
    )
    assert not score_toxicity(docs, model).first().predicted


def test_handles_blank_texts_duplicates_and_column_collisions(frame, model):
    docs = frame(
        "text string, score string", [(text, "mine") for text in BLANK_TEXTS * 2]
    )
    result = score_toxicity(docs, model).collect()
    assert len(result) == 6
    assert all(
        0 <= row.score < 0.1 and not row.predicted and not row.passages
        for row in result
    )


@pytest.mark.parametrize("label", [0, 1, None])
def test_single_class_training_yields_no_toxic_predictions(frame, label):
    docs = frame(LABELLED_SCHEMA, [(n, f"glurk {n}", label) for n in range(9)])
    assert (
        score_toxicity(docs, train_toxicity_model(docs, docs))
        .where("predicted = 1")
        .isEmpty()
    )


def test_repeated_insult_merges_into_single_passage(frame, model):
    generator = TextGenerator(seed=4)
    text = " ".join(f"glurk {generator.text(7)}" for _ in range(80)) + " glurk"
    result = score_toxicity(frame(TEXT_SCHEMA, [(1, text)]), model).first()
    assert [(passage.start, passage.stop) for passage in result.passages] == [
        (0, len(text))
    ]


def test_repetition_damping_applies_only_to_low_weight_words(frame):
    words = toxicity.TokenizedTexts.of(pa.array(["meh glurk"]))
    lexicon = pd.Series([1.0, 3.0], toxicity._hash_tokens(words)[0])
    model = toxicity.ToxicityModel(lexicon, toxicity.GumbelCalibration())
    result = score_toxicity(
        frame(TEXT_SCHEMA, [(1, "meh " * 500), (2, "glurk " * 500)]), model
    )
    assert {row.doc_id: row.predicted for row in result.collect()} == {1: 0, 2: 1}


def test_duplicates_share_a_vote_but_partially_overlapping_texts_do_not(frame):
    generator = TextGenerator(seed=5)
    shared_passage = generator.text(100)
    duplicate_text = generator.text(300)
    base_text = generator.text(300)
    texts = [f"{shared_passage} {generator.text(100)}" for _ in range(100)]
    texts += [duplicate_text] * 100 + [
        generator.edited(base_text, 1) for _ in range(100)
    ]
    votes = toxicity._assign_folds_and_votes(
        frame(LABELLED_SCHEMA, [(n, text, 1) for n, text in enumerate(texts)])
    ).table
    totals = dict(votes.groupBy((votes.doc_id / 100).cast("int")).sum("vote").collect())
    assert totals[0] >= 98 and totals[1] == pytest.approx(1) and totals[2] < 3


def test_weights_beyond_lexicon_size_are_still_applied(frame):
    rows = generate_examples(200, seed=6) + [
        (200 + n, text, 0) for n, text in enumerate(BLANK_TEXTS * 2)
    ]
    docs = frame(LABELLED_SCHEMA, rows)
    full_model, split_model = (
        train_toxicity_model(docs, docs, lexicon_size=size) for size in (10**6, 2)
    )
    assert len(split_model.lexicon) <= 2
    with large_data_paths():
        result = score_toxicity(docs, split_model)
    columns = ["* EXCEPT (passages)", "string(passages.start)", "string(passages.stop)"]
    assert_same_rows(
        result.selectExpr(*columns),
        score_toxicity(docs, full_model).selectExpr(*columns),
    )
