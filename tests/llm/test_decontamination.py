import pytest
from hypothesis import given
from hypothesis import strategies as st

from castmart.llm.decontamination import (
    SearchSettings,
    find_benchmark_matches,
    find_closest_substring,
    contamination_report,
    drop_contaminated,
)
from tests.llm.corpus import BLANK_TEXTS, TEXT_SCHEMA, TextGenerator
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"


def find_closest_match_reference(item, text):
    """Return the best substring match's edit distance and end position via dynamic programming."""
    column = list(range(len(item) + 1))
    candidates = [(len(item), 0)]
    for end, word in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, item_word in enumerate(item):
            gap_cost = 1 + min(prev_column[i + 1], column[i])
            column.append(min(prev_column[i] + (item_word != word), gap_cost))
        candidates.append((column[-1], end))
    return min(candidates)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert find_closest_substring(item, text) == find_closest_match_reference(
        item, text
    )


@pytest.mark.parametrize("block_chars", [2**21, 700])
def test_matches_meet_target_recall_without_false_positives(frame, block_chars):
    generator = TextGenerator()
    items = [
        generator.text(length) for length in (5, 9, 14, 15, 19, 24, 29, 39, 49, 60, 130)
    ]
    texts = [generator.text(0, 60) for _ in range(100)]
    for item in items * 30:
        num_edits = len(item.split()) // 5 + generator.chance.choice([0, 0, 0, 3])
        texts.append(
            f"{generator.text(0, 9)} {generator.edited(item, num_edits)} {generator.text(0, 9)}"
        )
    expected = set()
    for doc_id, text in enumerate(map(str.split, texts)):
        for item_id, item in enumerate(map(str.split, items)):
            distance, end = find_closest_match_reference(item, text)
            if distance <= len(item) // 5:
                expected.add((doc_id, item_id, distance, len(item), end))

    docs = frame(TEXT_SCHEMA, enumerate(texts))
    benchmark_df = frame(ITEM_SCHEMA, enumerate(items))
    actual = set(
        find_benchmark_matches(docs, benchmark_df, block_chars=block_chars).collect()
    )
    assert actual <= expected
    assert len(actual) >= SearchSettings().recall * len(expected) > 200


def test_finds_exact_matches_at_any_position_ignoring_case_and_punctuation(frame):
    generator = TextGenerator()
    item = generator.text(23)
    filler = generator.text(200_000)
    reformatted_item = item.upper().replace(" ", "!! — ")
    texts = [
        item,
        f"{item} {filler}",
        f"{filler}\n{item}",
        reformatted_item,
        f"{item} {item}",
        filler,
    ]
    matches_df = find_benchmark_matches(
        frame(TEXT_SCHEMA, enumerate(texts)), frame(ITEM_SCHEMA, [(7, item)])
    )
    end_positions = [23, 23, 200_023, 23, 23]
    assert_same_rows(
        matches_df,
        [(doc_id, 7, 0, 23, end) for doc_id, end in enumerate(end_positions)],
    )


def test_finds_all_items_sharing_a_template(frame):
    template = TextGenerator().text(30)
    benchmark_df = frame(ITEM_SCHEMA, [(n, f"{template} {n}") for n in range(3_000)])
    matches_df = find_benchmark_matches(
        frame(TEXT_SCHEMA, [(1, f"{template} 7")]), benchmark_df
    )
    assert dict(matches_df.groupBy("edit_distance").count().collect()) == {
        0: 1,
        1: 2_999,
    }


def test_does_not_match_across_document_boundaries(frame):
    words = TextGenerator().words(20)
    docs = frame(
        TEXT_SCHEMA, [(1, " ".join(words[:10])), (2, " ".join(words[10:]))]
    ).coalesce(1)
    assert find_benchmark_matches(
        docs, frame(ITEM_SCHEMA, [(1, " ".join(words))])
    ).isEmpty()


def test_handles_nulls_duplicates_short_items_and_column_collisions(frame):
    item = TextGenerator().text(12)
    benchmark_df = frame(
        ITEM_SCHEMA, [(2, item), (2, item), (1, item), (3, None), (4, ""), (5, "yes")]
    )
    clean_rows = [(n, text, "mine") for n, text in enumerate([*BLANK_TEXTS, "oh yes"])]
    contaminated_rows = [
        (8, "yes", "mine"),
        *[(9, item, "mine")] * 2,
        (None, item, None),
    ]
    docs = frame(f"{TEXT_SCHEMA}, item_id string", clean_rows + contaminated_rows)
    report_df = contamination_report(docs, benchmark_df).drop(
        "edit_distance", "end_word"
    )
    expected = [
        (8, True, 1, 5, 0),
        *((doc_id, True, 2, 1, 0) for doc_id in (9, 9, None)),
    ]
    expected += [
        (n, False, 0, None, int(text == "oh yes")) for n, text, _ in clean_rows
    ]
    assert_same_rows(report_df, expected)
    assert_same_rows(drop_contaminated(docs, benchmark_df), clean_rows)
    assert_same_rows(drop_contaminated(docs, benchmark_df.limit(0)), docs)


def test_rejects_invalid_edit_rate():
    with pytest.raises(ValueError, match="edit_rate"):
        SearchSettings(edit_rate=0.5)


def test_short_items_are_matched_exactly(frame):
    benchmark_df = frame(
        ITEM_SCHEMA, [(1, "a"), (2, "b c"), (3, "d e f"), (4, "g h i j")]
    )
    docs = frame(
        TEXT_SCHEMA, enumerate(["A!", "x b c", "d e f x", "g h i j", "g h x j c b"])
    )
    matches_df = find_benchmark_matches(
        docs, benchmark_df, SearchSettings(edit_rate=0.4)
    )
    assert_same_rows(
        matches_df, [(0, 1, 0, 1, 1), (1, 2, 0, 2, 3), (2, 3, 0, 3, 3), (3, 4, 0, 4, 4)]
    )
