import re
from fractions import Fraction
from itertools import combinations

import pytest

from castmart.llm import jaccard, packets, tiles
from tests.llm.corpus import BLANK_TEXTS, TEXT_SCHEMA, TextGenerator
from tests.support import assert_same_rows


def cluster_documents_reference(texts, threshold, shingle_words):
    def extract_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, 1))
        } - {()}

    shingle_sets = [extract_shingles(text) for text in texts]
    min_similarity = Fraction(threshold).limit_denominator()
    clusters = [{doc_id} for doc_id in range(len(texts))]
    link_counts = [0] * len(texts)
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            if right not in clusters[left]:
                for member in (merged := clusters[left] | clusters[right]):
                    clusters[member] = merged
    return [
        (doc_id, len(shingles), min(clusters[doc_id]), link_counts[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


@pytest.fixture(scope="module")
def texts():
    """Generate near-duplicates of varying lengths around the similarity threshold.

    Also includes a chain of successive edits, a large cluster and a shared footer.
    """
    generator = TextGenerator()
    footer = generator.text(40)
    chain = [generator.text(120)]
    frequent_text = generator.text(100)
    texts = [
        *BLANK_TEXTS,
        "a",
        "A",
        "a b",
        "a  B",
        "É",
        "é",
        "a\N{NO-BREAK SPACE}b",
        "a " * 99,
    ]
    for length in [*range(2, 40), 80, 300, 2_000]:
        original = generator.text(length)
        texts += [
            original,
            generator.edited(original, 1 + length // 50),
            f"{original} {footer}",
        ]
        texts += [f"{original} {generator.text(extra_words)}" for extra_words in (1, 3)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 1))
    texts += (
        chain
        + [frequent_text] * 40
        + [generator.edited(frequent_text, 1 + n % 2) for n in range(130)]
    )
    generator.chance.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold, size, boundary",
    [
        (0.85, 4, None),
        (0.85, 4, 0),
        (0.8, 5, 20),
        (2 / 3, 3, 9),
        (0.5, 2, 150),
        (1, 1, None),
    ],
)
def test_clusters_match_brute_force_at_any_size_boundary(
    frame, texts, threshold, size, boundary
):
    clusters_df = jaccard.cluster_near_duplicates(
        frame(TEXT_SCHEMA, enumerate(texts)), threshold, size, boundary
    )
    assert_same_rows(clusters_df, cluster_documents_reference(texts, threshold, size))


def test_preserves_links_with_tiling_limited_fan_out_and_frequent_shingles(
    frame, texts, monkeypatch, as_if_large
):
    monkeypatch.setattr(packets, "MAX_FAN_OUT", 2)
    monkeypatch.setattr(tiles, "TILE_SETS", 25)
    monkeypatch.setattr(tiles, "TILE_SHINGLES", 3_000)
    monkeypatch.setattr(jaccard, "PROBE_FRACTION", 0.3)
    clusters_df = jaccard.cluster_near_duplicates(frame(TEXT_SCHEMA, enumerate(texts)))
    assert_same_rows(clusters_df, cluster_documents_reference(texts, 0.8, 5))


def test_disabling_link_counts_does_not_change_clusters(frame, texts, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SETS", 3)
    clusters_df = jaccard.cluster_near_duplicates(
        frame(TEXT_SCHEMA, enumerate(texts)), count_links=False
    )
    assert_same_rows(
        clusters_df, [row[:3] for row in cluster_documents_reference(texts, 0.8, 5)]
    )


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of rows each scan sends to tiles.

    An all-pairs comparison of 3,000 texts would send 450,000 rows.
    """

    def map_groups_spy(df, *args, map_groups=tiles.map_groups):
        row_counts.append(df.count())
        return map_groups(df, *args)

    row_counts = []
    monkeypatch.setattr(tiles, "TILE_SETS", 20)
    monkeypatch.setattr(tiles, "map_groups", map_groups_spy)
    return row_counts


def test_deduplicates_large_cluster_with_linear_work(frame, shipped):
    template = TextGenerator().text(100)
    docs = frame(TEXT_SCHEMA, [(n, f"{template} visitor {n}") for n in range(3_000)])
    assert [row.doc_id for row in jaccard.drop_near_duplicates(docs).collect()] == [0]
    assert sum(shipped) < 5 * 3_000


def test_clusters_texts_similar_only_to_their_template_with_linear_work(frame, shipped):
    template = TextGenerator().text(100)
    variants = [
        (n, template + "".join(f" {n}-{i}" for i in range(18))) for n in range(1, 3_000)
    ]
    clusters_df = jaccard.cluster_near_duplicates(
        frame(TEXT_SCHEMA, [(0, template), *variants])
    )
    expected = [(0, 2_999, 1), (0, 1, 2_999)]
    assert_same_rows(clusters_df.groupBy("component_id", "n_links").count(), expected)
    assert sum(shipped) < 5 * 3_000


def test_size_boundary_increases_with_inverted_list_length(frame):
    def compute_boundary(list_bits):
        rank = list_bits * jaccard._COUNT_STEPS << jaccard._ID_BITS
        rows = [(size, [rank] * (size // 5 + 2)) for size in (5, 50, 5_000)]
        prefixes_df = frame("size long, prefix array<long>", rows)
        return jaccard.choose_size_boundary(prefixes_df, Fraction(4, 5))

    assert (compute_boundary(1), compute_boundary(16)) == (0, 50)


def test_keeps_one_document_per_cluster_and_preserves_columns(frame):
    text = TextGenerator().text(100)
    expected = [
        (1, text, 0),
        (4, None, 0),
        (5, "", 0),
        (6, "b", 0),
        (None, text, 0),
        (None, text, 0),
    ]
    duplicates = [
        *expected[:2],
        (2, text.upper(), 0),
        (3, f"{text} more", 0),
        (6, "a", 0),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        frame(f"{TEXT_SCHEMA}, component_id int", duplicates + expected)
    )
    assert deduplicated_df.columns == ["doc_id", "text", "component_id"]
    assert_same_rows(deduplicated_df, expected)
