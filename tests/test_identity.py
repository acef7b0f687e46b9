"""Tests for alias grouping and entity resolution. All names are fictional."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import explode

from castmart.functions.names import typo_blocking_keys
from castmart.operators import components, typos
from castmart.plans.identity import deduplicate_people, match_people
from castmart.queries import analysis
from castmart.runtime.folders import Folder
from castmart.sources.tables import PERSON_FIELDS, PERSON_SCHEMA
from tests.support import assert_same_rows, fetch_sql_rows


def find_connected_components_reference(edges):
    """Return the connected components of the graph, ignoring null and empty nodes."""
    component_by_node = {node: {node} for edge in edges for node in edge if node}
    for src, dst in edges:
        if src and dst and component_by_node[src] is not component_by_node[dst]:
            smaller, larger = sorted(
                (component_by_node[src], component_by_node[dst]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {frozenset(component) for component in component_by_node.values()}


def labelled(groups):
    return [(member, min(group), len(group)) for group in groups for member in group]


def test_connected_components_handles_chain_star_and_isolated_edges(
    frame, monkeypatch, as_if_large
):
    monkeypatch.setattr(components, "TASK_LINKS", 150)
    chain = random.Random(0).sample(range(1, 1_000), 999)
    edges = [*pairwise(chain), *((5_000, leaf) for leaf in range(5_001, 5_500))]
    edges += [
        (7_000, 7_001),
        (7_001, 7_000),
        (8_000, 8_000),
        (9_000, None),
        (None, None),
    ]
    actual_df = components.connected_components(frame("a long, b long", edges))
    assert_same_rows(actual_df, labelled(find_connected_components_reference(edges)))


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_alias_groups(request, spark, data):
    data_dir = request.getfixturevalue(data)
    groups = find_connected_components_reference(
        fetch_sql_rows("SELECT person_name, original_name FROM people", data_dir)
    )
    assert_same_rows(analysis.name_alias_groups(spark, data_dir), labelled(groups))


# Records grouped by person, primary record first. People are ordered by descending popularity.
PEOPLE = [
    [
        ("Mira Solven", 1, "Acting", "Мира Солвен", 30.0),
        (" MÍRA  SØLVEN", 1, "acting ", "Solven Mira", 12.0),
        ("Meera Solwen", 1, "Acting", "Мира Солвен", 2.0),
        ("Мира Солвен", 0, None, None, None),
    ],
    [("Mira Solven", 1, "Writing", "Mira Solven", 25.0)],
    [("Kit Arno", 1, "Sound", "Kit Arno", 9.0)],
    [("Kit Arno", 2, "Sound", "Kit Arno", 8.0), ("Kitt Arno", 2, None, None, 7.5)],
    [("Kit Arno", None, "Sound", "Kit Arno", 7.0)],
    [("Kit Arno, Jr.", 2, "Sound", "Kit Arno, Jr.", 6.5)],
    [("Extra", 1, "Acting", "Extra", 6.0)],
    [("Extra", 1, "Acting", "Extra", 5.0)],
    [("Extra", 2, "Acting", "Extra", 4.0)],
    [("Extra", 2, "Crew", "Tam Orlo", 3.0), ("Tam Orlo", 2, "Crew", "Tam Orlo", 2.9)],
    [("Extra", 0, "Acting", "Extra", 2.5)],
    [(None, 2, "Art", "", 1.5)],
    [(None, 2, "Art", "", 1.0)],
]


def test_matching_merges_variants_but_not_namesakes_or_placeholders(frame, as_if_large):
    records = [record for person in PEOPLE for record in person]
    raw_df = frame(PERSON_SCHEMA, records + [records[0]] * 99)
    expected = [
        (
            rank,
            row is person[0],
            100 if row is records[0] else 1,
            *row,
            row[0] == "Extra",
        )
        for rank, person in enumerate(PEOPLE, start=1)
        for row in person
    ]
    assert_same_rows(match_people(raw_df), expected)


def test_deduplication_removes_injected_name_variants(frame, sample_dir):
    originals = fetch_sql_rows(
        r"""SELECT * FROM raw_people
        WHERE gender IN (1, 2) AND popularity > 0 AND regexp_full_match(name, '\w+ \w+')
          AND original_name = name
        QUALIFY count(*) OVER (PARTITION BY lower(name)) = 1""",
        sample_dir,
    )
    rng = random.Random(0)
    name_transforms = [
        str.upper,
        lambda name: name.replace("e", "é"),
        lambda name: ", ".join(reversed(name.split())),
        lambda name: name + name[-1],
    ]
    variants = [
        (
            rng.choice(name_transforms)(name),
            rng.choice([gender, 0]),
            department,
            None,
            score / 2,
        )
        for name, gender, department, _, score in rng.sample(originals, 1_000)
    ]
    assert_same_rows(
        deduplicate_people(frame(PERSON_SCHEMA, originals + variants)), originals
    )


def resolve_identity_groups(frame, records):
    groups = defaultdict(set)
    for row in match_people(frame(PERSON_SCHEMA, records)).collect():
        groups[row.person_rank].add(tuple(row[3:-1]))
    return {frozenset(group) for group in groups.values()}


def test_matching_depends_on_attributes_not_blocking_key_or_block_size(frame):
    people = [
        [
            ("Jonathan Smith", 2, "Acting", None, 4.0),
            ("Jonathon Smith", 2, "Acting", None, 4.0),
        ],
        [("Jonathan Smyth", 2, "Acting", None, 1.0)],
        [("Anna Lee", 1, "Acting", "Anna Lee", 30.0)],
        [("Le Ana", 1, "Acting", "Le Ana", 0.6)],
        [("Li Wei", 2, "Acting", "李伟", 2.0), ("李伟", 0, "Acting", "Wei Li", 2.1)],
        [("Li Wei", 2, "Acting", "黎威", 2.0)],
        [("Li Wei", 2, "Acting", "Li Wei", 2.0)],
        [("Sergei Orlov", 2, "Acting", "Сергей Орлов", 2.0)],
        [("Sergei Orlov", 2, "Acting", "Сергій Орлів", 2.0)],
        [("Sergai Orlov", 2, "Acting", None, 2.0)],
        [
            ("Maria Costa", gender, "Acting", None, 5 + n / 10)
            for n, gender in enumerate([1, 1, 0])
        ],
        *([("Maria Costa", 2, f"Trade {n}", None, 5.0)] for n in range(60)),
    ]
    records = [record for person in people for record in person]
    assert resolve_identity_groups(frame, records) == set(map(frozenset, people))


@pytest.mark.parametrize("size", [500, 20_000])
def test_precision_and_recall_on_injected_typos_and_namesakes(frame, size):
    rng, people = random.Random(size), []

    def generate_word():
        return "".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(3))

    def inject_typo(name):
        pos = rng.choice([*range(5), *range(7, 12)])
        first, second = name[pos : pos + 2]
        typo = rng.choice([second, f"x{second}", f"{first}x{second}", second + first])
        return name[:pos] + typo + name[pos + 2 :]

    given_names = [generate_word() for _ in range(20)]
    for _ in range(size):
        name, score = (
            f"{rng.choice(given_names)} {generate_word()}",
            rng.lognormvariate(0.5, 1),
        )
        gender, original_name = rng.choice([1, 2]), rng.choice(
            [None, f"江{len(people)}"]
        )
        people.append([(name, gender, "Acting", original_name, score)])
        if rng.random() < 0.3:
            people[-1].append((inject_typo(name), gender, "Acting", None, score * 1.05))
        if rng.random() < 0.3:
            people.append([(name, 3 - gender, "Acting", None, score)])
            people += [
                [(name, gender, dept, None, score)] for dept in ("Art", "Crew", "Sound")
            ]
        if original_name and rng.random() < 0.3:
            people.append([(name, gender, "Acting", f"李{len(people)}", score * 2)])

    def get_pairs(groups):
        return {frozenset(pair) for group in groups for pair in combinations(group, 2)}

    records = [record for person in people for record in person]
    true_pairs = get_pairs(people)
    predicted_pairs = get_pairs(resolve_identity_groups(frame, records))
    assert len(true_pairs & predicted_pairs) >= 0.98 * len(true_pairs)
    assert len(true_pairs & predicted_pairs) >= 0.9 * len(predicted_pairs)


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_matching_accounts_for_every_row(request, spark, data):
    data_dir = request.getfixturevalue(data)
    actual = analysis.same_person_matching(spark, data_dir).collect()
    restored_rows = [row[3:-1] for row in actual for _ in range(row.n_copies)]
    assert_same_rows(
        restored_rows, fetch_sql_rows("SELECT * FROM raw_people", data_dir)
    )
    ranks = sorted(row.person_rank for row in actual if row.is_primary)
    assert (
        ranks
        == sorted({row.person_rank for row in actual})
        == list(range(1, len(ranks) + 1))
    )


def test_third_record_does_not_prevent_pairwise_match(frame):
    scores = [
        [("Jonathan Smith", 5.1), ("Jonathan Smith", 5.5), ("Jonathon Smith", 5.7)],
        [("Marlena Dovic", 5.1)],
        [("Marlene Dovic", 5.7), ("Marleni Dovic", 5.8)],
        [("Ana Bel", 0.1)],
        [("Anna Bel", 9.0), ("Anna Bell", 20.0), ("Anna Beell", 50.0)],
    ]
    people = [
        [(name, 2, "Acting", None, score) for name, score in person]
        for person in scores
    ]
    records = [record for person in people for record in person]
    assert resolve_identity_groups(frame, records) == set(map(frozenset, people))


def test_checkpoint_size_is_bounded_for_unrelated_names(spark):
    def get_checkpoint_bytes():
        return Folder(spark, spark.conf.get("spark.checkpoint.dir")).size_in_bytes()

    n_rows = 5_000
    name_length = 64
    baseline_bytes = get_checkpoint_bytes()
    raw_df = spark.range(n_rows).selectExpr(
        "sha2(string(id), 256)", "1", "'Art'", "''", "id + 1d"
    )
    assert (
        match_people(raw_df.toDF(*PERSON_FIELDS)).filter("is_primary").count() == n_rows
    )
    assert 0 < get_checkpoint_bytes() - baseline_bytes < 6 * n_rows * name_length


def test_typo_candidates_include_names_sharing_a_blocking_key_within_one_band(
    frame, monkeypatch
):
    monkeypatch.setattr(typos, "BUCKET_KEYS", 500)
    rng = random.Random(0)

    def generate_word():
        return "".join(
            rng.choices("abcж\N{DESERET SMALL LETTER BEE}", k=rng.randint(1, 4))
        )

    names = sorted(
        {
            " ".join(generate_word() for _ in range(rng.randint(1, 3)))
            for _ in range(3_000)
        }
    )
    rows = [(name, rng.randint(-9, 9), rng.choice([1, 2, None])) for name in names]
    df = frame("name string, band long, gender int", rows)
    blocks = defaultdict(list)
    for name, band, gender, key in df.select(
        "*", explode(typo_blocking_keys(df["name"]))
    ).collect():
        blocks[gender, key].append((name, band))
    pairs = (pair for block in blocks.values() for pair in combinations(block, 2))
    candidate_pairs = [pair for pair in pairs if abs(pair[0][1] - pair[1][1]) <= 1]
    expected = {name for pair in candidate_pairs for name, _ in pair}
    actual = {
        row.name
        for row in typos.find_typo_candidates(df, "name", "band", ["gender"]).collect()
    }
    assert 100 < len(expected) < 0.6 * len(names)
    assert expected <= actual
    assert len(actual) < 1.2 * len(expected)
