"""Entity resolution for a table with no primary key: group aliases and deduplicate people."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    nullif,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from castmart.functions.names import (
    is_one_typo_apart,
    name_key,
    normalise_name,
    typo_blocking_keys,
)
from castmart.functions.text import is_ascii, trim_spaces
from castmart.operators.components import connected_components
from castmart.operators.ranking import top_k_per_group, with_row_number
from castmart.operators.skew import LookupTable
from castmart.operators.typos import find_typo_candidates
from castmart.plans.people import raw_rank_order
from castmart.runtime.scratch import pin
from castmart.runtime.threads import run_concurrently
from castmart.sources.tables import PERSON_FIELDS

# A name made up of only these words is a placeholder for an unknown name.
PLACEHOLDER_WORDS = (
    *(
        "actor",
        "actress",
        "anonymous",
        "extra",
        "none",
        "null",
        "performer",
        "person",
        "tba",
    ),
    *("tbd", "uncredited", "unknown", "unnamed", "various"),
)
# The score the source assigns when it has no data on a person.
DEFAULT_SCORE = 0.6

# Attributes that must not conflict between matching records. Null means unknown.
_MATCH_ATTRIBUTES = ("known_department", "known_gender", "known_original")
# Maximum score ratio for names that differ by a doubled letter and by a typo, respectively.
_DOUBLING_SCORE_FACTOR = 3.0
_TYPO_SCORE_FACTOR = 1.1
# Length bounds for typo matching: shorter names one edit apart are distinct names, and longer
# strings are not names.
_TYPO_LENGTHS = (8, 100)


def find_alias_groups(raw_df: DataFrame) -> DataFrame:
    """Group display and original names into connected components, treating each row as an edge.

    Each group is labelled with its minimum name. Groups are only candidate matches: different
    people with the same name also share a group.
    """

    def trim_to_null(column: str) -> Column:
        return nullif(trim_spaces(col(column)), lit("")).alias(column)

    edges_df = raw_df.select(trim_to_null("name"), trim_to_null("original_name"))
    return connected_components(edges_df).toDF("alias_name", "group_name", "n_names")


def match_people(
    raw_df: DataFrame, placeholder_words: Collection[str] = PLACEHOLDER_WORDS
) -> DataFrame:
    """Resolve which raw rows refer to the same person, and rank the deduplicated people.

    Two records match if they share a display or original name after :func:`normalise_name` and
    agree on department, gender and original name, regardless of score. A name in another script is
    therefore linked through the row that contains both. A null attribute matches if all candidates
    have the same value. Fuzzy matches, where names differ by a doubled letter or a typo, also
    require similar scores. No rule depends on name frequency.

    The result has one row per distinct record, with its ``n_copies``. ``person_rank`` identifies
    the person, and ``is_primary`` marks their best-ranked record, which determines that rank.
    ``is_placeholder`` marks a display name such as "Uncredited". A shared placeholder is not
    evidence of a match, so those records are matched on their original names.
    """
    distinct_df = raw_df.groupBy(*PERSON_FIELDS).agg(count("*").alias("n_copies"))
    records_df = pin(_with_match_fields(distinct_df, placeholder_words))
    mentions_df = _extract_mentions(records_df)
    name_links_df, typo_links_df = run_concurrently(
        raw_df.sparkSession,
        lambda: pin(
            _name_links(_canonicalize_spellings(_drop_singleton_blocks(mentions_df)))
        ),
        lambda: pin(_typo_links(mentions_df)),
    )
    components_df = connected_components(name_links_df.union(typo_links_df))
    person_lookup = LookupTable(
        components_df.drop("size").toDF("record", "person"), ["record"]
    )
    records_df = records_df.select(
        "record", "n_copies", *PERSON_FIELDS, "is_placeholder"
    )

    matched_df = pin(person_lookup.attach(records_df, "inner"))
    unmatched_df = person_lookup.missing(records_df).drop("record")
    top_ranked_df = top_k_per_group(matched_df, ["person"], raw_rank_order(), 1).drop(
        "position"
    )
    people_df = unmatched_df.unionByName(top_ranked_df, allowMissingColumns=True)
    primary_df = with_row_number(people_df, raw_rank_order(), "person_rank")
    ranks_df = primary_df.filter(col("person").isNotNull()).select(
        "person", "person_rank", col("record").alias("primary")
    )
    duplicates_df = (
        LookupTable(ranks_df, ["person"])
        .attach(matched_df)
        .filter(col("record") != col("primary"))
    )

    def select_output(df: DataFrame, is_primary: bool) -> DataFrame:
        flag = lit(is_primary).alias("is_primary")
        return df.select(
            "person_rank", flag, "n_copies", *PERSON_FIELDS, "is_placeholder"
        )

    return select_output(primary_df, True).unionByName(
        select_output(duplicates_df, False)
    )


def deduplicate_people(raw_df: DataFrame) -> DataFrame:
    """Deduplicate the raw table to one row per person, so that marts avoid double counting."""
    return match_people(raw_df).filter("is_primary").select(*PERSON_FIELDS)


def _with_match_fields(
    records_df: DataFrame, placeholder_words: Collection[str]
) -> DataFrame:
    def is_placeholder(normalised_name: Column) -> Column:
        return forall(
            split(normalised_name, " "), lambda word: word.isin(*placeholder_words)
        )

    name = col("name")
    original_name = col("original_name")
    gender = col("gender")
    normalised_names = array(
        normalise_name(name),
        normalise_name(when(~original_name.eqNullSafe(name), original_name)),
    )
    department = lower(trim_spaces(col("known_for_department")))
    fields = {
        "record": monotonically_increasing_id(),
        "names": array_distinct(F.filter("names", lambda name: ~is_placeholder(name))),
        "is_placeholder": is_placeholder(col("names")[0]).eqNullSafe(True),
        "known_gender": when(gender.isin(1, 2, 3), gender),
        "known_department": when(~department.isin("", "unknown"), department),
    }
    block_hashes = transform("names", lambda name: xxhash64(name_key(name)))
    return (
        records_df.withColumn("names", normalised_names)
        .withColumns(fields)
        .withColumn("blocks", block_hashes)
    )


def _extract_mentions(records_df: DataFrame) -> DataFrame:
    """Explode to one row per record and ``spelling``, with the hash of its :func:`name_key`.

    If a record has two names, the original is the one in another script, or otherwise the second.
    An original name may have several display names, but a display name has only one original.
    """
    first = get("names", 0)
    second = get("names", 1)
    original_name = when(is_ascii(second) & ~is_ascii(first), first).otherwise(second)
    return (
        records_df.select("*", posexplode("names").alias("at", "spelling"))
        .withColumn("known_original", nullif(original_name, col("spelling")))
        .withColumn("block_hash", get("blocks", "at"))
        .select("record", "spelling", "block_hash", "popularity", *_MATCH_ATTRIBUTES)
    )


def _drop_singleton_blocks(mentions_df: DataFrame) -> DataFrame:
    """Drop mentions with a unique blocking key, as they have no exact match or spelling variant."""
    shared_keys_df = (
        mentions_df.groupBy("block_hash").count().filter("count > 1").drop("count")
    )
    return pin(
        LookupTable(shared_keys_df, ["block_hash"])
        .matching(mentions_df)
        .drop("block_hash")
    )


def _canonicalize_spellings(mentions_df: DataFrame) -> DataFrame:
    """Map spellings linked transitively by single doubled letters to one canonical form."""
    spelling = col("spelling")
    blocking_key = name_key(col("spelling")).alias("block")
    max_score = F.max("popularity").alias("popularity")
    spellings_df = pin(mentions_df.groupBy("spelling").agg(max_score, blocking_key))
    anchors = collect_list(struct(spelling, "popularity")).alias("anchors")
    block_lookup = LookupTable(
        spellings_df.groupBy("block").agg(anchors).filter("size(anchors) > 1"),
        ["block"],
    )
    pairs_df = block_lookup.attach(spellings_df, "inner").withColumn(
        "anchor", explode("anchors")
    )
    matches_df = pairs_df.filter(_matches_anchor(_DOUBLING_SCORE_FACTOR))
    components_df = connected_components(
        pin(matches_df.selectExpr("spelling", "anchor.spelling AS other"))
    )
    canonical_lookup = LookupTable(
        components_df.drop("size").toDF("spelling", "form"), ["spelling"]
    )
    return canonical_lookup.attach(mentions_df).withColumn(
        "spelling", coalesce("form", spelling)
    )


def _name_links(mentions_df: DataFrame) -> DataFrame:
    """Link records with the same name and attributes to one anchor record rather than pairwise.

    Each null attribute is imputed from the records that agree on the preceding attributes, so
    records with the same name in other departments do not affect it.
    """
    group_keys = ["spelling"]
    shared_keys_df = (
        mentions_df.groupBy(group_keys).count().filter("count > 1").drop("count")
    )
    mentions_df = pin(LookupTable(shared_keys_df, group_keys).matching(mentions_df))
    for attribute in _MATCH_ATTRIBUTES:
        unique_value = when(
            F.min(attribute) == F.max(attribute), F.min(attribute)
        ).alias("only")
        has_nulls = bool_or(col(attribute).isNull()).alias("is_open")
        values_df = mentions_df.groupBy(group_keys).agg(unique_value, has_nulls)
        fill_lookup = LookupTable(
            values_df.filter("is_open AND only IS NOT NULL").drop("is_open"), group_keys
        )
        imputed_df = fill_lookup.attach(mentions_df).withColumn(
            attribute, coalesce(attribute, "only")
        )
        mentions_df = imputed_df.drop("only")
        group_keys = [*group_keys, attribute]
    groups_df = mentions_df.groupBy(group_keys).agg(
        F.min("record").alias("anchor"), count("*").alias("n")
    )
    return (
        LookupTable(groups_df.filter("n > 1"), group_keys)
        .attach(mentions_df, "inner")
        .select("record", "anchor")
    )


def _typo_links(mentions_df: DataFrame) -> DataFrame:
    """Link records with names one typo apart, matching attributes and similar scores.

    Blocking uses all three criteria. Each record is compared with the minimum and maximum score
    of each spelling in its own and the adjacent score bands. This yields the same components as
    an all-pairs comparison, at a cost linear in the number of records sharing a name.
    A null original name matches any other, unless several original names occur at similar scores.
    """
    score = col("popularity")
    original_name = col("known_original")
    has_informative_score = (score > 0) & (score != DEFAULT_SCORE)
    mentions_df = mentions_df.filter(
        has_informative_score & length("spelling").between(*_TYPO_LENGTHS)
    )
    # Two scores within the allowed ratio fall in the same or adjacent log-scale bands.
    band = floor(log(_TYPO_SCORE_FACTOR, score))
    attributes = ["known_department", "known_gender"]
    candidates_df = find_typo_candidates(
        mentions_df.withColumn("band", band), "spelling", "band", attributes
    )
    keyed_df = pin(candidates_df).withColumn(
        "key", explode(typo_blocking_keys(col("spelling")))
    )
    shared_key_lookup = LookupTable(
        keyed_df.groupBy("key").count().filter("count > 1").drop("count"), ["key"]
    )
    spelling_lookup = LookupTable(shared_key_lookup.matching(keyed_df), ["spelling"])
    members_df = pin(spelling_lookup.attach(mentions_df.drop("block_hash"), "inner"))

    group_keys = ["spelling", "band", *attributes]
    band_groups = members_df.withColumn(
        "band", explode(sequence(band - 2, band + 2))
    ).groupBy(group_keys)
    conflicts_df = band_groups.agg(
        (F.min(original_name) < F.max(original_name)).alias("is_shared")
    ).filter("is_shared")
    members_df = LookupTable(conflicts_df, group_keys).attach(
        members_df.withColumn("band", band)
    )
    # Block on the original name, and also on an empty key if no original names conflict.
    original_name_keys = array_compact(
        array(original_name, when(col("is_shared").isNull(), ""))
    )
    members_df = pin(members_df.withColumn("pool", explode(original_name_keys)))

    blocking_keys = ["key", "band", "known_department", "known_gender", "pool"]
    member = struct(score, "spelling", original_name, "record")
    min_max_members = array_distinct(array(F.min(member), F.max(member))).alias("ends")
    has_multiple_spellings = (F.min("spelling") < F.max("spelling")).alias("is_mixed")
    blocks_df = (
        members_df.groupBy(*blocking_keys, "spelling", original_name)
        .agg(min_max_members)
        .withColumn("band", explode(sequence(col("band") - 1, col("band") + 1)))
        .groupBy(blocking_keys)
        .agg(flatten(collect_list("ends")).alias("anchors"), has_multiple_spellings)
    )
    pairs_df = LookupTable(blocks_df.filter("is_mixed"), blocking_keys).attach(
        members_df, "inner"
    )
    pairs_df = pairs_df.withColumn("anchor", explode("anchors"))
    original_name_matches = coalesce(
        original_name == col("anchor.known_original"), lit(True)
    )
    matches_df = pairs_df.filter(
        _matches_anchor(_TYPO_SCORE_FACTOR) & original_name_matches
    )
    return matches_df.selectExpr("record", "anchor.record AS anchor")


def _matches_anchor(max_score_ratio: float) -> Column:
    """Check whether a row and its ``anchor`` have spellings one typo apart and similar scores."""
    spelling = col("spelling")
    anchor_spelling = col("anchor.spelling")
    scores = col("popularity"), col("anchor.popularity")
    has_similar_score = greatest(*scores) <= max_score_ratio * least(*scores)
    return (
        (spelling != anchor_spelling)
        & has_similar_score
        & is_one_typo_apart(spelling, anchor_spelling)
    )
