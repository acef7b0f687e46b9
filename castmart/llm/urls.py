"""Allow or block URLs using explicit rules and a learned tree of path templates.

Each host has a tree with one level per path segment. Numbers and long identifiers are masked up
front. Then, level by level, a segment keeps its own branch only if it is frequent and not found to
be statistically similar to its siblings. The rest merge into ``*``, which pools their subtrees. A
template is blocked when nearly all its labelled URLs are bad, after smoothing towards the overall
rate. The tree is trained on aggregated counts, so skew towards one host is not a bottleneck.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    percentile,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from castmart.llm.batches import temp_column_name
from castmart.operators.skew import LookupTable
from castmart.runtime.scratch import pin

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER = r"\b(?=[a-fA-F-]{0,40}[0-9])(?=[0-9-]{0,40}[a-fA-F])[0-9a-fA-F-]{16,}+"
_COUNT_COLUMNS = ("urls", "labelled", "bad")
# Number of tree levels between materialisations, which keep the query plan small in deep trees.
_LEVELS_PER_PLAN = 8


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching paths prefixed by ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for growing the tree and blocking templates.

    A branch needs at least ``min_urls`` URLs. It is similar to its siblings if its bad-label rate
    is within ``max_errors`` standard errors of theirs. Beyond ``full_depth``, only impure nodes are
    expanded, with no depth limit: those with at least ``min_urls`` URLs, of which some but not all
    are bad. Other nodes need no further splits and end in a single ``**`` wildcard. Purity is
    smoothed with a pseudo-count of ``prior_labels``, and a template is blocked at or above
    ``min_purity``.
    """

    min_urls: int = 10
    max_errors: float = 2.0
    full_depth: int = 6
    prior_labels: float = 5.0
    min_purity: float = 0.8


@dataclass(frozen=True)
class TemplateTree:
    """A trained tree: the ``branches`` kept per level, and ``templates`` with counts and purity.

    ``growing`` holds the nodes expanded at each level beyond the full depth. All tables are keyed
    by ``node``, an array of the host and the path segments up to that level.
    """

    branches: Sequence[LookupTable]
    growing: Mapping[int, LookupTable]
    templates: LookupTable
    settings: TreeSettings


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, in ASCII lowercase."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. Block rules win ties."""
    best_match = lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict == BLOCK, rule.name)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        best_match = when(is_match, rule_struct).otherwise(best_match)
    return best_match


def is_thin_page(html: Column, min_chars: int = 200) -> Column:
    """Flag pages with little text once markup is stripped. Null input returns null.

    This is a weak label for pages that are not worth fetching.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^>]*+>?|\s+"
    return length(regexp_replace(html, markup_pattern, "")) < min_chars


def train_template_tree(
    examples: DataFrame,
    url: str = "url",
    is_bad: str = "is_bad",
    settings: TreeSettings = TreeSettings(),
) -> TemplateTree:
    """Learn templates from all URLs, and their purity from those where ``is_bad`` is not null.

    Rows are not deduplicated. With no rows or no labels, the tree blocks nothing.
    """
    leaves = pin(
        examples.groupBy(_url_to_node(col(url)).alias("node")).agg(
            count("*").alias("urls"),
            count(is_bad).alias("labelled"),
            count_if(col(is_bad).cast("boolean")).alias("bad"),
        )
    )
    global_stats = leaves.agg(F.max(size("node")), F.sum("labelled"), F.sum("bad"))
    max_node_length, n_labelled, n_bad = global_stats.first()
    branches, growing = [], {}
    for depth in range(1, max_node_length or 0):
        if depth > settings.full_depth:
            impure_nodes = LookupTable(
                _find_impure_nodes(leaves, depth, settings), ["node"]
            )
            if impure_nodes.table.isEmpty():
                leaves = _sum_counts_by_node(
                    leaves, _wildcard_suffix(col("node"), depth)
                )
                break
            growing[depth] = impure_nodes
        branches.append(
            LookupTable(_find_distinct_branches(leaves, depth, settings), ["node"])
        )
        routed = _route_to_branches(
            leaves, "node", branches[-1], growing.get(depth), depth
        )
        leaves = pin(_sum_counts_by_node(routed, col("node")))

    # Cap the prior so a template is blocked only on its own evidence, even if most labels are bad.
    prior = min(n_bad / n_labelled, 0.5) if n_labelled else 0.0
    purity = try_divide(
        col("bad") + settings.prior_labels * prior,
        col("labelled") + settings.prior_labels,
    )
    templates = LookupTable(leaves.withColumn("purity", purity), ["node"])
    return TemplateTree(branches, growing, templates, settings)


def classify_urls(
    pages: DataFrame, tree: TemplateTree, rules: Sequence[Rule] = (), url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` columns.

    The verdict comes from the longest matching rule, falling back to the tree. Unseen templates
    have a null purity and are allowed. A URL that is null or lacks ``://`` has an empty host and
    path. All rows are kept, including duplicates. Existing columns with these names are replaced.
    """
    node_col = temp_column_name()
    purity_col = temp_column_name()
    n_levels = max(len(tree.branches), tree.settings.full_depth)
    df = pages.withColumn(
        node_col, _wildcard_suffix(_url_to_node(col(url)), n_levels + 1)
    )
    for depth, branches in enumerate(tree.branches, 1):
        df = _route_to_branches(df, node_col, branches, tree.growing.get(depth), depth)
        if depth % _LEVELS_PER_PLAN == 0:
            df = pin(df)
    df = tree.templates.view({"node": node_col, "purity": purity_col}).attach(df)

    host = extract_host(col(url))
    path = extract_path(col(url))
    rule = longest_matching_rule(host, path, rules)
    tree_verdict = when(col(purity_col) >= tree.settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    new_columns = {
        "host": host,
        "path": path,
        "rule": rule["name"],
        "verdict": coalesce(rule["verdict"], tree_verdict),
        "template": array_join(node_col, "/"),
        "purity": col(purity_col),
    }
    return df.withColumns(new_columns).drop(node_col, purity_col)


def _url_to_node(url: Column) -> Column:
    """Split a URL into its host and path segments, masking numbers and identifiers in the path."""
    masked = regexp_replace(
        regexp_replace(extract_path(url), _IDENTIFIER, "{id}"), "[0-9]+", "{n}"
    )
    return array_prepend(array_remove(split(masked, "/"), ""), extract_host(url))


def _wildcard_suffix(node: Column, depth: int) -> Column:
    """Replace all segments from ``depth`` onwards with a single ``**``."""
    truncated = array_append(F.slice(node, 1, depth), "**")
    return when(size(node) > depth, truncated).otherwise(node)


def _sum_counts_by_node(counts: DataFrame, node: Column) -> DataFrame:
    return counts.groupBy(node.alias("node")).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _find_impure_nodes(
    leaves: DataFrame, depth: int, settings: TreeSettings
) -> DataFrame:
    """Return the frequent parent nodes of a level in which some but not all URLs are bad."""
    parents = _sum_counts_by_node(
        leaves.filter(size("node") > depth), F.slice("node", 1, depth)
    )
    impure_nodes = parents.filter(col("urls") >= settings.min_urls).filter(
        "bad > 0 AND bad < urls"
    )
    return impure_nodes.select("node", lit(True).alias("is_kept"))


def _find_distinct_branches(
    leaves: DataFrame, depth: int, settings: TreeSettings
) -> DataFrame:
    """Return a level's frequent nodes that a two-proportion test can't merge with their siblings.

    The baseline for each node is its pooled rare siblings or, if they have too few labels, the
    median sibling. A node without labels has no evidence of similarity, so its branch is kept.
    """
    children = _sum_counts_by_node(
        leaves.filter(size("node") > depth), F.slice("node", 1, depth + 1)
    )
    children = children.withColumn("parent", F.slice("node", 1, depth))
    is_rare = col("urls") < settings.min_urls
    count_cols = ("labelled", "bad")
    rare_totals = struct(
        *(F.sum(is_rare.cast("int") * col(name)).alias(name) for name in count_cols)
    )
    is_pooled = rare_totals["labelled"] >= settings.min_urls
    median_rate = percentile(
        F.round(try_divide("bad", "labelled"), 3), 0.5, col("labelled")
    )
    total_labelled = F.sum("labelled")
    median_counts = struct(
        total_labelled.alias("labelled"), (median_rate * total_labelled).alias("bad")
    )
    baseline = when(is_pooled, rare_totals).otherwise(median_counts).alias("norm")
    baselines = children.groupBy("parent").agg(baseline, is_pooled.alias("is_pooled"))

    n_node = col("labelled")
    n_baseline = col("norm.labelled")
    pooled_rate = (col("bad") + col("norm.bad")) / (n_node + n_baseline)
    rate_diff = F.abs(col("bad") / n_node - col("norm.bad") / n_baseline)
    std_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_node + 1 / n_baseline))
    is_similar = when(
        n_node > 0, rate_diff <= settings.max_errors * std_error
    ).otherwise(False)
    candidates = LookupTable(baselines, ["parent"]).attach(children.filter(~is_rare))
    # If only one node is similar to the median baseline, it has no sibling to merge with.
    similar_counts = (
        candidates.filter(is_similar).groupBy("parent", "is_pooled").count()
    )
    merge_groups = LookupTable(
        similar_counts.filter("is_pooled OR count > 1").select("parent", "count"),
        ["parent"],
    )
    distinct_branches = merge_groups.attach(candidates).filter(
        ~is_similar | col("count").isNull()
    )
    return distinct_branches.select("node", lit(True).alias("is_kept"))


def _route_to_branches(
    df: DataFrame,
    node_col: str,
    branches: LookupTable,
    growing: LookupTable | None,
    depth: int,
) -> DataFrame:
    """Replace each row's segment at ``depth`` with ``*``, unless it has its own branch.

    If ``growing`` is given, nodes whose parent is not in it are truncated with ``**``.
    """
    prefix_col = temp_column_name()
    is_kept_col = temp_column_name()
    df = df.withColumn(prefix_col, F.slice(node_col, 1, depth + 1))
    joined = branches.view({"node": prefix_col, "is_kept": is_kept_col}).attach(df)
    merged = transform(
        node_col,
        lambda segment, i: when(
            (i == depth) & col(is_kept_col).isNull(), "*"
        ).otherwise(segment),
    )
    df = joined.withColumn(node_col, merged).drop(prefix_col, is_kept_col)
    if growing is None:
        return df
    df = df.withColumn(prefix_col, F.slice(node_col, 1, depth))
    joined = growing.view({"node": prefix_col, "is_kept": is_kept_col}).attach(df)
    truncated = when(col(is_kept_col), col(node_col)).otherwise(
        _wildcard_suffix(col(node_col), depth)
    )
    return joined.withColumn(node_col, truncated).drop(prefix_col, is_kept_col)
