"""Tests for URL classification. All hosts are fictional."""

import uuid

import pytest
from pyspark.sql.functions import col

from castmart.llm import urls
from tests.llm.corpus import TextGenerator
from tests.support import assert_same_rows

LABELLED_SCHEMA = "url string, is_bad boolean"


@pytest.fixture(scope="module")
def examples():
    slugs, rows = iter(TextGenerator().vocabulary), []
    for n in range(200):
        section = ["news", "sport"][n % 2]
        rows += [
            (f"https://a.test/{section}/{next(slugs)}", n % 20 < 2),
            (f"https://a.test/{section}/{next(slugs)}/print", True),
            (f"https://a.test/tag/{next(slugs)}?page={n}", n % 20 > 0),
            (f"https://a.test/about/{n}.html", None),
            (f"https://b.test/tag/{next(slugs)}", False),
            (
                f"https://b.test/s/{uuid.uuid5(uuid.NAMESPACE_URL, str(n))}"
                + "/x" * (5 + n),
                True,
            ),
        ]
    return [*rows, ("https://c.test/once", True), (None, None)]


def test_templates_generalise_to_unseen_urls(frame, examples, as_if_large):
    expected = {
        "https://a.test/sport/fresh": ("a.test/*/*", "allow"),
        "https://a.test/weather/fresh": ("a.test/*/*", "allow"),
        "https://a.test/news/fresh/print": ("a.test/*/*/print", "block"),
        "http://A.TEST/tag/fresh#top": ("a.test/tag/*", "block"),
        "https://a.test/about/999.html": ("a.test/about/{n}.html", "allow"),
        "https://b.test/tag/fresh": ("b.test/tag/*", "allow"),
        f"https://b.test/s/{'a1' * 20}{'/x' * 9_000}": (
            "b.test/s/{id}/x/x/x/x/**",
            "block",
        ),
        "https://c.test/once": ("c.test/*", "allow"),
        "https://d.test/tag/fresh": ("d.test/*/*", "allow"),
    }
    tree = urls.train_template_tree(frame(LABELLED_SCHEMA, examples))
    result = urls.classify_urls(
        frame("url string", [(url,) for url in expected]), tree
    ).collect()
    assert {row.url: (row.template, row.verdict) for row in result} == expected


def test_longest_matching_rule_overrides_tree(frame):
    tree = urls.train_template_tree(
        frame(LABELLED_SCHEMA, [("x://a.test/ok/1", True)] * 50)
    )
    rules = [urls.Rule("allow", "a.test", "/ok/"), urls.Rule("block", "test")]
    expected = [
        ("x://a.test/ok/1", "a.test", "/ok/1", "a.test/ok/", "allow"),
        ("x://W.A.test/ok/?q", "w.a.test", "/ok/", "a.test/ok/", "allow"),
        ("x://ba.test/ok/", "ba.test", "/ok/", "test/", "block"),
        ("x://a.test/OK/", "a.test", "/OK/", "test/", "block"),
        ("x://Éa.test#/ok/", "Éa.test", "", None, "allow"),
        ("a.test/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages = frame(
        "link string, host int, node int", [(row[0], 1, 2) for row in expected]
    )
    result = urls.classify_urls(pages, tree, rules, url="link")
    assert_same_rows(result.select("link", "host", "path", "rule", "verdict"), expected)
    assert result.filter("node = 2").count() == len(expected)


def test_thin_page_detection_ignores_markup(frame):
    expected = {
        None: None,
        "": True,
        f"<script>{'x' * 999}</script>hi": True,
        "<" * 99_999: True,
    }
    expected[f"<p>{'word ' * 60}</p>"] = False
    html_df = frame("html string", [(page,) for page in expected])
    assert_same_rows(
        html_df.select("html", urls.is_thin_page(col("html"))), expected.items()
    )


def test_paths_diverging_at_deep_segments_get_separate_verdicts(frame):
    prefix = "a.test/a/b/c/d/e/f"
    slugs = TextGenerator().vocabulary[:40]
    verdict_by_suffix = {"ads": "block", "news": "allow"}
    rows = [
        (f"x://{prefix}/{slug}/{suffix}", suffix == "ads")
        for slug in slugs
        for suffix in verdict_by_suffix
    ]
    tree = urls.train_template_tree(frame(LABELLED_SCHEMA, rows))
    pages = frame(
        "url string",
        [(f"x://{prefix}/fresh/{suffix}",) for suffix in verdict_by_suffix],
    )
    result = urls.classify_urls(pages, tree).select("template", "verdict")
    assert_same_rows(
        result,
        [
            (f"{prefix}/*/{suffix}", verdict)
            for suffix, verdict in verdict_by_suffix.items()
        ],
    )
