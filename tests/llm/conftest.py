"""Fixtures for corpus data directories. All rows are synthetic, and many are deliberate edge cases."""

from __future__ import annotations

import math

import pytest

from tests.llm.corpus import BLANK_TEXTS, TABLES, TextGenerator
from tests.support import write_rows


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in TABLES:
        write_rows(data_dir / f"{table.name}.parquet", table.schema, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    generator = TextGenerator()
    item = generator.text(20)
    base_text = generator.text(200)
    texts = [
        *BLANK_TEXTS,
        "12 345 !",
        "a",
        "A",
        "É",
        "é",
        "\0",
        "x" * 5_000,
        generator.text(30_000),
    ]
    texts += [
        base_text,
        base_text,
        base_text.upper(),
        generator.edited(base_text, 1),
        f"{base_text} {item}",
        "江戸 😀",
    ]
    urls = [None, "", "no scheme", "://", "http://NET", "http://a.NET?/x", "a://\r\n/b"]
    urls += ["http://example.net/en/1", "http://badexample.net/en/", "http://a.net:80/"]
    urls += ["x://É.org/fr/#://b.net/"]
    pages = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        "\r\n\r\nWARC/1.1\r\n" * 9,
    ]
    vectors = [None, [], [0.0, 0.0], [None, 1.0], [math.nan, 1.0]]
    vectors += [[1.0, 2.0], [2.0, 4.0], [1.0, 0.0]]
    turns = [(1, 0, "user", None), (1, 1, "assistant", "a"), (1, 1, "assistant", "a")]
    turns += [
        (1, 1, None, "<|im_end|>\n"),
        (1, None, "assistant", "😀<\\|"),
        (2, -3, "user", ""),
    ]
    turns += [
        (2, None, "user", "z"),
        (2, None, "assistant", "za"),
        (2, 2**63 - 1, "user", "y"),
    ]
    rows_by_table = {
        "documents": [
            (n - 3, text, [None, "aa"][n % 2], None, 0) for n, text in enumerate(texts)
        ],
        "labels": [(0, None, None), (1, 1, 1), (2, 1, 0), (999, 0, 1)],
        "benchmark": [(1, item), (1, item), (2, None), (3, ""), (None, "a")],
        "pages": [
            (n - 2, url, pages[n % len(pages)]) for n, url in enumerate(urls * 2)
        ],
        "embeddings": [(50 * n, vector, None) for n, vector in enumerate(vectors)],
        "conversations": turns,
    }
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    for table in TABLES:
        write_rows(
            data_dir / f"{table.name}.parquet", table.schema, rows_by_table[table.name]
        )
    return str(data_dir)
