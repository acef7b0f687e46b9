"""Random text generation and helpers for corpus tests. All words, pages and chats are synthetic."""

from __future__ import annotations

import random
from itertools import accumulate
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from castmart.llm import tables
from castmart.sources.tables import InputTable
from tests.support import assert_same_rows, get_physical_plan

TABLES = [value for value in vars(tables).values() if isinstance(value, InputTable)]
TEXT_SCHEMA = "doc_id long, text string"
BLANK_TEXTS = [None, "", " \t\n"]
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es of or".split(),
    "bb": "sch ung keit ei ch ge be ver zu pf tz au ie en er".split(),
    "cc": "ка ро ми ст на ло ве ти пр до".split(),
}


class TextGenerator:
    """Generate text in a synthetic language with Zipf-like word frequencies."""

    def __init__(self, language: str = "aa", seed: int = 0):
        vocab_rng = random.Random(language)
        self.chance = random.Random(seed)
        word_syllables = (
            vocab_rng.choices(SYLLABLES[language], k=vocab_rng.randint(1, 4))
            for _ in range(4_000)
        )
        self.vocabulary = list(dict.fromkeys(map("".join, word_syllables)))
        self.weights = list(
            accumulate(1 / (rank + 3) for rank in range(len(self.vocabulary)))
        )

    def words(self, count: int) -> list[str]:
        return self.chance.choices(self.vocabulary, cum_weights=self.weights, k=count)

    def text(self, min_words: int, max_words: int | None = None) -> str:
        return " ".join(
            self.words(self.chance.randint(min_words, max_words or min_words))
        )

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with random word substitutions, insertions or deletions."""
        words = text.split()
        for _ in range(num_edits):
            index = self.chance.randrange(len(words))
            num_deleted, num_inserted = self.chance.choice([(1, 1), (0, 1), (1, 0)])
            words[index : index + num_deleted] = self.words(num_inserted)
        return " ".join(words)


def assert_native_plan(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    for operator in (
        "Python",
        "Pandas",
        "Arrow",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    ):
        assert operator not in plan


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            connection.read_parquet(str(path)).create_view(table.name)
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(df, fetch_sql_rows(sql, data_dir))
