"""Convert raw documents to token ids for training: four filter stages, then tokenization.

Each stage takes a SparkSession, the previous stage's output, and the directory of input tables.
The filters return rows unchanged, preserving any extra columns. Every stage accepts an empty
DataFrame.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from castmart.llm import decontamination, jaccard, language, tokens, toxicity
from castmart.llm.batches import filter_by_annotation
from castmart.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from castmart.runtime.scratch import create_scratch_folder, pin, scratch_scope
from castmart.runtime.session import get_session

# Keep a document if its top language is at least as probable as all the others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters or a low-confidence language prediction.

    The model is trained on the documents' ``lang`` column. If no document is labelled, every text
    that contains a letter is kept. Duplicate rows are kept or dropped together.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(language.LETTER))
    predict_language = partial(language.identify_language, model=model)
    return filter_by_annotation(
        docs, predict_language, col("score") >= MIN_LANGUAGE_SCORE
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a significant toxic passage, using a model trained on ``labels``.

    Null and empty texts are kept. Nothing is dropped if either class is missing from the labels.
    Duplicate rows are kept or dropped together.
    """
    model = toxicity.train_toxicity_model(docs, LABELS.read(spark, sf_dir))
    return filter_by_annotation(
        docs, partial(toxicity.score_toxicity, model=model), col("predicted") == 0
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles. Blank texts and rows with a
    null id are kept. Rows that share an id are deduplicated to one row.
    """
    return jaccard.drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the ``benchmark`` table.

    Null and empty texts are kept. Rows that share an id are kept or dropped together.
    """
    return decontamination.drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a flag for round-trip decoding.

    All rows are kept. Null and empty texts produce no tokens.
    """
    return tokens.encode(docs, tokens.load_tokenizer(spark)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in shared scratch space, so losing an executor
    only reruns that executor's tasks. A stage's intermediate tables are deleted when it completes.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = pin(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("out", help="a new Parquet folder for the result")
    args = parser.parse_args()
    with scratch_scope():
        run(get_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
