"""Predefined corpus queries. Each takes a SparkSession and the corpus table directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32

from castmart.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    neighbours,
    tokens,
    toxicity,
    urls,
    warc,
)
from castmart.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from castmart.runtime.scratch import create_scratch_folder

URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or edited."""
    docs = DOCUMENTS.read(spark, data_dir)
    items = BENCHMARK.read(spark, data_dir)
    return decontamination.contamination_report(docs, items)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return an index of its records."""
    pages = PAGES.read(spark, data_dir)
    path = create_scratch_folder(spark, "warc").path
    warc.write_archive(pages.toDF("key", "target_uri", "payload"), path)
    return warc.build_payload_index(warc.read_archive(spark, path)).selectExpr(
        "key AS page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence family that each document declares."""
    docs = DOCUMENTS.read(spark, data_dir)
    return licenses.scan_licenses(docs, licenses.train_license_model(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training for evaluation."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    model = language.train_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_language(
        docs.select("doc_id", "held_out", "text"), model
    )
    return predictions.drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The template tree is trained on rule verdicts. Where no rule matches, thin pages count as bad.
    """
    pages = PAGES.read(spark, data_dir)
    url = col("url")
    rule_verdict = urls.longest_matching_rule(
        urls.extract_host(url), urls.extract_path(url), URL_RULES
    )["verdict"]
    is_bad = coalesce(rule_verdict == urls.BLOCK, urls.is_thin_page(col("html")))
    tree = urls.train_template_tree(pages.withColumn("is_bad", is_bad))
    return urls.classify_urls(pages.select("page_id", "url"), tree, URL_RULES).drop(
        "url"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = spark.read.parquet(EMBEDDINGS.path(spark, data_dir))
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0"), k=5
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = DOCUMENTS.read(spark, data_dir)
    return jaccard.cluster_near_duplicates(docs, threshold=0.85, shingle_words=4)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to its text."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return tokens.encode(docs, tokens.load_tokenizer(spark)).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and find toxic passages, holding out a fifth of the labels."""
    docs = DOCUMENTS.read(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    model = toxicity.train_toxicity_model(
        docs, LABELS.read(spark, data_dir).filter(~is_held_out)
    )
    texts = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    return toxicity.score_toxicity(texts, model).drop("text")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
