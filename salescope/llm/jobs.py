"""The corpus operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salescope.llm import (
    hash_tree,
    jaccard,
    languages,
    mixing,
    outliers,
    page_text,
    personal_data,
    spelling,
    tiling,
    token_counts,
    token_files,
    url_templates,
    whitening,
)
from salescope.session import run_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 24, and where it would go with a 25th."""
    return hash_tree.assign_shards(documents(spark, folder), hash_tree.even_tree(3, 4, 2))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document for a mix of sources weighted 5, 2 and 1 in turn."""
    return mixing.mix_shares(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    return outliers.judge_quality(documents(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.find_personal_data(documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's url is let through."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    labels = url_templates.labels_by_text(pages, documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    return url_templates.judge_urls(pages, block=["net/", "example.com/de/"], allow=["example.net/en/", "org/fr/"], labels=labels)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group under links of 90 % shared three-word n-grams."""
    return jaccard.similar_groups(documents(spark, folder), width=3, percent=90)


def leaked_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return tiling.benchmark_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the labelled documents that aren't held out."""
    docs = documents(spark, folder)
    return languages.identify_languages(docs, languages.learn_profiles(docs.where(~languages.held_out())))


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into ORC files and locate each in them."""
    path = run_dir(spark, "token_ids")
    token_files.write_token_ids(documents(spark, folder), vocabulary("byte_bpe_50k.json"), path)
    return token_files.token_index(spark, path)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and whether it exceeds 512."""
    return token_counts.count_tokens(documents(spark, folder), vocabulary("byte_bpe_50k.json"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Usual form of every word of seven letters or more that the documents hold twice or more."""
    return spelling.spelling_forms(spelling.count_words(documents(spark, folder)))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 leading principal components, each with variance 1."""
    return whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
