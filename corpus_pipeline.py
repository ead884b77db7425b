"""A training corpus from raw documents, in five stages.

Toxic documents go, then exact copies, then all but one of each group of near
copies. The rest is mixed to the aimed-at languages and encoded to token ids.
Each stage reads the documents that the one before it kept, from a table written
in the session's shared checkpoint folder, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuerank.llm import byte_pairs, toxicity
from valuerank.llm.exact_duplicates import exact_duplicates
from valuerank.llm.mixing import LANGUAGE_WEIGHTS, language_labels, mix_domains
from valuerank.llm.near_duplicates import near_duplicates
from valuerank.session import scratch_path


def _keep(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` (doc_id, kept) keeps, with their own columns."""
    return docs.join(decisions.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold.

    The model learns from the labelled documents of ``docs``; without any, all
    documents stay.
    """
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.keep_clean(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    return _keep(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity 0.8 or more."""
    return _keep(docs, near_duplicates(docs))


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents taken at the rates that bring the languages to their weights."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _keep(docs, mix_domains(docs, language_labels(docs, labels), LANGUAGE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids): byte-level BPE token ids of every document that is left."""
    return byte_pairs.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_languages),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``; returns what the last one gives."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
