"""Turn the raw documents into packed training windows, in five stages.

1. drop documents that the quality classifier rejects,
2. keep one document of each class of near-duplicate texts,
3. mask secrets,
4. mix the sources to their target weights,
5. tokenise and pack into windows.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last keep the
columns of ``docs``. ``run`` writes each stage's result to the shared checkpoint folder and reads
it back, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm import jaccard_join, packing, quality_classifier, secrets, source_mixing
from airgrid.llm.text import documents, labels
from airgrid.session import run_dir

LEAST_QUALITY = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score at least LEAST_QUALITY; the model learns from all labels."""
    model = quality_classifier.train(docs, labels(spark, data_dir), F.lit(True))
    scored = quality_classifier.score_quality(docs, model)
    return scored.where(F.col("quality_score") >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each class, once if its row is repeated in full; rows without an id stay."""
    copies = jaccard_join.similar_texts(docs).where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    return kept.where("doc_id IS NOT NULL").distinct().union(kept.where("doc_id IS NULL"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return source_mixing.mix_sources(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in windows of 2048."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate texts", keep_one_of_each_text),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed windows of ``documents``."""
    out, docs = run_dir(spark, "corpus_pipeline"), documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out}/stage_{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
