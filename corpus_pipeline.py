"""Prepare a text corpus for language-model training.

The documents pass five stages; each works on all that the one before kept and
is written as Parquet in between.  ``run`` applies them to a folder of tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.batches import looked_up, written
from panelrisk.llm.decontamination import remove_contaminated
from panelrisk.llm.language_id import UNKNOWN, identify_language, train
from panelrisk.llm.line_dedup import remove_repeated_lines
from panelrisk.llm.ngram_join import similar_text_groups
from panelrisk.llm.packing import pack_documents
from panelrisk.llm.queries import vocabulary_path

MOST_BITS = 3.0  # times the usual code length; texts that mix languages of the corpus reach two
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is in one of the corpus's languages; other languages, strings of random letters and texts without any letter go."""
    return identify_language(docs, train(docs), most=MOST_BITS).where(F.col("lang_pred") != UNKNOWN).select(COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; a document of which nothing is left goes."""
    cleaned = remove_repeated_lines(docs)
    changed = F.col("lines_removed") > 0
    return (cleaned.where(~changed | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(COLUMNS))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    extra = looked_up(similar_text_groups(docs).where("component_id != doc_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(extra, "doc_id", "left_anti").select(COLUMNS)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))).select(COLUMNS)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; one row per piece of a document."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the documents table in ``sf_dir`` to packed sequences."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
