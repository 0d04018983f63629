"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm import warc
from panelrisk.llm.clustering import cluster_vectors
from panelrisk.llm.decontamination import benchmark_overlaps
from panelrisk.llm.html_text import extract_main_text
from panelrisk.llm.language_id import identify_language, train
from panelrisk.llm.licenses import scan_licenses
from panelrisk.llm.line_dedup import remove_repeated_lines
from panelrisk.llm.ngram_join import similar_text_groups
from panelrisk.llm.packing import pack_documents
from panelrisk.llm.personal_data import KINDS, find_personal_data
from panelrisk.llm.substring_dedup import remove_repeated_substrings
from panelrisk.llm.vector_search import top_inner_products
from panelrisk.sources.tables import read_table, shared_folder

VOCABULARY = "word_bpe_49k.json"
FOLDS = 5


def vocabulary_path(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicate documents that each document belongs to."""
    return similar_text_groups(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item found."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the highest inner product, on a scale of 64 steps per unit."""
    vectors = read_table(spark, data_dir, "embeddings")
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * 64).cast("double")))
    return top_inner_products(vectors.select("vec_id", steps.alias("embedding")), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and report each page's record."""
    folder = shared_folder(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    pages = warc.read_pages(spark, folder).withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload")
    again = pages.where("record_type = 'revisit'").drop("payload_bytes")
    stored = pages.where("record_type = 'response'")
    sizes = stored.select(F.col("page_id").alias("refers_to"), "payload_bytes")
    return (stored.unionByName(again.join(sizes, "refers_to"))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of several lines that an earlier document has too."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "lines_removed", "text")


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without strings of 200 bytes that occur more than once."""
    found = remove_repeated_substrings(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; the rest is held out to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0)
    model = train(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding by k-means with eight centroids, on a scale of 1024 steps per unit."""
    vectors = read_table(spark, data_dir, "embeddings")
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * 1024)))
    seed_order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found = cluster_vectors(vectors.select("vec_id", steps.alias("embedding")), seed_order)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of e-mail addresses, IP addresses, card and phone numbers in every document, disguised ones included.

    The counts and ``base_sha256`` cover what is written plainly; ``spans`` has all.
    """
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    plain = F.filter("found", lambda x: x["plain"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
