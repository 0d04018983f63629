"""Find documents that hold items of a benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.containment import contained, shingle_index


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                       item_text: str = "text", threshold: float = 0.75) -> DataFrame:
    """Pairs of a document and a benchmark item it contains: ``doc_id, item_id, item_shingles, shared_shingles, containment``.

    An item is contained if the document has at least ``threshold`` of its distinct runs of five words
    (lower case, punctuation ignored), wherever they stand.  Documents are searched whole by MinHash
    sketches partitioned by document size; each hit is verified on all shingles.  A test item that shares the
    least allowed number of shingles is overlooked with a probability of one in a million at most.

    Rows with a null id, and null, empty or wordless texts on either side, match nothing.  An item of
    fewer than five words matches only a document with just these words.  Repeated rows give one pair.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = contained(texts, shingle_index(benchmark, item_column, item_text), threshold)
    return (found.groupBy(F.col("id").alias("doc_id"), F.col("item").alias("item_id"))
            .agg(F.max("item_size").cast("long").alias("item_shingles"), F.max("shared").cast("long").alias("shared_shingles"))
            .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.75) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without an id stay."""
    hit = benchmark_overlaps(docs, benchmark, id_column, text_column, threshold=threshold).select(F.col("doc_id").alias(id_column)).distinct()
    return docs.join(hit, id_column, "left_anti").select(docs.columns)
