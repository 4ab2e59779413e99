"""Benchmark decontamination by size-partitioned MinHash containment search.

A test item leaks into a document when the document holds at least the given
share of the item's 5-word shingles. Items are far shorter than documents, so
the search is for containment, not resemblance: each item's sketch is its
smallest shingle hashes, and items are grouped by size so that every group has
a sketch long enough to meet any leaking document in at least one hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.session import bounded_broadcast, cut_lineage

WORDS = 5
MIN_CONTAINMENT = 0.75
#: Most rows of a benchmark table that are copied to every task; a larger one is joined by a shuffle.
BROADCAST_ROWS = 500_000


def with_shingles(rows: DataFrame, size: int = WORDS) -> DataFrame:
    """Replace ``text`` by ``shingles``: the distinct hashes of its runs of ``size`` lower-cased words.

    A text of fewer words has its whole sequence as its one run; a null text or
    one without words has none.
    """
    words = F.filter(F.split(F.lower("text"), r"[ \t-\r]+"), lambda w: w != "")
    runs = F.transform(
        F.sequence(F.lit(0), F.size("words") - size),
        lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(size))),
    )
    some = F.when(F.size("words") >= size, runs).when(F.size("words") > 0, F.array(F.xxhash64("words")))
    return rows.withColumn("words", words).withColumn("shingles", some).drop("text", "words")


def item_sketches(items: DataFrame, min_containment: float) -> DataFrame:
    """Sketch hashes of the items: item, n_item (its distinct shingles), hash, size_class.

    ``items`` has an ``item`` number and its distinct ``shingles``. A class
    holds the sizes from a power of two up to the next; its sketches have
    n - ceil(min_containment * n) + 1 hashes for its largest size n, one more
    than a leaking document can lack.
    """
    n = F.size("shingles")
    largest = F.pow(2.0, F.floor(F.log2(n)) + 1) - 1
    length = F.floor(largest * (1 - min_containment)) + 1
    return items.where(n > 0).select(
        "item", n.alias("n_item"), F.floor(F.log2(n)).alias("size_class"),
        F.explode(F.slice(F.array_sort("shingles"), 1, length.cast("int"))).alias("hash"),
    )


def find_leaks(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of document and test item with at least ``min_containment`` of the item inside.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Returns doc_id, text_key (hash of the text), item_id, n_item (the
    item's distinct shingles) and containment. No leak is missed by the sketch.
    Repeated rows give one row, null and empty texts none. An item of fewer
    than five words is found only as a whole text.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    items = with_shingles(items.select("item_id", "text").distinct()).select("item_id", F.array_distinct("shingles").alias("shingles"))
    items = cut_lineage(items.where(F.size("shingles") > 0).withColumn("item", F.monotonically_increasing_id()))
    sketches = cut_lineage(item_sketches(items, min_containment))
    # Sketches hold small hashes only; the rest of a document needs no look-up.
    highest = sketches.agg(F.max("hash")).first()[0]
    if highest is None:
        highest = -(2**63)
    probes = with_shingles(texts).select("doc_id", "text_key", F.explode(F.filter("shingles", lambda h: h <= highest)).alias("hash"))
    found = probes.join(bounded_broadcast(sketches.select("hash", "item"), BROADCAST_ROWS), "hash").select("doc_id", "text_key", "item").distinct()
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "item")
    # Documents without an id leak too.
    within = texts.join(found, (F.col("text_key") == F.col("found_key")) & F.col("doc_id").eqNullSafe(F.col("found_id"))).drop("found_id", "found_key")
    within = with_shingles(within).withColumnRenamed("shingles", "document_shingles")
    shared = F.size(F.array_intersect("shingles", "document_shingles"))
    n_item = F.size("shingles")
    return (
        within.join(bounded_broadcast(items, BROADCAST_ROWS), "item")
        .select("doc_id", "text_key", "item_id", n_item.alias("n_item"), (shared / n_item).alias("containment"))
        .where(F.col("containment") >= min_containment).distinct()
    )


def decontaminate(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The documents, with all their columns, that hold none of the test items."""
    leaks = find_leaks(docs, items, min_containment).select(F.col("doc_id").alias("leak_id"), "text_key").distinct()
    rows = docs.select(F.struct("*").alias("document"))
    same = rows["document.doc_id"].eqNullSafe(leaks["leak_id"]) & (F.xxhash64("document.text") == leaks["text_key"])
    return rows.join(leaks, same, "left_anti").select("document.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Leaks of the benchmark items into the documents: doc_id, item_id, n_item, containment."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).drop("text_key")
