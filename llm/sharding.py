"""Shards of limited size by extendible hashing.

Every document has a 60-bit hash. A directory of hash prefixes starts with the
empty prefix; a prefix whose documents (two or more) exceed the byte limit is split on the
next bit, all others stay whole. Each final prefix is one shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.session import cut_lineage

MAX_SHARD_BYTES = 64 * 2**20
_HASH_BITS = 60
#: Bits by which one pass over the sizes can deepen the directory.
_BITS_A_PASS = 12


def _prefix(bits: int) -> Column:
    """The first ``bits`` of ``hash``, as a number."""
    return F.shiftright("hash", _HASH_BITS - bits)


def directory_pass(sizes: DataFrame, depth: int, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Deepen the directory below prefixes of ``depth`` bits by one pass.

    ``sizes`` has ``hash`` and ``bytes`` of the documents whose prefixes are
    too large. Returns the shards found, one row per prefix of the pass's full
    length, and the prefixes of full length that are still too large.
    """
    full = min(depth + _BITS_A_PASS, _HASH_BITS)
    cells = sizes.groupBy(_prefix(full).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    # Each prefix length from depth to full, with its total over the cells below.
    nodes = cut_lineage(
        cells.select(F.explode(F.sequence(F.lit(0), F.lit(full - depth))).alias("up"), "cell", "bytes", "n")
        .groupBy((F.lit(full) - F.col("up")).alias("bits"), F.expr("shiftright(cell, up)").alias("prefix"))
        .agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
    )
    splits = (F.col("bytes") > max_bytes) & (F.col("n") > 1) & (F.col("bits") < _HASH_BITS)
    large = nodes.where(splits)
    parents = large.select((F.col("bits") + 1).alias("bits"), F.explode(F.array(F.expr("prefix * 2"), F.expr("prefix * 2 + 1"))).alias("prefix"))
    fits = nodes.where(~splits)
    leaves = fits.join(parents, ["bits", "prefix"], "left_semi")
    if depth == 0:
        leaves = leaves.unionByName(fits.where("bits = 0"))
    width = F.expr(f"shiftleft(1L, {full} - bits)")
    shards = leaves.select(
        F.explode(F.sequence(F.col("prefix") * width, F.col("prefix") * width + width - 1)).alias("cell"),
        F.concat(F.lit("s"), F.when(F.col("bits") > 0, F.expr("lpad(bin(prefix), bits, '0')")).otherwise("")).alias("shard_id"),
        F.col("bits").alias("shard_depth"),
        F.col("bytes").alias("shard_bytes"),
    )
    return shards, large.where(F.col("bits") == full).select(F.col("prefix").alias("cell"))


def shard_documents(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Give each document a shard whose texts hold at most ``max_bytes`` in UTF-8.

    Adds ``n_bytes`` (0 for a null text), ``shard_id`` (``s`` and the hash bits
    of the shard), ``shard_depth`` and ``shard_bytes``; columns of these names
    are replaced. The hash covers ``doc_id`` and ``text``, so only rows equal in
    both can't be parted; they share a shard whatever their size, as does a
    single document over the limit. An empty table gives an empty result.
    """
    added = ["n_bytes", "shard_id", "shard_depth", "shard_bytes"]
    docs = docs.drop(*added)
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _HASH_BITS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sizes = cut_lineage(docs.select(key.alias("hash"), size.alias("bytes")))
    result = docs.select(F.struct("*").alias("document"), key.alias("hash"), size.alias("n_bytes"), *(F.lit(None).cast(t).alias(n) for n, t in zip(added[1:], ("string", "int", "long"))))
    depth = 0
    while True:
        shards, large = directory_pass(sizes, depth, max_bytes)
        full = min(depth + _BITS_A_PASS, _HASH_BITS)
        found = shards.select("cell", *(F.col(n).alias(f"_{n}") for n in added[1:]))
        result = (
            result.withColumn("cell", _prefix(full)).join(found, "cell", "left")
            .select("document", "hash", "n_bytes", *(F.coalesce(n, f"_{n}").alias(n) for n in added[1:]))
        )
        if full == _HASH_BITS or large.isEmpty():
            return result.select("document.*", *added)
        large = cut_lineage(large)
        sizes = sizes.withColumn("cell", _prefix(full)).join(large, "cell", "left_semi").select("hash", "bytes")
        depth = full


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document: doc_id, n_bytes, shard_id, shard_depth, shard_bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return shard_documents(docs).drop("text")
