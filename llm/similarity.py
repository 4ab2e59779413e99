"""Groups of near-duplicate documents by an exact n-gram Jaccard join.

Two documents link when their sets of word 5-grams have a Jaccard similarity of
at least 0.75. The join works on distinct sets and skips by set relations:

* An inverted list per 5-gram tells how many sets hold it. A set with too many
  5-grams of its own can't link with any other and leaves the join.
* The other sets are listed under their rarest 5-grams only, up to the position
  after which a partner would have shown itself.
* In each list a set is compared with the most central one, its leader. Sets
  linked with the same leader have their answer from it and aren't compared
  with each other; only the lists' remaining blocks are, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.session import cut_lineage
from llm.components import connected_components
from llm.hashed_text import chunks, mix, pack, release_memory, releasing, shingle_sets, unpack, word_hashes

PERCENT = 75
#: 5-grams in one shard of the inverted lists, and in one message to the shards.
_SHARD_POSTINGS = 1_500_000
_MESSAGE_POSTINGS = 1_000_000
#: Low bits of a 5-gram's hash that its shard does without: 53 tell the few in a shard apart.
_SPARED_BITS = np.uint64(11)
#: Sets in one block of a list, about.
_BLOCK_SETS = 256
_COLUMNS_AT_ONCE = 4096


def _sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Of each run of texts: (5-gram, text index) pairs, the texts' set sizes and set ids.

    The id is a hash of the set, so equal sets meet under one id.
    """
    for _, _, data, offsets in chunks(column):
        grams, text = shingle_sets(*word_hashes(data, offsets))
        n = np.bincount(text, minlength=len(offsets) - 1)
        ends = np.cumsum(n)
        sums = np.append(np.uint64(0), np.cumsum(mix(grams), dtype=np.uint64))
        yield grams, text, n, mix(sums[ends] - sums[ends - n] + n.astype(np.uint64)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(n, ids) for _, _, n, ids in _sets(batch["text"])]
        n, ids = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
        columns = [batch["doc_id"], batch["text_key"], pa.array(n, pa.int64()), pa.array(ids, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "set_id"])


def _deal(target: np.ndarray, targets: int, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The columns' rows of each target that has any, in their order."""
    order = np.argsort(target, kind="stable")
    cuts = np.searchsorted(target[order], np.arange(targets + 1))
    columns = [c[order] for c in columns]
    for t in np.flatnonzero(np.diff(cuts)):
        yield int(t), [c[cuts[t] : cuts[t + 1]] for c in columns]


_MESSAGE = "target int, grams binary, owners binary, sets binary, sizes binary, counts binary"


def _message(target: int, grams: np.ndarray, sets: np.ndarray, sizes: np.ndarray, counts: np.ndarray | None = None) -> tuple:
    """One row of 5-grams in ascending order with the sets that hold them."""
    own, first, owner = np.unique(sets, return_index=True, return_inverse=True)
    more = b"" if counts is None else counts.astype(np.uint32).tobytes()
    owner = owner.astype(np.uint16 if len(own) <= 1 << 16 else np.uint32)
    return target, pack(grams), owner.tobytes(), own.tobytes(), sizes[first].astype(np.int32).tobytes(), more


def _rows(messages: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), *[pa.binary()] * 5]
    names = [c.split()[0] for c in _MESSAGE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([m[i] for m in messages], t) for i, t in enumerate(types)], names)


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """5-grams, set ids, set sizes and counts of all messages to one target."""
    parts = []
    for m in table.to_pylist():
        grams = unpack(m["grams"])
        owner = np.frombuffer(m["owners"], np.uint16 if len(m["owners"]) == 2 * len(grams) else np.uint32)
        parts.append((grams, np.frombuffer(m["sets"], np.int64)[owner], np.frombuffer(m["sizes"], np.int32)[owner], np.frombuffer(m["counts"], np.uint32)))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _list_grams(shards: int):
    """A function from texts to messages, which bring each 5-gram to its shard."""

    def send(held: list[tuple]) -> pa.RecordBatch:
        grams, sets, sizes = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(grams)
        grams, sets, sizes = grams[order], sets[order], sizes[order]
        return _rows([
            _message(t, own >> _SPARED_BITS, *more)
            for t, (own, *more) in _deal((grams % np.uint64(shards)).astype(np.int64), shards, grams, sets, sizes)
        ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for grams, text, n, ids in _sets(batch["text"]):
                _, first = np.unique(ids, return_index=True)
                once = np.isin(text, first)
                held.append((grams[once], ids[text[once]], n[text[once]]))
                size += int(once.sum())
                if size >= _MESSAGE_POSTINGS:
                    yield send(held)
                    held, size = [], 0
        if size:
            yield send(held)
        held.clear()
        release_memory()

    return run


def _count_sets(parts: int):
    """A function from a shard's messages to messages with the 5-grams that several sets hold."""

    def run(table: pa.Table) -> pa.Table:
        grams, sets, sizes, _ = _read(table)
        order = np.lexsort((sets, grams))
        grams, sets, sizes = grams[order], sets[order], sizes[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (sets[1:] != sets[:-1])
        grams, sets, sizes = grams[new], sets[new], sizes[new]
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, int)
        counts = np.diff(np.append(starts, len(grams)))
        counts = np.repeat(counts, counts)
        kept = counts > 1
        target = (mix(sets[kept].view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        return pa.Table.from_batches([_rows([_message(t, *rows) for t, rows in _deal(target, parts, grams[kept], sets[kept], sizes[kept], counts[kept])])])

    return run


def _needed(n: np.ndarray) -> np.ndarray:
    """Least number of common 5-grams that a set of size n has with a partner."""
    return -(-n * PERCENT // 100)


def _candidates(table: pa.Table) -> pa.Table:
    """Sets that may have partners: their shared 5-grams, rarest first, and how many of them to list."""
    grams, sets, sizes, counts = _read(table)
    order = np.lexsort((grams, counts, sets))
    grams, sets, sizes, counts = grams[order].view(np.int64), sets[order], sizes[order].astype(np.int64), counts[order]
    starts = np.flatnonzero(np.append(True, sets[1:] != sets[:-1]))
    shared = np.diff(np.append(starts, len(sets)))
    n = sizes[starts]
    listed = shared - _needed(n) + 1
    kept = np.flatnonzero(listed > 0)
    rows = np.repeat(listed > 0, shared)
    offsets = np.append(0, np.cumsum(shared[kept])).astype(np.int32)
    return pa.table({
        "set_id": pa.array(sets[starts][kept]), "n": pa.array(n[kept]), "listed": pa.array(listed[kept].astype(np.int32)),
        "centrality": pa.array((np.add.reduceat(counts.astype(float), starts) / n)[kept]),
        "grams": pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams[rows])),
    })


def _similar(common: Column, n: Column, other: Column) -> Column:
    return common * 100 >= (n + other - common) * PERCENT


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the sets of two blocks, as many as connect what the blocks' links connect."""
    for batch in batches:
        links: list[tuple[int, int]] = []
        for left, right in zip(batch["left"], batch["right"]):
            sides = []
            for block in (left.values, right.values):
                grams = block.field("grams")
                sides.append((block.field("set_id").to_numpy(), block.field("n").to_numpy(), grams.flatten().to_numpy(), np.repeat(np.arange(len(block)), grams.value_lengths().to_numpy())))
            (a, n, of_a, row_a), (b, m, of_b, row_b) = sides
            words = np.intersect1d(of_a, of_b)
            common = np.zeros((len(a), len(b)), np.float32)
            for at in range(0, len(words), _COLUMNS_AT_ONCE):
                part = words[at : at + _COLUMNS_AT_ONCE]
                dense = []
                for grams, row, size in ((of_a, row_a, len(a)), (of_b, row_b, len(b))):
                    column = np.minimum(np.searchsorted(part, grams), len(part) - 1)
                    hit = part[column] == grams
                    table = np.zeros((size, len(part)), np.float32)
                    table[row[hit], column[hit]] = 1
                    dense.append(table)
                common += dense[0] @ dense[1].T
            found = np.argwhere(_similar(common.astype(np.int64), n[:, None], m[None, :]))
            root: dict[int, int] = {}

            def top(x: int) -> int:
                while root.get(x, x) != x:
                    root[x] = x = root.get(root[x], root[x])
                return x

            for i, j in found:
                x, y = top(int(a[i])), top(int(b[j]))
                if x != y:
                    root[x] = y
                    links.append((int(a[i]), int(b[j])))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _set_links(near: DataFrame) -> DataFrame:
    """Links between sets that connect all sets that similarity connects."""
    postings = near.select("set_id", "centrality", F.explode(F.slice("grams", 1, F.col("listed"))).alias("gram"))
    heads = postings.groupBy("gram").agg(F.max(F.struct("centrality", "set_id")).alias("head"), F.count("*").alias("n")).where("n > 1")
    leaders = postings.join(heads, "gram").groupBy("set_id").agg(F.max("head").alias("head")).select("set_id", F.col("head.set_id").alias("leader"))
    of_leader = near.select(F.col("set_id").alias("leader"), F.col("n").alias("m"), F.col("grams").alias("others"))
    led = near.select("set_id", "n", "grams").join(leaders, "set_id").join(of_leader, "leader")
    common = F.size(F.array_intersect("grams", "others"))
    led = cut_lineage(led.select("set_id", "leader", _similar(common, F.col("n"), F.col("m")).alias("linked")))

    # Blocks hold sets with one leader, those linked with it apart from the others.
    sizes = led.groupBy("leader", "linked").agg(F.ceil(F.count("*") / _BLOCK_SETS).alias("blocks"))
    part = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    blocks = cut_lineage(led.join(sizes, ["leader", "linked"]).select("set_id", "leader", "linked", F.xxhash64("leader", "linked", part).alias("block")))
    lists = cut_lineage(postings.join(blocks, "set_id").select("gram", "block", "leader", "linked").distinct())
    other = lists.select("gram", *(F.col(c).alias(f"{c}_2") for c in ("block", "leader", "linked")))
    answered = F.col("linked") & F.col("linked_2") & (F.col("leader") == F.col("leader_2"))
    pairs = lists.join(other, "gram").where((F.col("block") <= F.col("block_2")) & ~answered).select("block", "block_2").distinct()
    content = near.join(blocks.select("set_id", "block"), "set_id").groupBy("block").agg(F.collect_list(F.struct("set_id", "n", "grams")).alias("left"))
    content = cut_lineage(content)
    compared = pairs.join(content, "block").join(content.select(F.col("block").alias("block_2"), F.col("left").alias("right")), "block_2")
    return led.where("linked").select(F.col("set_id").alias("a"), F.col("leader").alias("b")).unionByName(
        compared.select("left", "right").mapInArrow(_compare, "a long, b long")
    )


def _linked_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each document's set (doc_id, text_key, n_shingles, set_id), and the root of each set that has links."""
    docs = docs.select("doc_id", "text")
    sets = docs.withColumn("text_key", F.xxhash64("text")).mapInArrow(_describe, "doc_id long, text_key long, n_shingles long, set_id long")
    sets = cut_lineage(sets)
    shards = max(8, (sets.agg(F.sum("n_shingles")).first()[0] or 0) // _SHARD_POSTINGS)
    lists = docs.mapInArrow(_list_grams(shards), _MESSAGE)
    shared = lists.groupBy("target").applyInArrow(releasing(_count_sets(shards)), _MESSAGE)
    near = shared.groupBy("target").applyInArrow(releasing(_candidates), "set_id long, n long, listed int, centrality double, grams array<long>")
    near = cut_lineage(near)
    return sets, connected_components(_set_links(near)).withColumnRenamed("node", "set_id")


def _least_of_groups(sets: DataFrame, roots: DataFrame, value: Column) -> tuple[DataFrame, DataFrame]:
    """The least ``value`` of each group of linked sets (root, least), and the root of every set."""
    least = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min(value).alias("least")).join(roots, "set_id", "left")
    least = least.withColumn("root", F.coalesce("root", "set_id"))
    return least.groupBy("root").agg(F.min("least").alias("least")), least.select("set_id", "root")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group of each document: doc_id, n_shingles and component_id.

    ``docs`` has ``doc_id`` and ``text``. n_shingles is the number of distinct
    5-grams of lower-cased words; a text of fewer words has its whole sequence
    as the only one. component_id is the smallest doc_id that links lead to. A
    null or blank text has no 5-gram and no link. Repeated rows stay repeated.
    """
    sets, roots = _linked_sets(docs)
    groups, of_group = _least_of_groups(sets, roots, F.col("doc_id"))
    of_set = of_group.join(groups, "root").select("set_id", F.col("least").alias("component_id"))
    blank = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return sets.where("n_shingles > 0").join(of_set, "set_id").select("doc_id", "n_shingles", "component_id").unionByName(blank)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest doc_id.

    Rows are told apart by doc_id and text, so texts that share a doc_id or have
    none are documents of their own. A document with a doc_id goes before those
    without. Rows equal in both count as one document, also when blank.
    """
    sets, roots = _linked_sets(docs)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    groups, _ = _least_of_groups(sets, roots, row)
    first = groups.select("least").unionByName(sets.where("n_shingles = 0").select(row.alias("least")))
    first = first.select(F.col("least.doc_id").alias("first_id"), F.col("least.text_key").alias("first_key"))
    rows = docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("text_key"))
    kept = rows.join(first, rows["doc_id"].eqNullSafe(first["first_id"]) & (rows["text_key"] == first["first_key"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text_key"]).select("document.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
