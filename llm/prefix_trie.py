"""Trie of the conversations that begin alike, with what each shared beginning saves.

Conversations are sorted by their turns, and the number of turns that each
shares with the one before it is kept. The conversations that begin with a
given prefix are neighbours in this order: from any one of them, two binary
searches over a sparse table of range minima find the first and the last. A
block of sorted conversations is worked through on its own. Prefixes that reach
its edge may go on in the next block, and are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.session import bounded_broadcast, cut_lineage

#: Turns, about, that are worked through at a time.
BLOCK_TURNS = 200_000
#: Most prefixes at block edges that are copied to every task; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Conversations of one text whose ids are joined into one piece before they are hashed.
_IDS_IN_PIECE = 1 << 13
_HASH = 16

_SEQUENCES = pa.schema([("key", pa.binary()), ("tokens", pa.list_(pa.int64())), ("n", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.string())])
_NODE_FIELDS = (
    "node binary, parent binary, depth long, conv_id long, n_convs long, tokens long, n_children long, n_leaves long, saved long, "
    "ends string, open boolean, parent_conv_id long, parent_open boolean, chains array<string>"
)


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation, ``conv_id`` and its ``turns`` in order, from one row per turn.

    A null turn number comes first; equal ones are ordered by role and text. A
    null role or text becomes empty. Turns without a conv_id are left out.
    """
    turn = F.struct("turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    rows = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _turn_hash(turn: Column) -> Column:
    return F.md5(F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"]).cast("binary"))


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the id lists of each sequence, whose pieces come one after another."""
    key = row = digest = None
    for batch in batches:
        out = []
        for piece in batch.to_pylist():
            if piece["key"] != key or row is None:
                if row is not None:
                    out.append(row | {"ends": digest.hexdigest()})
                key, row, digest = piece["key"], {k: piece[k] for k in ("key", "tokens", "n", "conv_id")}, hashlib.sha256(piece["ids"].encode())
            else:
                row["n"] += piece["n"]
                row["conv_id"] = min(row["conv_id"], piece["conv_id"])
                digest.update(f",{piece['ids']}".encode())
        if out:
            yield pa.RecordBatch.from_pylist(out, _SEQUENCES)
    if row is not None:
        yield pa.RecordBatch.from_pylist([row | {"ends": digest.hexdigest()}], _SEQUENCES)


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """Each distinct sequence of turns once: key, tokens, n, conv_id, ends.

    ``key`` strings the turns' hashes together, so that its byte order keeps
    sequences with a common beginning together. ``tokens`` has the turns'
    numbers of characters, ``n`` the number of conversations, ``conv_id`` the
    smallest and ``ends`` the SHA-256 sum of all of them.
    """
    turns = F.coalesce("turns", F.array())
    rows = conversations.where("conv_id is not null").select(
        "conv_id",
        F.unhex(F.array_join(F.transform(turns, _turn_hash), "")).alias("key"),
        F.transform(turns, lambda t: F.length(t["text"]).cast("long")).alias("tokens"),
    )
    pieces = rows.groupBy("key", F.floor(F.col("conv_id") / _IDS_IN_PIECE).alias("piece")).agg(
        F.first("tokens").alias("tokens"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    pieces = pieces.repartition("key").sortWithinPartitions("key", "piece").select("key", "tokens", "n", "conv_id", "ids")
    return pieces.mapInArrow(_join_pieces, "key binary, tokens array<long>, n long, conv_id long, ends string")


class RangeMinimum:
    """Sparse table of the minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray) -> None:
        self.rows = [values]
        while 2 ** len(self.rows) <= len(values):
            half = 2 ** (len(self.rows) - 1)
            self.rows.append(np.minimum(self.rows[-1][:-half], self.rows[-1][half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum from ``first`` to ``last``, both included, of each pair."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.rows[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.rows[k][first[at]], self.rows[k][last[at] - 2**k + 1])
        return out


def extents(shared: np.ndarray, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that begin with the first ``depth`` turns of ``row``.

    ``shared[i]`` is the number of turns that rows i-1 and i have in common.
    """
    table = RangeMinimum(shared)
    found = []
    for left in (True, False):
        # The range from near to far holds this prefix; the row after far, in this direction, may not.
        near, far = np.zeros(len(row), np.int64), row if left else len(shared) - 1 - row
        while (open_ := near < far).any():
            middle = (near + far + 1) // 2
            at, step = row[open_], middle[open_]
            first, last = (at - step + 1, at) if left else (at + 1, at + step)
            holds = table.least(first, last) >= depth[open_]
            near[open_] = np.where(holds, step, near[open_])
            far = far.copy()
            far[open_] = np.where(holds, far[open_], step - 1)
        found.append(row - near if left else row + near)
    return found[0], found[1]


def _shared_turns(turns: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Turns in common with the row before, 0 for the first row."""
    start = np.cumsum(length) - length
    both = np.minimum(length[1:], length[:-1])
    place = np.arange(both.sum()) - np.repeat(np.cumsum(both) - both, both)
    differ = turns[np.repeat(start[1:], both) + place] != turns[np.repeat(start[:-1], both) + place]
    first = both.copy()
    pair = np.repeat(np.arange(len(both)), both)[differ]
    np.minimum.at(first, pair, place[differ])
    return np.insert(first, 0, 0)


def block_nodes(keys: list[bytes], tokens: np.ndarray, n: np.ndarray, conv_id: np.ndarray, ends: list[str], block: str) -> dict[str, list | np.ndarray]:
    """The nodes of a block of distinct sequences in order.

    A node that reaches neither edge of the block is complete. Any other is
    ``open``: its sums over the subtree leave out open nodes. ``chains`` names the
    block's edges that an open node is a beginning of.
    """
    rows = len(keys)
    length = np.array([len(k) // _HASH for k in keys], np.int64)
    shared = _shared_turns(np.frombuffer(b"".join(keys), f"S{_HASH}") if length.any() else np.zeros(0, "S1"), length)
    row = np.repeat(np.arange(rows), length + 1)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(length + 1) - length - 1, length + 1)
    first, last = extents(shared, row, depth)
    # A prefix is one node, taken from its first row; these stand in the order of a walk through the trie.
    mine = first == row
    number = np.cumsum(mine) - 1
    place = np.cumsum(length + 1) - length - 1
    node_of = number[place[first] + depth]
    parent = np.where(depth > 0, np.roll(node_of, 1), -1)[mine]
    row, depth, last = row[mine], depth[mine], last[mine]
    before = np.insert(np.cumsum(n), 0, 0)
    members = before[last + 1] - before[row]
    size = np.where(depth > 0, tokens[np.maximum(np.repeat(np.cumsum(length) - length, length + 1)[mine] + depth - 1, 0)] if len(tokens) else 0, 0)
    is_open = (row == 0) | (last == rows - 1)
    inner = np.flatnonzero(~is_open)
    children = np.bincount(parent[inner], minlength=len(row))
    n_children = np.where(is_open, children, np.bincount(parent[parent >= 0], minlength=len(row)))
    # A subtree is the nodes from its top to the last one that its last row adds.
    after = np.searchsorted(row, last, side="right")
    saved = np.insert(np.cumsum(np.where(is_open, 0, (members - 1) * size)), 0, 0)
    leaf = np.insert(np.cumsum(~is_open & (n_children == 0)), 0, 0)
    at = np.arange(len(row))
    names = [hashlib.md5(keys[r][: _HASH * d]).digest() for r, d in zip(row.tolist(), depth.tolist())]
    smallest = RangeMinimum(conv_id).least(row, last)
    chains = [[f"{block}a"] * (r == 0) + [f"{block}b"] * (e == rows - 1) for r, e in zip(row.tolist(), last.tolist())]
    return {
        "node": names, "parent": [names[p] if p >= 0 else None for p in parent.tolist()], "depth": depth, "conv_id": smallest,
        "n_convs": members, "tokens": size, "n_children": n_children, "n_leaves": leaf[after] - leaf[at], "saved": saved[after] - saved[at],
        "ends": [ends[r] if length[r] == d else None for r, d in zip(row.tolist(), depth.tolist())],
        "open": is_open, "parent_conv_id": np.where(parent >= 0, smallest[parent], -1), "parent_open": (parent >= 0) & is_open[parent], "chains": chains,
    }


def _all_blocks(block_turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string())}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in _NODE_FIELDS.split(", "))])

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, turns = [], 0

        def finish() -> pa.RecordBatch:
            keys, tokens, n, conv_id, ends = (list(column) for column in zip(*waiting))
            flat = np.array([t for some in tokens for t in some], np.int64)
            name = hashlib.md5(keys[0]).hexdigest()
            return pa.RecordBatch.from_pydict(block_nodes(keys, flat, np.array(n, np.int64), np.array(conv_id, np.int64), ends, name), fields)

        for batch in batches:
            for sequence in zip(*(batch[name].to_pylist() for name in ("key", "tokens", "n", "conv_id", "ends"))):
                waiting.append(sequence)
                turns += len(sequence[1]) + 1
                if turns >= block_turns:
                    yield finish()
                    waiting, turns = [], 0
        if waiting:
            yield finish()

    return nodes


def _close(nodes: DataFrame) -> DataFrame:
    """Put the open nodes of all blocks together: their sums, and those of the open nodes below them."""
    parts = nodes.where("open")
    merged = parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.first("tokens").alias("tokens"), F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"),
        F.max("ends").alias("ends"), F.min(F.array_min("chains")).alias("owner"),
    )
    merged = cut_lineage(merged)
    below = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("open_children"))
    merged = merged.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("open_children", F.lit(0))).drop("open_children")
    # Each open node counts on one chain only, for itself and all nodes above it.
    own = merged.select("node", "owner", ((F.col("n_convs") - 1) * F.col("tokens")).alias("own_saved"), (F.col("n_children") == 0).cast("long").alias("own_leaf"))
    chains = parts.select("node", "depth", F.explode("chains").alias("chain")).join(own, "node")
    deeper = Window.partitionBy("chain").orderBy(F.desc("depth"))
    mine = F.col("chain") == F.col("owner")
    sums = chains.select("node", *(F.sum(F.when(mine, F.col(c)).otherwise(0)).over(deeper).alias(c) for c in ("own_saved", "own_leaf")))
    sums = sums.groupBy("node").agg(F.sum("own_saved").alias("own_saved"), F.sum("own_leaf").alias("own_leaf"))
    merged = merged.join(sums, "node").withColumns({"saved": F.col("saved") + F.col("own_saved"), "n_leaves": F.col("n_leaves") + F.col("own_leaf")})
    return cut_lineage(merged.drop("owner", "own_saved", "own_leaf"))


def prefix_trie(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one (the root) included.

    ``conversations`` has ``conv_id`` and ``turns``, an array of role and text.
    Null turns count as none and rows without a conv_id are left out; repeated
    conv_ids count as often as they come. An empty table gives no row.

    Returns conv_id (the smallest conversation that begins so), depth (turns),
    parent_conv_id (null for the root), n_convs (conversations that begin so),
    n_children, n_leaves (childless nodes in the subtree), saved_tokens (over
    the subtree, characters of each node's last turn that need not be processed
    again for its other conversations) and ends_sha256 (checksum of the ids of
    the conversations that end here).
    """
    ordered = distinct_sequences(conversations).repartitionByRange("key").sortWithinPartitions("key")
    nodes = cut_lineage(ordered.mapInArrow(_all_blocks(block_turns), _NODE_FIELDS))
    closed = _close(nodes)
    parents = bounded_broadcast(closed.select(F.col("node").alias("parent"), F.col("conv_id").alias("parents_id")), BROADCAST_ROWS)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    inner = nodes.where("not open and not parent_open").select(columns)
    edge = nodes.where("not open and parent_open").drop("parent_conv_id").unionByName(closed, allowMissingColumns=True)
    edge = edge.join(parents, "parent", "left").withColumnRenamed("parents_id", "parent_conv_id").select(columns)
    ends = F.coalesce("ends", F.sha2(F.lit(""), 256))
    return inner.unionByName(edge).withColumn("ends", ends).withColumnsRenamed({"saved": "saved_tokens", "ends": "ends_sha256"})
