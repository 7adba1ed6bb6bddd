"""The tree of conversation openings, with what storing each shared opening once would save.

Every distinct sequence of first turns is a node; the root is the empty one.

1. A conversation becomes its path: 16 bytes of hash for each turn. Sorting all
   paths puts the tree in depth-first order, and copies of one conversation next
   to each other, so range partitions can cut even the largest group.
2. Each task cuts its partition into shards of bounded size and encodes a shard
   as balanced parentheses (see ``parentheses``), which give every subtree's
   members, leaves and savings at once. Nodes off the shard's first and last
   path are finished there.
3. The first and last paths, the spines, may go on in other shards. There are
   two for each shard, so one task merges them all, as a tree of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .parentheses import ParenthesisTree, range_minima
from .stored import stored

#: Turns and conversations in a shard.
SHARD_STEPS = 400_000
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_KEY_BYTES = 16

_NODE = [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
         ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())]
_LONGS = pa.list_(pa.int64())
#: A finished node, a shard's spines, or the members that end at a spine's node. ``slot`` numbers the spines' nodes.
_SHARD = pa.schema([("shard", pa.int64()), *_NODE, ("ends_sha256", pa.string()), ("slot", pa.int32()),
                    ("first", pa.binary()), ("last", pa.binary()), ("spines", pa.list_(_LONGS)), ("ends", pa.string())])
#: A node of the merged spines, or what a shard's slots became: nodes and their smallest members.
_MERGED = pa.schema([("node", pa.int64()), *_NODE, ("shard", pa.int64()), ("nodes", _LONGS), ("least", _LONGS)])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary", _LONGS: "array<long>",
             pa.list_(_LONGS): "array<array<long>>"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def _rows(schema: pa.Schema, n: int, **columns) -> pa.RecordBatch:
    """``n`` rows with the named columns; the others are null."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


def _shared_steps(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first steps each path has in common with the one before it."""
    room = np.minimum(lengths[1:], lengths[:-1])
    bounds = np.concatenate(([0], np.cumsum(room)))
    step = np.arange(bounds[-1]) - np.repeat(bounds[:-1], room)
    differ = np.flatnonzero((keys[np.repeat(starts[:-1], room) + step] != keys[np.repeat(starts[1:], room) + step]).any(axis=1))
    first = np.searchsorted(differ, bounds[:-1])
    place = np.append(differ, bounds[-1])[first]
    return np.concatenate(([0], np.minimum(place - bounds[:-1], room)))


def _tree(paths: list[bytes]) -> tuple[ParenthesisTree, np.ndarray]:
    """The tree of sorted paths, and where each path's steps start among all."""
    lengths = np.fromiter(map(len, paths), np.int64, len(paths)) // _KEY_BYTES
    starts = np.cumsum(lengths) - lengths
    keys = np.frombuffer(b"".join(paths), dtype=np.uint64).reshape(-1, 2)
    return ParenthesisTree(_shared_steps(keys, starts, lengths), lengths), starts


def _joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _shard_rows(shard: int, paths: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    tree, starts = _tree(paths)
    nodes = np.arange(len(tree))
    begin, end = tree.passing()
    members, least = end - begin, range_minima(ids, begin, end)
    size = np.zeros(len(tree), dtype=np.int64)
    size[1:] = sizes[starts[begin[1:]] + tree.depth[1:] - 1]
    parent = tree.parents()
    children = np.bincount(parent[1:], minlength=len(tree))
    leaves, saved = tree.subtree_sum(tree.leaf), tree.subtree_sum((members - 1) * size)

    first = int(tree.ends[0])
    last = np.flatnonzero((nodes > first) & (nodes <= tree.ends[-1]) & (tree.last >= tree.ends[-1]))
    spine = np.concatenate((np.arange(first + 1), last))
    slot = np.full(len(tree), -1)
    slot[spine] = np.arange(len(spine))

    starts_of_ends = np.flatnonzero(np.concatenate(([True], tree.ends[1:] != tree.ends[:-1])))
    sums = np.full(len(tree), _NO_ENDS, dtype=object)
    for a, b in zip(starts_of_ends.tolist(), [*starts_of_ends[1:].tolist(), len(ids)]):
        node = int(tree.ends[a])
        if slot[node] >= 0:
            yield _rows(_SHARD, 1, shard=[shard], slot=[int(slot[node])], ends=[_joined(ids[a:b])])
        else:
            sums[node] = hashlib.sha256(_joined(ids[a:b]).encode()).hexdigest()

    done = np.flatnonzero(slot < 0)
    above = slot[parent[done]]
    yield _rows(_SHARD, len(done), shard=np.full(len(done), shard), conv_id=least[done], depth=tree.depth[done],
                parent_conv_id=pa.array(least[parent[done]], mask=above >= 0), n_convs=members[done], n_children=children[done],
                n_leaves=leaves[done], saved_tokens=saved[done], ends_sha256=sums[done], slot=pa.array(above, pa.int32(), mask=above < 0))
    # what hangs below each spine node and is finished
    below = np.zeros((3, len(tree)), dtype=np.int64)
    top = done[above >= 0]
    for row, values in zip(below, (np.ones(len(tree), np.int64), leaves, saved)):
        np.add.at(row, parent[top], values[top])
    parts = [column[spine].tolist() for column in (tree.depth, members, least, size, *below)]
    yield _rows(_SHARD, 1, shard=[shard], first=[paths[0]], last=[paths[-1]], spines=[parts])


def _shards(most: int):
    """Cut a partition of sorted paths into shards of ``most`` turns and conversations and encode each."""
    def encoded(shard: int, held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        sizes = table["sizes"].combine_chunks().flatten().to_numpy()
        return _shard_rows(shard, table["path"].to_pylist(), table["conv_id"].to_numpy(), sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, steps = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            turns = pc.list_value_length(batch["sizes"]).to_numpy(zero_copy_only=False)
            after = np.concatenate(([0], np.cumsum(turns.astype(np.int64) + 1)))
            start = 0
            while start < batch.num_rows:
                # a conversation longer than a shard is one of its own
                room = after[start] + most - steps
                end = max(start + (not held), int(np.searchsorted(after, room, side="right")) - 1)
                held.append(batch.slice(start, end - start))
                steps += int(after[end] - after[start])
                start = end
                if start < batch.num_rows:
                    yield from encoded(shard, held)
                    shard, held, steps = shard + 1, [], 0
        if held:
            yield from encoded(shard, held)
    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tree of all spines: its finished nodes, and per shard what became of its slots."""
    shards = [row for batch in batches for row in batch.to_pylist()]
    if not shards:
        return
    tree, _ = _tree([path for row in shards for path in (row["first"], row["last"])])
    slots = np.array([len(row["spines"][0]) for row in shards])
    depth, members, least, size, children, leaves, saved = (
        np.concatenate([np.array(row["spines"][part], dtype=np.int64) for row in shards]) for part in range(7))
    on_first = np.array([len(row["first"]) // _KEY_BYTES + 1 for row in shards])
    place = np.arange(slots.sum()) - np.repeat(np.cumsum(slots) - slots, slots)
    path = 2 * np.repeat(np.arange(len(shards)), slots) + (place >= np.repeat(on_first, slots))
    node = tree.node_at(path, depth)

    total = np.zeros((4, len(tree)), dtype=np.int64)
    for row, values in zip(total, (members, children, leaves, saved)):
        np.add.at(row, node, values)
    smallest, last_size = np.full(len(tree), np.iinfo(np.int64).max), np.zeros(len(tree), dtype=np.int64)
    np.minimum.at(smallest, node, least)
    last_size[node] = size
    parent = tree.parents()
    n_children = total[1] + np.bincount(parent[1:], minlength=len(tree))
    yield _rows(_MERGED, len(tree), node=np.arange(len(tree)), conv_id=smallest, depth=tree.depth,
                parent_conv_id=pa.array(smallest[parent], mask=parent < 0), n_convs=total[0], n_children=n_children,
                n_leaves=tree.subtree_sum(total[2] + (n_children == 0)),
                saved_tokens=tree.subtree_sum(total[3] + (total[0] - 1) * last_size))
    for row, start, n in zip(shards, (np.cumsum(slots) - slots).tolist(), slots.tolist()):
        own = node[start:start + n]
        yield _rows(_MERGED, 1, shard=[row["shard"]], nodes=[own.tolist()], least=[smallest[own].tolist()])


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's pieces, which come in order; only one piece is held at a time."""
    node, running = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([running.hexdigest()])], names=["node", "ends_sha256"])

    for batch in batches:
        for at, ends in zip(batch["node"].to_pylist(), batch["ends"]):
            if at != node:
                if running:
                    yield done()
                node, running = at, hashlib.sha256()
            else:
                running.update(b",")
            running.update(ends.as_py().encode())
    if running:
        yield done()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its path and the UTF-8 size of each turn's text."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    narrow = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                          F.struct("turn", key.alias("key"), F.octet_length(text).cast("long").alias("size")).alias("at"))
    if conversations is not None:
        narrow = narrow.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = narrow.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    return ordered.select("conv_id", F.unhex(F.array_join(F.transform("at", lambda t: F.hex(t["key"])), "")).alias("path"),
                          F.col("at.size").alias("sizes"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_steps: int = SHARD_STEPS) -> DataFrame:
    """Every distinct opening of the conversations, as a node of a tree.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by
    ``turn``, nulls first, equal ones by a hash of their content; repeated rows are
    repeated turns. Null roles and texts count as empty, rows without ``conv_id``
    are left out, and other columns are ignored. ``conversations`` may add the
    ``conv_id`` of conversations without turns, which are members of the root.
    Without any conversation there is no node. A conversation must fit in a task,
    at about 50 bytes a turn.

    Returns per node: ``conv_id``, its smallest member; ``depth``, its number of
    turns; ``parent_conv_id``; ``n_convs``, its members; ``n_children``; ``n_leaves``,
    the childless nodes of its subtree, itself included; ``saved_tokens``, the bytes
    saved in its subtree if each node's last text is stored once; and
    ``ends_sha256`` of the comma-joined ids of the members that end there.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    shards = stored(ordered.mapInArrow(_shards(shard_steps), _ddl(_SHARD)), "tree-shards")
    spines = shards.where("spines is not null").select("shard", "first", "last", "spines")
    merged = stored(spines.repartition(1).sortWithinPartitions("shard").mapInArrow(_merged, _ddl(_MERGED)), "tree-spines")

    columns = [name for name, _ in _NODE]
    slots = merged.where("nodes is not null").select("shard", "nodes", "least")
    pieces = (shards.where("ends is not null").join(slots, "shard")
              .select(F.get("nodes", F.col("slot")).alias("node"), "shard", "ends"))
    sums = (pieces.repartition("node").sortWithinPartitions("node", "shard").select("node", "ends")
            .mapInArrow(_checksums, "node long, ends_sha256 string"))
    on_spines = (merged.where("node is not null").join(sums, "node", "left")
                 .select(*columns, F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")))
    finished = shards.where("conv_id is not null")
    below_spines = (finished.where("slot is not null").drop("parent_conv_id").join(slots, "shard")
                    .withColumn("parent_conv_id", F.get("least", F.col("slot"))))
    return (finished.where("slot is null").select(*columns, "ends_sha256")
            .unionByName(below_spines.select(*columns, "ends_sha256")).unionByName(on_spines))
