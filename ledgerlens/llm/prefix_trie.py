"""The tree of all beginnings that conversations share, and what sharing saves.

Conversations are sorted by their turns and cut into shards. Each shard writes its
tree as balanced parentheses: a node opens with its first conversation and closes
after its last. The matching parenthesis delimits a subtree, so its figures are
differences of running totals.

Only nodes above a shard's first or last conversation may go on in another shard.
These two paths, with what hangs from them, are sorted and joined up in the same
way, until one shard holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.common import WORD, broadcast_if_small, pin

MARK_BYTES = 32  # a turn's SHA-256 stands for its role and text
SHARD_PATHS = 10_000  # conversations in one tree
FEW_PATHS = 1_000  # so many are joined up in one task
NO_ID = np.iinfo(np.int64).max

# What a path has at each node: words of its turn; conversations, children and
# leaves that hang there, and what they save; smallest conversation.
FIGURES = 6

KINDS = {"key": pa.binary(), "parent_key": pa.binary(), "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(),
         "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
         "path": pa.binary(), "figures": pa.list_(pa.int64()), "ends": pa.string()}
SCHEMA = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string, path binary, figures array<long>, ends string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, its turns' marks as ``path``, and ``figures``."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    marked = turns.select("conv_id", F.struct(
        "turn", F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256).alias("mark"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("turn"))
    if conversations is not None:
        marked = marked.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    gathered = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    last = F.size("turns")
    figures = lambda words, at: F.array(
        words, (at == last).cast("long"), *[F.lit(0).cast("long")] * 3, F.when((at == last) & F.col("conv_id").isNotNull(), F.col("conv_id").cast("long")).otherwise(NO_ID))
    return gathered.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join("turns.mark", "")).alias("path"),
        F.flatten(F.transform(F.concat(F.array(F.lit(0).cast("long")), "turns.words"), figures)).alias("figures"))


def node_keys(path: bytes) -> list[bytes]:
    """A name for every node on a path, the root first."""
    name = hashlib.sha256()
    keys = [name.digest()]
    for at in range(0, len(path), MARK_BYTES):
        name.update(path[at:at + MARK_BYTES])
        keys.append(name.digest())
    return keys


def closing(excess: np.ndarray, opening: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The parenthesis that closes each opening one: the next place where the excess is back at its depth.

    Minima over blocks of 2, 4, 8, ... places allow for skipping a block whose
    excess stays higher. All nodes climb, and then descend, at once.
    """
    levels = [excess]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append(np.minimum(below[::2], np.append(below[1::2], [NO_ID] * (len(below) % 2))))
    block, level = opening + 1, np.full(len(opening), -1)
    for height, smallest in enumerate(levels):
        open_yet = np.flatnonzero(level < 0)
        at = block[open_yet]
        odd = at % 2 == 1
        found = odd & (smallest[np.minimum(at, len(smallest) - 1)] <= depth[open_yet])
        level[open_yet[found]] = height
        onward = open_yet[~found]
        block[onward] = (at + odd)[~found] // 2
    for height in range(len(levels) - 2, -1, -1):
        down = np.flatnonzero(level > height)
        block[down] *= 2
        block[down] += levels[height][block[down]] > depth[down]
    return block


def shared_depths(paths: list[bytes], depths: np.ndarray) -> np.ndarray:
    """How many turns each path has in common with the one before; -1 for the first."""
    marks = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, MARK_BYTES // 8)
    starts = np.cumsum(depths) - depths
    shared = np.minimum(depths[1:], depths[:-1])
    pair = np.repeat(np.arange(len(shared)), shared)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(shared) - shared, shared)
    differ = (marks[starts[:-1][pair] + turn] != marks[starts[1:][pair] + turn]).any(axis=1)
    np.minimum.at(shared, pair[differ], turn[differ])
    return np.concatenate(([-1], shared))


def table(**columns) -> pa.RecordBatch:
    """A batch with all columns of ``SCHEMA``; those not given are NULL."""
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[name], kind) if name in columns else pa.nulls(rows, kind)
                                       for name, kind in KINDS.items()], names=list(KINDS))


def shard_tree(paths: list[bytes], figures: np.ndarray, conversations: list[int | None] | None, whole: bool) -> Iterator[pa.RecordBatch]:
    """Finished nodes of sorted paths; unless they are the ``whole`` tree, also the first and last path.

    ``conversations`` are the paths' own ids, in order among equal paths. Without
    them, nodes get a key for looking up their ends later.
    """
    depths = np.fromiter(map(len, paths), np.int64, len(paths)) // MARK_BYTES
    shared, sizes = shared_depths(paths, depths), depths + 1
    row = np.repeat(np.arange(len(paths)), sizes)
    ends = np.cumsum(sizes)
    depth = np.arange(len(row)) - np.repeat(ends - sizes, sizes)
    new = depth > shared[row]
    by_depth = np.lexsort((row, depth))
    latest = np.maximum.accumulate(np.where(new[by_depth], np.arange(len(row)), 0))
    node = np.empty(len(row), np.int64)
    node[by_depth] = (np.cumsum(new) - 1)[by_depth][latest]
    firsts = np.flatnonzero(new)
    depth, words, count = depth[firsts], figures[firsts, 0], len(firsts)
    parent = np.where(depth > 0, node[firsts - 1], -1)

    own, smallest = np.zeros((count, 4), np.int64), np.full(count, NO_ID)
    np.add.at(own, node, figures[:, 1:5])
    np.minimum.at(smallest, node, figures[:, 5])
    deepest = np.argsort(-depth, kind="stable")
    for part in np.split(deepest, np.flatnonzero(np.diff(depth[deepest])) + 1)[:-1]:
        np.minimum.at(smallest, parent[part], smallest[part])

    opening = 2 * np.arange(count) - depth
    step = np.full(2 * count, -1)
    step[opening] = 1
    close = closing(np.cumsum(step), opening, depth)
    after = np.arange(count) + (close - opening + 1) // 2  # the first node beyond the subtree

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(values)))
        return total[after] - total[:-1]

    pairs = np.zeros(2 * count + 1, np.int64)
    pairs[opening + 1] = (step[opening + 1] < 0) & (own[:, 1] == 0)  # opens and closes at once, and nothing hangs there
    pairs = np.cumsum(pairs)
    convs, leaves = below(own[:, 0]), below(own[:, 2]) + pairs[close] - pairs[opening]
    children = own[:, 1] + np.bincount(parent[1:], minlength=count)
    saved = below(own[:, 3] + (convs - 1) * words)

    edge = np.zeros(count + 1, bool)  # one more, for the root's parent
    if not whole:
        edge[node[:sizes[0]]] = edge[node[ends[-1] - sizes[-1]:]] = True
    keys: dict[int, bytes] = {}
    for at in (0, len(paths) - 1) if conversations else range(len(paths)):
        keys |= zip(node[ends[at] - sizes[at]:ends[at]].tolist(), node_keys(paths[at]))

    digests = None
    if conversations:
        digests, lists = [hashlib.sha256().hexdigest()] * count, []
        last = node[ends - 1]
        bounds = [0, *(np.flatnonzero(np.diff(last)) + 1).tolist(), len(last)]
        for begin, end in zip(bounds[:-1], bounds[1:]):
            ids, at = [c for c in conversations[begin:end] if c is not None], int(last[begin])
            if edge[at] and ids:
                lists.append((keys[at], ids[0], ",".join(map(str, ids))))
            else:
                digests[at] = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        if lists:
            yield table(**dict(zip(("key", "conv_id", "ends"), zip(*lists))))

    done = np.flatnonzero(~edge[:-1])
    if len(done):
        above = parent[done]
        hanging = edge[above]

        def named(nodes: np.ndarray, unknown: np.ndarray) -> pa.Array:
            return pa.array(smallest[nodes], mask=unknown | (smallest[nodes] == NO_ID))

        columns = {"conv_id": named(done, above < -1), "depth": depth[done], "parent_conv_id": named(above, hanging | (above < 0)),
                   "parent_key": [keys[n] if open_yet else None for n, open_yet in zip(above.tolist(), hanging.tolist())],
                   "n_convs": convs[done], "n_children": children[done], "n_leaves": leaves[done], "saved_tokens": saved[done]}
        if conversations:
            yield table(**columns, ends_sha256=[digests[n] for n in done.tolist()])
        else:
            yield table(**columns, key=[keys[n] for n in done.tolist()])
    if not whole:
        inner = done[edge[parent[done]]]
        np.add.at(own, parent[inner], np.column_stack((convs, np.ones(count, np.int64), leaves, saved))[inner])
        spine = np.column_stack((words, own, smallest))
        first, last = node[:sizes[0]], node[ends[-1] - sizes[-1]:]
        again = np.isin(last, first)
        second = spine[last]
        second[again, 1:] = [0, 0, 0, 0, NO_ID]
        yield table(path=[paths[0], paths[-1]], figures=[spine[first].ravel(), second.ravel()])


def sharded_trees(paths: DataFrame, whole: bool) -> DataFrame:
    """The trees of sorted paths, in shards of up to ``SHARD_PATHS``."""
    with_ids = "conv_id" in paths.columns

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def tree() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held)
            figures = np.concatenate([batch["figures"].flatten().to_numpy() for batch in held]).reshape(-1, FIGURES)
            held.clear()
            yield from shard_tree(rows["path"].to_pylist(), figures, rows["conv_id"].to_pylist() if with_ids else None, whole)

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(each.num_rows for each in held) >= SHARD_PATHS and not whole:
                yield from tree()
        if held:
            yield from tree()

    return paths.mapInArrow(grow, SCHEMA)


def listed_ends(parts: DataFrame) -> DataFrame:
    """Digest of the conversations that end at a node, whose lists come in ``parts``.

    A digest needs its input in order, so one task reads all parts of a node. It
    holds one at a time.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["key"].to_pylist(), batch["ends"]):
                if key == last:
                    digest.update(b",")
                else:
                    if last is not None:
                        done.append((last, digest.hexdigest()))
                    last, digest = key, hashlib.sha256()
                digest.update(ids.as_py().encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names=["key", "listed"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], names=["key", "listed"])

    return (parts.select("key", "conv_id", "ends").repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(digests, "key binary, listed string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation: the first ``depth`` turns.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) may
    name others, without any turn. Returns:

    * ``conv_id``, the smallest conversation that begins so, ``depth`` (0 for the
      root, where all begin) and ``parent_conv_id``, the same for one turn less
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations that begin so,
      different next turns, and beginnings below that none continues
    * ``saved_tokens``: words not to be processed again if the subtree's texts are
      kept after their first use
    * ``ends_sha256``: digest of the ids, joined by commas in rising order, of the
      conversations that end here. The list itself may be as long as the input.

    Turns are in order of ``turn``, NULL first; those with equal numbers in a fixed
    but arbitrary order. A NULL role or text is empty. Turns with a NULL conv_id are
    one conversation, which counts but is never named. Equal rows are turns of
    their own. Without any conversation there is no row, not even a root. A task
    holds a conversation's turns as 80 bytes each, whatever their texts' length.
    """
    paths = pin(conversation_paths(turns, conversations))
    done, ends = [], None
    while True:
        count = paths.count()
        whole = count <= FEW_PATHS
        order = ["path", "conv_id"] if ends is None else ["path"]
        dealt = paths.repartition(1) if whole else paths.repartitionByRange(*order) if ends is None else paths.repartitionByRange(
            1 + count // SHARD_PATHS, *order)
        found = pin(sharded_trees(dealt.sortWithinPartitions(*order), whole))
        done.append(found.where("depth is not null"))
        if ends is None:
            ends = found.where("ends is not null")
        if whole:
            break
        paths = found.where("path is not null").select("path", "figures")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    if len(done) == 1:
        return done[0].select(columns)
    nothing = hashlib.sha256().hexdigest()
    above = pin(reduce(DataFrame.union, done[1:]).drop("ends_sha256").join(listed_ends(ends), "key", "left")
                .withColumn("ends_sha256", F.coalesce("listed", F.lit(nothing))))
    names = broadcast_if_small(above.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_name")))
    every = done[0].select(*columns, "parent_key").union(above.select(*columns, "parent_key"))
    under = every.where("parent_key is not null").join(names, "parent_key").withColumn("parent_conv_id", F.col("parent_name"))
    return every.where("parent_key is null").select(columns).union(under.select(columns))
