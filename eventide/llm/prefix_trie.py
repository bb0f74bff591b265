"""The prefix trie of conversations: which openings they share, and what storing each once would save.

A conversation is a path of turns, and a node of the trie is a distinct opening of some depth.
Equal conversations are counted first.  Then their paths are dealt into shards by range, so that
the members of a node lie side by side.  A shard is a padded matrix of turn ids: ``lexsort`` brings
equal openings together, change masks accumulated over the columns mark where nodes start, and
``reduceat`` sums up every depth.  Only the openings of a shard's first and last path can go on in
another shard; these few are put together by the same steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import job_dir

#: Turns in a shard, and columns of the matrix that is sorted at a time.
SHARD_TURNS, COLUMNS = 1_000_000, 32
#: Stands for "no conversation" where the smallest id is looked for.
NOBODY = np.iinfo(np.int64).max
EMPTY_DIGEST = hashlib.sha256().hexdigest()

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ended_id"]
#: Nodes of a shard.  Those on its first (0) or last (1) path have a ``side`` and carry their turn;
#: children of such a node name it by ``parent_side`` instead of its id.
PART_COLUMNS = [*NODE_COLUMNS, "shard", "side", "parent_side", "turn_a", "turn_b", "chars"]


@dataclass
class Paths:
    """Paths one after the other: an id in two parts and figures for every turn, the root first."""

    lengths: np.ndarray
    turns: np.ndarray
    chars: np.ndarray
    n_convs: np.ndarray
    first_id: np.ndarray
    ended_id: np.ndarray
    children: np.ndarray
    leaves: np.ndarray
    saved: np.ndarray


def sort_paths(turns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of distinct paths, and how many turns each shares with the one before."""
    n, sizes = len(lengths), 2 * lengths
    begins, flat = np.cumsum(sizes) - sizes, turns.reshape(-1)
    rank, shared, live = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64), np.arange(n)
    done = 0
    while len(live) > 1:
        column = done + np.arange(COLUMNS)
        padded = np.where(column < sizes[live, None],
                          flat[np.minimum(begins[live, None] + column, len(flat) - 1)], -1)
        order = np.lexsort((*padded.T[::-1], rank[live]))
        live, padded = live[order], padded[order]
        changed = np.logical_or.accumulate(padded[1:] != padded[:-1], axis=1)
        group = np.r_[True, np.diff(rank[live]) != 0]
        node = group | np.r_[True, changed[:, -1]]
        at = np.arange(len(live))
        place = rank[live] + at - np.maximum.accumulate(np.where(group, at, 0))
        parted = node & ~group
        shared[place[parted]] = done + COLUMNS - changed.sum(axis=1)[parted[1:]]
        rank[live] = place[np.maximum.accumulate(np.where(node, at, 0))]
        live = live[~(node & np.r_[node[1:], True])]
        done += COLUMNS
    return np.argsort(rank), shared // 2


def measure(paths: Paths, whole: bool) -> Iterator[dict[str, np.ndarray]]:
    """Figures of the nodes of each depth, the deepest first.

    ``rows`` numbers the paths that reach the depth, in order; ``starts`` has the first of each node
    among them.  Unless the paths are ``whole``, nodes on the first or last one have a ``side``,
    and their figures leave out themselves and other such nodes; ``twin`` says that a depth has
    one node for both paths.
    """
    order, shared = sort_paths(paths.turns, paths.lengths)
    lengths, begins = paths.lengths[order], (np.cumsum(paths.lengths) - paths.lengths)[order]
    levels, live = [], np.arange(len(order))
    while len(live):
        starts = np.flatnonzero(shared[live] <= len(levels))
        side = np.full(len(starts), -1)
        if not whole:
            side[-1] = 1 if live[-1] == len(order) - 1 else -1
            side[0] = 0 if live[0] == 0 else side[0]
        levels.append((live, starts, side, np.minimum.reduceat(paths.first_id[begins[live] + len(levels)], starts)))
        live = live[lengths[live] > len(levels)]
    own_saved, own_leaves = np.zeros(len(order), dtype=np.int64), np.zeros(len(order), dtype=np.int64)
    below = np.empty(0, dtype=np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        live, starts, side, conv_id = levels[depth]
        cells, firsts, inner = begins[live] + depth, live[starts], side < 0
        total = lambda figure: np.add.reduceat(figure, starts)
        n_convs, chars = total(paths.n_convs[cells]), paths.chars[cells[starts]]
        children = total(paths.children[cells]) + np.bincount(
            np.searchsorted(firsts, below, "right") - 1, minlength=len(starts))
        saved, leaves = total(paths.saved[cells] + own_saved[live]), total(paths.leaves[cells] + own_leaves[live])
        own, leaf = np.where(inner, (n_convs - 1) * chars, 0), inner & (children == 0)
        own_saved[firsts] += own
        own_leaves[firsts] += leaf
        below = firsts[inner]
        parent_id, parent_side = np.full(len(starts), NOBODY), np.full(len(starts), -1)
        if depth:
            above, above_starts, above_side, above_id = levels[depth - 1]
            parent = np.searchsorted(above[above_starts], firsts, "right") - 1
            parent_side = above_side[parent]
            parent_id = np.where(parent_side < 0, above_id[parent], NOBODY)
        yield {"rows": order[live], "starts": starts, "depth": np.full(len(starts), depth), "side": side,
               "conv_id": conv_id, "parent_conv_id": parent_id, "parent_side": parent_side, "n_convs": n_convs,
               "n_children": children, "n_leaves": leaves + leaf, "saved_tokens": saved + own,
               "ended_id": np.minimum.reduceat(paths.ended_id[cells], starts),
               "turn_a": paths.turns[cells[starts], 0], "turn_b": paths.turns[cells[starts], 1], "chars": chars,
               "twin": len(order) > 1 and live[-1] == len(order) - 1 and side[-1] == 0}


def batch_of(columns: dict[str, np.ndarray], names: list[str]) -> pa.RecordBatch:
    """Columns of longs in which ``NOBODY`` is null."""
    return pa.RecordBatch.from_arrays([pa.array(columns[c], pa.int64(), mask=columns[c] == NOBODY) for c in names], names)


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``PART_COLUMNS`` of the nodes of a shard, from its distinct paths ``conv_id, n_convs, turns, chars``."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    ids, counts, chars = table["conv_id"].to_numpy(), table["n_convs"].to_numpy(), table["chars"].combine_chunks()
    lengths = np.diff(chars.offsets.to_numpy()).astype(np.int64)
    none, ended = np.zeros(lengths.sum(), dtype=np.int64), np.full(lengths.sum(), NOBODY)
    ended[np.cumsum(lengths) - 1] = ids
    paths = Paths(lengths, table["turns"].combine_chunks().flatten().to_numpy().reshape(-1, 2), chars.flatten().to_numpy(),
                  np.repeat(counts, lengths), np.repeat(ids, lengths), ended, none, none, none)
    for level in measure(paths, whole=False):
        level["shard"] = np.full(len(level["starts"]), ids.min())
        yield batch_of(level, PART_COLUMNS)
        if level["twin"]:  # the last path takes the node too, but its figures count once
            twin = {c: level[c][-1:] for c in PART_COLUMNS}
            twin |= {c: np.zeros(1, dtype=np.int64) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
            yield batch_of(twin | {"side": np.ones(1), "ended_id": np.full(1, NOBODY)}, PART_COLUMNS)


def join_edges(table: pa.Table) -> pa.Table:
    """The nodes that shards may have in common, from what each shard found on its first and last path.

    A row for each node of each path names the whole node's ``conv_id``; the first also has its figures.
    """
    table = table.sort_by([("shard", "ascending"), ("side", "ascending"), ("depth", "ascending")])
    part = {c: table[c].fill_null(NOBODY).to_numpy() for c in PART_COLUMNS}
    begins = np.flatnonzero(part["depth"] == 0)
    paths = Paths(np.diff(np.r_[begins, table.num_rows]), np.stack([part["turn_a"], part["turn_b"]], axis=1), part["chars"],
                  part["n_convs"], part["conv_id"], part["ended_id"], part["n_children"], part["n_leaves"], part["saved_tokens"])
    found = []
    for level in measure(paths, whole=True):
        starts, size = level["starts"], len(level["rows"])
        node = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, size]))
        rows = {"shard": part["shard"][begins[level["rows"]]], "side": part["side"][begins[level["rows"]]]}
        for column in NODE_COLUMNS:
            rows[column] = level[column][node]
            if column not in ("conv_id", "depth"):
                rows[column] = np.where(np.isin(np.arange(size), starts), rows[column], NOBODY)
        found.append(batch_of(rows, ["shard", "side", *NODE_COLUMNS]))
    return pa.Table.from_batches(found)


def longs(names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in names)


def conversation_paths(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """``conv_id, turns, chars``: ids and lengths of each conversation's turns, after those of the root.

    Texts are hashed where they are read and never shuffled.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    half = lambda seed: F.shiftrightunsigned(F.xxhash64(F.lit(seed), role, text), 1)
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", half(1).alias("a"), half(2).alias("b"),
                    F.length(text).cast("long").alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if everyone is not None:
        rows = rows.unionByName(everyone.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    root = F.array(F.lit(0).cast("long"))
    return (rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("path"))
            .select("conv_id", F.concat(root, root, F.flatten(F.transform("path", lambda t: F.array(t.a, t.b)))).alias("turns"),
                    F.concat(root, F.transform("path", lambda t: t.chars)).alias("chars")))


def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a, b, first_id, members``: neighbouring rows of ``a, b, conv_id`` with one key as a comma-joined list."""
    for batch in batches:
        a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
        starts = np.flatnonzero(np.r_[True, (np.diff(a) != 0) | (np.diff(b) != 0)][:len(a)])
        lists = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])] if len(a) else []
        yield pa.RecordBatch.from_arrays([pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]), pa.array(lists, pa.string())],
                                         ["a", "b", "first_id", "members"])


def digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``ended_id, ends_sha256`` for each key of sorted ``a, b, first_id, members``; no list is held whole."""
    key, first, digest = None, None, None
    for batch in batches:
        ended, digests = [], []
        for a, b, first_id, members in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) == key:
                digest.update(b"," + members.encode())
                continue
            if key:
                ended.append(first), digests.append(digest.hexdigest())
            key, first, digest = (a, b), first_id, hashlib.sha256(members.encode())
        yield pa.RecordBatch.from_arrays([pa.array(ended, pa.int64()), pa.array(digests, pa.string())], ["ended_id", "ends_sha256"])
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([digest.hexdigest()])], ["ended_id", "ends_sha256"])


def end_digests(paths: DataFrame) -> DataFrame:
    """For each distinct path its smallest ``conv_id`` as ``ended_id`` and the SHA-256 of all of them.

    Ids are sorted and joined in many tasks; only the hashing of a path's finished lists runs in one.
    """
    keyed = paths.select(F.xxhash64("turns").alias("a"), F.xxhash64(F.lit(1), "turns").alias("b"), "conv_id")
    lists = (keyed.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
             .mapInArrow(list_members, "a long, b long, first_id long, members string"))
    return (lists.repartition("a", "b").sortWithinPartitions("a", "b", "first_id")
            .mapInArrow(digest_lists, "ended_id long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, everyone: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of the prefix trie of ``conv_id, turn, role, text``, one row each.

    Turns are ordered by ``turn``, null first, then by a hash of their content; they are equal if role
    and text are, where null counts as empty.  ``everyone`` may list the ``conv_id`` of conversations
    that have no turns.  Rows without a ``conv_id`` and other columns are ignored; without any
    conversation there is no node.  Returns for each node

    * ``conv_id, depth``: its smallest member and its number of turns, which together name it;
    * ``parent_conv_id``: the parent's smallest member, null for the root;
    * ``n_convs, n_children, n_leaves``: members, children, and nodes without children below or here;
    * ``saved_tokens``: characters saved below and here by storing each node's last turn once;
    * ``ends_sha256``: SHA-256 of the sorted, comma-joined ids of the conversations that end here.
    """
    spark, folder = turns.sparkSession, job_dir(turns.sparkSession, "prefix-trie")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    every = stored(conversation_paths(turns, everyone), "conversations")
    paths = stored(every.groupBy("turns", "chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "paths")
    size = paths.agg(F.coalesce(F.sum(F.size("chars")), F.lit(0))).first()[0]
    sharded = paths.repartitionByRange(max(1, -(-size // shard_turns)), "turns")
    parts = stored(sharded.select("conv_id", "n_convs", "turns", "chars").mapInArrow(shard_nodes, longs(PART_COLUMNS)), "parts")
    # Two paths a shard: few rows, whatever the number of conversations.
    edges = stored(parts.where("side >= 0").groupBy(F.col("side") < 0).applyInArrow(
        join_edges, longs(["shard", "side", *NODE_COLUMNS])), "edges")
    parents = edges.select("shard", F.col("side").alias("parent_side"), (F.col("depth") + 1).alias("depth"),
                           F.col("conv_id").alias("edge_id"))
    inner = (parts.where("side < 0").join(parents, ["shard", "parent_side", "depth"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "edge_id")))
    nodes = inner.select(*NODE_COLUMNS).unionByName(edges.where("n_convs IS NOT NULL").select(*NODE_COLUMNS))
    return (nodes.join(end_digests(every), "ended_id", "left").drop("ended_id")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY_DIGEST))))
