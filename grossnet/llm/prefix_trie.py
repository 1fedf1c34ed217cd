"""The tree of openings that conversations share, to train or serve each shared opening once.

A node is a distinct sequence of first turns, and the conversations that begin with it are
its members.  Every turn becomes a 128-bit id, so a conversation is a row of ids.  Spark deals
the conversations out in the order of those rows, which puts the members of a node side by
side.  A task sorts the padded matrix of its shard, marks where a column or any before it
changes, and so finds and sums up the nodes of each depth.

Only the nodes on the first and the last row of a shard can go on in another one.  Their
sums are kept in parts and added up afterwards, less what both shards counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grossnet.llm.text import stored

#: Turns in a shard, on average.
SHARD = 1 << 19
#: Turns of each conversation in one padded matrix; what goes on beyond them gets further matrices.
COLUMNS = 16
#: Conversation ids hashed at once when a list of them is spread over shards.
CHUNK = 1000

_PARTS = ("depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
          "shard int, node binary, parent binary, words long, first boolean, last boolean, stop boolean, ends array<string>")


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path (32 hexadecimal digits for each turn) and words of each turn, one row per conversation.

    A task holds the ids of a conversation, never its texts.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        said = said.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(said.schema["turn"].dataType)))
    said = said.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return said.select("conv_id", F.array_join("turns.id", "").alias("path"), F.col("turns.words").alias("words"))


class _Shard:
    """Some conversations, each a row of turn ids behind one for the root."""

    def __init__(self, rows: pa.Table):
        self.conv = rows["conv_id"].to_numpy()
        path = rows["path"].combine_chunks()
        self.length = pc.binary_length(path).to_numpy().astype(np.int64) // 32 + 1
        self.start = np.cumsum(self.length) - self.length
        ids = np.frombuffer(bytes.fromhex("".join(path.to_pylist())), ">u8").reshape(-1, 2).astype(np.uint64)
        turn = np.ones(self.length.sum(), bool)
        turn[self.start] = False
        self.ids, self.words = np.ones((len(turn), 2), np.uint64), np.zeros(len(turn), np.int64)
        self.ids[turn] = ids | np.array([1, 0], np.uint64)  # never 0, which stands behind the end
        self.words[turn] = pc.list_flatten(rows["words"]).to_numpy()
        ends = pc.min_max(path)
        self.edges = [(int(pc.index(path, ends[k]).as_py()), self._nodes(ends[k].as_py())) for k in ("min", "max")]

    @staticmethod
    def _nodes(path: str) -> list[bytes]:
        """A name for the node at each depth of ``path``, the same in all shards."""
        h = hashlib.blake2b(digest_size=16)
        names = [h.digest()]
        for i in range(0, len(path), 32):
            h.update(path[i:i + 32].encode())
            names.append(h.digest())
        return names

    def matrices(self, columns: int) -> Iterator[tuple]:
        """Padded matrices from the first turns to the last: depth of the first column, rows in order, cells, which are filled, where nodes start."""
        rows, node, depth = np.arange(len(self.conv)), np.zeros(len(self.conv), np.int64), 0
        while len(rows):
            column = depth + np.arange(min(columns, int(self.length[rows].max()) - depth))
            filled = column < self.length[rows, None]
            cell = np.where(filled, self.start[rows, None] + column, 0)
            ids = np.where(filled[..., None], self.ids[cell], 0)
            order = np.lexsort((self.conv[rows], *ids.reshape(len(rows), -1).T[::-1], node))
            rows, node, filled, cell, ids = rows[order], node[order], filled[order], cell[order], ids[order]
            change = np.ones(filled.shape, bool)
            change[1:] = (ids[1:] != ids[:-1]).any(2)
            change[1:, 0] |= node[1:] != node[:-1]
            starts = np.logical_or.accumulate(change, 1)
            yield depth, rows, cell, filled, starts
            on = self.length[rows] > depth + len(column)
            rows, node, depth = rows[on], np.cumsum(starts[:, -1])[on], depth + len(column)

    def nodes(self, columns: int, shard: int) -> Iterator[pa.RecordBatch]:
        """The nodes of each depth, the deepest first, with the columns of _PARTS."""
        n = len(self.conv)
        saved, leaves, opens, home, waiting = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64), None
        spare = home.copy()
        for above, rows, cell, filled, starts in reversed(list(self.matrices(columns))):
            for k in reversed(range(filled.shape[1])):
                depth, first = above + k, np.flatnonzero(starts[:, k])
                # every member but one repeats the turn
                saved[rows] += np.where(starts[:, k] | ~filled[:, k], 0, self.words[cell[:, k]])
                real, head = filled[first, k], rows[first]
                leaves[head] += real & (np.maximum.reduceat(self.length[rows], first) == depth + 1)
                low = np.minimum.reduceat(self.conv[rows], first)
                size = np.diff(np.append(first, len(rows)))
                out = {"conv_id": low, "n_convs": size, **{name: np.add.reduceat(x[rows], first) for name, x in (("n_children", opens), ("n_leaves", leaves), ("saved_tokens", saved))},
                       "words": self.words[cell[first, k]]}
                out = {name: x[real] for name, x in out.items()}
                home[rows] = np.repeat(np.cumsum(real) - 1, size)  # the number of each member's node
                if waiting:
                    yield self._batch(*waiting, parent=(home, out["conv_id"]), shard=shard)
                    opens[waiting[2]] = 0
                waiting = depth, out, head[real], home, rows
                home, spare = spare, home
                opens[head[real]] = 1
        if waiting:
            yield self._batch(*waiting, parent=None, shard=shard)

    def _batch(self, depth: int, out: dict, head: np.ndarray, home: np.ndarray, rows: np.ndarray, parent: tuple | None, shard: int) -> pa.RecordBatch:
        n = len(head)
        ended = rows[self.length[rows] == depth + 1]
        at, conv = home[ended], self.conv[ended].astype(str)
        cut = np.flatnonzero(np.diff(at, prepend=-1, append=-1)) if len(at) else at
        texts: list[list[str]] = [[] for _ in range(n)]
        for i, j in zip(cut[:-1], cut[1:]):
            texts[at[i]] = [",".join(conv[c:min(c + CHUNK, j)]) for c in range(i, j, CHUNK)]
        edge: dict[str, list] = {name: [None] * n for name in ("node", "parent", "ends")} | {name: [False] * n for name in ("first", "last", "stop")}
        for side, (row, names) in zip(("first", "last"), self.edges):
            if depth < len(names):
                i = home[row]
                edge["node"][i], edge["ends"][i], edge[side][i] = names[depth], texts[i], True
                edge["stop"][i] |= side == "last" and depth == len(names) - 1
            if 0 < depth <= len(names):
                for i in np.flatnonzero(parent[0][head] == parent[0][row]):
                    edge["parent"][i] = names[depth - 1]
        sha = [None if name else hashlib.sha256(",".join(t).encode()).hexdigest() for t, name in zip(texts, edge["node"])]
        up = parent[1][parent[0][head]] if parent else [None] * n
        columns = {**out, **edge, "depth": np.full(n, depth, np.int32), "parent_conv_id": up, "ends_sha256": sha, "shard": np.full(n, shard, np.int32)}
        types = {"conv_id": pa.int64(), "parent_conv_id": pa.int64(), "node": pa.binary(), "parent": pa.binary(), "ends": pa.list_(pa.string()), "ends_sha256": pa.string()}
        return pa.RecordBatch.from_pydict({name: pa.array(columns[name], types.get(name)) for name in (c.split()[0] for c in _PARTS.split(", "))})


def _ends(parts: DataFrame) -> DataFrame:
    """node and ends_sha256, from lists of ids that lie in several shards, read in their order."""
    chunks = parts.select("node", "shard", F.posexplode("ends").alias("place", "ids")).repartition("node").sortWithinPartitions("node", "shard", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, h = None, hashlib.sha256()
        for batch in batches:
            names, digests = [], []
            for one, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if one != node:
                    if node:
                        names.append(node)
                        digests.append(h.hexdigest())
                    node, h = one, hashlib.sha256(ids.encode())
                else:
                    h.update(f",{ids}".encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array(names, pa.binary()), "ends_sha256": pa.array(digests, pa.string())})
        if node:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [h.hexdigest()]})

    return chunks.mapInArrow(run, "node binary, ends_sha256 string")


def _joined(parts: DataFrame) -> DataFrame:
    """One row for each node that has ``parts`` in one or more shards.

    What follows holds as the members of a node lie side by side: if it was in an earlier shard, it lies
    on the first row of this one, which then begins neither this node nor, if it has the turn too, a child.
    And the last row is no leaf if its node goes on in a later shard.
    """
    by_node, down, along = Window.partitionBy("node"), Window.partitionBy("shard", "first").orderBy(F.desc("depth")), Window.partitionBy("shard", "last")
    parts = parts.withColumn("again", F.col("first") & (F.min("shard").over(by_node) < F.col("shard")))
    parts = parts.withColumn("on", F.col("last") & F.col("stop") & (F.max("shard").over(by_node) > F.col("shard")))
    repeated = F.sum(F.when(F.col("again"), F.col("words")).otherwise(0)).over(down.rowsBetween(Window.unboundedPreceding, 0))
    child = F.coalesce(F.lag(F.col("again").cast("int")).over(down), F.lit(0))
    no_leaf = F.max(F.col("on").cast("int")).over(along)
    parts = parts.select("node", "parent", "depth", "conv_id", "n_convs", (F.col("n_children") - child).alias("n_children"),
                         (F.col("n_leaves") - no_leaf).alias("n_leaves"), (F.col("saved_tokens") + repeated).alias("saved_tokens"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    return parts.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD, columns: int = COLUMNS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one at the root.

    ``turns`` holds conv_id, turn, role and text, and ``conversations`` the conv_id of all conversations,
    needed only for those without a turn.  Other columns are ignored.

    Returns conv_id (the smallest member), depth, parent_conv_id (that of the node one turn shorter; null for the
    root), n_convs (members), n_children, n_leaves (nodes without children in the subtree), saved_tokens (words not
    said again if each turn of the subtree is kept once) and ends_sha256 (of the conv_ids that end here, ascending,
    joined by commas).  conv_id and depth together are unique.

    * Turns stand in the order of their number, null first; those with equal numbers in the order of their hash.
    * A null role or text is empty.  Repeated rows are repeated turns.  Rows without conv_id take no part.
    * Without any conversation there is no node.
    """
    rows = stored(sequences(turns, conversations), "sequences")
    shards = -(-(rows.agg(F.sum(F.size("words") + 1)).first()[0] or 1) // shard)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            yield from _Shard(pa.Table.from_batches(held)).nodes(columns, TaskContext.get().partitionId())

    parts = stored(rows.repartitionByRange(shards, "path", "conv_id").mapInArrow(run, _PARTS), "nodes")
    edge = parts.where("node is not null")
    joined = stored(_joined(edge), "edges")
    none = hashlib.sha256().hexdigest()
    out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    edge = joined.join(_ends(edge), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none)))
    inner = parts.where("node is null")
    below = inner.where("parent is not null").drop("parent_conv_id").unionByName(edge, allowMissingColumns=True)
    below = below.join(joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
    return inner.where("parent is null").select(*out).union(below.select(*out)).withColumn("depth", F.col("depth").cast("long"))
