"""A trie of conversations by their turns, built as a burst trie.

Every conversation becomes the row of its turns' ids, and equal conversations become one. All start
in one container, under the trie's root. A container with too many rows bursts: its head becomes a
node, and its rows go to one container for every next turn, until none is too large. Containers are
then dealt to tasks, which sort their rows and sweep them into nodes: each row closes the nodes
that it doesn't share with the row before it. The burst heads get their totals from the containers below.

A prefix that very many conversations share thus costs one more burst, not one large task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.tables import stored

ID_BYTES = 16
CONTAINER_ROWS = 20_000
ROWS_OUT = 10_000
NO_MEMBERS = hashlib.sha256().hexdigest()
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"


def _digests_of_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, copies, ends_sha256) per chain, from its members' ids in order; no chain's ids are gathered."""
    name, first, copies, digest = None, None, 0, None
    rows: list[tuple] = []

    def out() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2])], ["conv_id", "copies", "ends_sha256"])

    for batch in batches:
        for chain, member in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if chain != name:
                if digest:
                    rows.append((first, copies, digest.hexdigest()))
                    if len(rows) >= ROWS_OUT:
                        yield out()
                name, first, copies, digest = chain, member, 0, hashlib.sha256()
            digest.update(b",%d" % member if copies else b"%d" % member)
            copies += 1
    if digest:
        rows.append((first, copies, digest.hexdigest()))
        yield out()


def chains(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """(conv_id, chain, chars, copies, ends_sha256): every different conversation once, under its smallest id.

    ``chain`` joins the ids of the turns, ``chars`` has their texts' lengths.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", F.struct("turn", turn_id.alias("id"), F.length(text).alias("chars")).alias("own"))
    if members is not None:
        rows = rows.unionByName(members.select("conv_id"), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("turns"))
    whole = stored(
        ordered.select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t.id)), "")).alias("chain"), F.col("turns.chars").alias("chars")),
        "conversation-chains",
    )
    named = whole.select(F.unhex(F.md5("chain")).alias("name"), "conv_id").repartition("name").sortWithinPartitions("name", "conv_id")
    return whole.join(named.mapInArrow(_digests_of_members, "conv_id bigint, copies bigint, ends_sha256 string"), "conv_id")


class _Node:
    """An open node of the sweep; ``below`` holds its closed children until its smallest id is known."""

    def __init__(self, chars: int):
        self.chars, self.conv, self.n, self.leaves, self.saved, self.ends = chars, None, 0, 0, 0, NO_MEMBERS
        self.below: list[tuple] = []

    def take(self, conv: int, n: int) -> None:
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.n += n


def sweep(rows: Iterator[tuple], depth: int) -> Iterator[tuple]:
    """Nodes of one container from its sorted (chain, chars, copies, conv_id, ends_sha256); the head, of that depth, comes last."""
    path: list[_Node] = []
    before = b""

    def close() -> Iterator[tuple]:
        node = path.pop()
        node.saved += (node.n - 1) * node.chars
        node.leaves = node.leaves or 1
        for child in node.below:
            yield child[0], child[1], node.conv, *child[3:]
        own = (node.conv, depth + len(path), None, node.n, len(node.below), node.leaves, node.saved, node.ends)
        if path:
            up = path[-1]
            up.take(node.conv, node.n)
            up.leaves, up.saved = up.leaves + node.leaves, up.saved + node.saved
            up.below.append(own)
        else:
            yield own

    for chain, chars, copies, conv, ends in rows:
        shared = range(depth * ID_BYTES, min(len(chain), len(before)), ID_BYTES)
        common = sum(1 for _ in takewhile(lambda at: chain[at : at + ID_BYTES] == before[at : at + ID_BYTES], shared)) if path else 0
        while len(path) > common + 1:
            yield from close()
        if not path:
            path.append(_Node(chars[depth - 1] if depth else 0))
        path += [_Node(c) for c in chars[depth + common :]]
        path[-1].take(conv, copies)
        path[-1].ends, before = ends, chain
    while path:
        yield from close()


def _sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all containers of a task; the heads carry their container's parent and ancestors."""
    out: list[tuple] = []
    held: list[tuple] = []
    head = None
    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "ancestors")
    kinds = (*[pa.int64()] * 7, pa.string(), pa.list_(pa.binary()))

    def finish() -> None:
        if head is not None:
            _, depth, parent, ancestors = head
            *nodes, top = sweep(iter(held), depth)
            out.extend((*n, None) for n in nodes)
            out.append((*top[:2], parent, *top[3:], ancestors))
            held.clear()

    def rows() -> pa.RecordBatch:
        columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, names)

    for batch in batches:
        for name, depth, parent, ancestors, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if head is None or head[0] != name:
                finish()
                head = (name, depth, parent, ancestors)
                if len(out) >= ROWS_OUT:
                    yield rows()
            held.append(tuple(row))
    finish()
    if out:
        yield rows()


def _prefix(turns: Column) -> Column:
    return F.unhex(F.md5(F.substring("chain", F.lit(1), (turns * ID_BYTES).cast("int"))))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, container_rows: int = CONTAINER_ROWS) -> DataFrame:
    """One row per node of the trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A node stands for the first ``depth`` turns, by role and text, of at least one conversation; the root has none. ``conv_id`` is the
    smallest id of a conversation that starts so, ``n_convs`` their number and ``parent_conv_id`` the parent's ``conv_id``. ``n_children``
    counts the node's children, ``n_leaves`` the childless nodes of its subtree, itself included. ``saved_tokens`` sums, over the subtree,
    the characters of a node's last text that all conversations but one share. ``ends_sha256`` is the digest of the ids, in order, of
    conversations that end there.

    Turns are ordered by ``turn``, NULL first, and equal numbers by content. NULL roles and texts count as empty. ``members`` may name
    conversations (conv_id) without turns. Other columns are ignored; without conversations there are no nodes. No task sweeps more
    than ``container_rows`` different conversations of one container.
    """
    root = {
        "head": F.lit(b""), "depth": F.lit(0).cast("long"), "parent": F.lit(None).cast("long"), "ancestors": F.array().cast("array<binary>"), "last": F.lit(0),
    }
    waiting = stored(chains(turns, members).withColumns(root), "open-containers")
    small, bursts, ends = [], [], []
    while True:
        of_head = ["head", "depth", "parent", "ancestors", "last"]
        sizes = waiting.groupBy(*of_head).agg(F.count(F.lit(1)).alias("rows"), F.sum("copies").alias("n"), F.min("conv_id").alias("conv"))
        crowded = stored(sizes.where(F.col("rows") > container_rows).drop("rows"), "burst-heads")
        if crowded.isEmpty():
            small.append(waiting)
            break
        bursts.append(crowded)
        # Each of these heads stands for more than container_rows rows, so there are few.
        marked = waiting.join(F.broadcast(crowded.select("head", F.col("conv").alias("up"))), "head", "left")
        small.append(marked.where("up IS NULL").drop("up"))
        inside = marked.where("up IS NOT NULL")
        goes_on = F.size("chars") > F.col("depth")
        ends.append(inside.where(~goes_on).select("head", "ends_sha256"))
        deeper = {
            "head": _prefix(F.col("depth") + 1), "depth": F.col("depth") + 1, "parent": F.col("up"),
            "ancestors": F.concat("ancestors", F.array("head")), "last": F.get("chars", F.col("depth").cast("int")),
        }
        waiting = stored(inside.where(goes_on).withColumns(deeper).drop("up"), "open-containers")

    rows = small[0]
    for more in small[1:]:
        rows = rows.unionByName(more)
    rows = rows.select("head", "depth", "parent", "ancestors", "chain", "chars", "copies", "conv_id", "ends_sha256")
    swept = rows.repartition("head").sortWithinPartitions("head", "chain").mapInArrow(_sweep_containers, f"{NODE}, ancestors array<binary>")
    if not bursts:
        return swept.drop("ancestors")
    swept = stored(swept, "swept-nodes")

    heads, stops = bursts[0], ends[0]
    for more, stop in zip(bursts[1:], ends[1:], strict=True):
        heads, stops = heads.unionByName(more), stops.unionByName(stop)
    own = (F.col("n") - 1) * F.col("last")

    def to_ancestors(leaves: Column, saved: Column) -> Column:
        above = F.size("ancestors") - 1
        return F.inline(F.transform("ancestors", lambda h, i: F.struct(h.alias("head"), leaves.alias("leaves"), saved.alias("saved"), (i == above).cast("int").alias("child"))))

    below = (
        swept.where("ancestors IS NOT NULL").select(to_ancestors(F.col("n_leaves"), F.col("saved_tokens")))
        .unionByName(heads.select(to_ancestors(F.lit(0).cast("long"), own)))
        .groupBy("head").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.sum("child").alias("children"))
    )
    burst_nodes = heads.join(below, "head").join(stops, "head", "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), F.col("n").alias("n_convs"), F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"), (F.col("saved") + own).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
    )
    return swept.drop("ancestors").unionByName(burst_nodes)
