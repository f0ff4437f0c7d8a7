"""Conversations merged by their common beginnings: one node for each distinct sequence of first turns,
with totals over the subtree below it.

Totals roll up a tree that may be as deep as the longest conversation and as wide as there are
conversations, so neither its levels nor its branches bound the work. It is taken apart at centroids:

1. A part of the tree has a top. Its heaviest path is made of the nodes that hold more than half of its
   weight; the last of these is the centroid.
2. What the centroid and everything below it add up to is added to each node of that path.
3. The parts below the centroid and what is left above it go through the same steps. None has more
   than half the weight, so the number of rounds grows with the logarithm of the number of turns.

A node weighs as much as conversations pass through it, so the weight of a whole subtree is known from
the start: the turns that its members have from there on. Parts that weigh more than ``PART_WEIGHT`` are
split by joins over all of their nodes, smaller ones by single tasks, all in the same way.

Turns are ordered by number (none first); turns of one number by role and text. A null role or text is
empty. Rows without a conversation id are left out. Repeated rows are turns of their own. Two different
beginnings share a 128-bit hash about never.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.llm.common import batches_of, staged

PART_WEIGHT = 20_000
TOTALS = ("n_leaves", "saved_tokens")
# Characters of joined ids that travel as one row.
PIECE = 100_000


def numbered_turns(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, position, role, text): the turns of each conversation, numbered from 1."""
    known = turns.filter(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return known.select("conv_id", F.row_number().over(order).alias("position"), "role", "text")


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth, from 0 for all: the node reached there and the one before
    it, the bytes of the last text, and the turns from there on."""
    upto = Window.partitionBy("conv_id").orderBy("position")

    def node(*parts) -> Column:
        return F.hex(F.bit_xor(F.xxhash64(*parts)).over(upto))

    first = conversations.select("conv_id", F.lit(0).alias("position"), F.lit("").alias("role"), F.lit("").alias("text"))
    rows = turns.unionByName(first)
    named = rows.select(
        "conv_id",
        F.col("position").alias("depth"),
        F.concat(node("position", "role", "text"), F.lit("-"), node("text", "role", "position")).alias("node"),
        F.octet_length("text").cast("long").alias("size"),
        F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("n"),
    )
    return named.select("conv_id", "depth", "node", F.lag("node").over(Window.partitionBy("conv_id").orderBy("depth")).alias("parent"), "size", (F.col("n") - F.col("depth")).alias("left"))


def _nodes(beginnings: DataFrame) -> DataFrame:
    """Each node with its smallest member, its weight and the weight of its subtree, its children, and its
    own share of the totals."""
    nodes = beginnings.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("size").alias("size"), F.count(F.lit(1)).alias("n_convs"), F.sum("left").alias("weight")
    )
    nodes = staged(nodes, "tree-nodes")
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    with_children = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own_leaves = (F.col("n_children") == 0).cast("long")
    with_own = with_children.withColumns({"own_n_leaves": own_leaves, "own_saved_tokens": (F.col("n_convs") - 1) * F.col("size")})
    # A part is named for its top; at first all nodes are below the root.
    return with_own.withColumns({"part": F.lit("root"), **{t: F.lit(0).cast("long") for t in TOTALS}})


def _split(parts: DataFrame, lookup: DataFrame) -> DataFrame:
    """One round for all ``parts``: nodes with the part that they are in (``part``), their weight in it and
    the totals added so far. Centroids are done and get no part."""
    whole = parts.groupBy("part").agg(F.max("weight").alias("whole"))
    on_path = F.col("weight") * 2 > F.col("whole")
    weighed = parts.join(whole, "part")
    centroids = weighed.filter(on_path).groupBy("part").agg(F.max(F.struct("depth", "node", "weight")).alias("centroid"))
    placed = weighed.join(centroids, "part").withColumn("next", F.col("centroid.depth") + 1)
    # A node is below the centroid if its beginning passes through it: the turn after the centroid tells.
    steps = lookup.select(F.col("conv_id"), F.col("depth").alias("next"), F.col("node").alias("branch"), F.col("parent").alias("leaves"))
    deeper = placed.filter(F.col("depth") > F.col("centroid.depth")).join(steps, ["conv_id", "next"], "left")
    rest = placed.filter(F.col("depth") <= F.col("centroid.depth")).withColumns({"branch": F.lit(None).cast("string"), "leaves": F.lit(None).cast("string")})
    is_centroid = F.col("node") == F.col("centroid.node")
    below = F.coalesce(F.col("leaves") == F.col("centroid.node"), F.lit(False))
    marked = staged(deeper.unionByName(rest).withColumns({"is_centroid": is_centroid, "below": below, "on_path": on_path}), "tree-split")

    sums = marked.filter("below OR is_centroid").groupBy("part").agg(*[F.sum(f"own_{t}").alias(f"below_{t}") for t in TOTALS])
    added = marked.join(sums, "part").withColumns({t: F.when(F.col("on_path"), F.col(t) + F.col(f"below_{t}")).otherwise(F.col(t)) for t in TOTALS})
    weight = F.when(F.col("on_path") & ~F.col("is_centroid"), F.col("weight") - F.col("centroid.weight")).otherwise(F.col("weight"))
    part = F.when(F.col("is_centroid"), F.lit(None)).when(F.col("below"), F.col("branch")).otherwise(F.col("part"))
    return added.withColumns({"part": part, "weight": weight}).select(*parts.columns)


def part_totals(parents: list[int | None], weights: list[int], own: list[tuple]) -> list[list[int]]:
    """The totals of each node of a small part, taken apart at centroids. ``parents`` are indexes, None
    outside the part."""
    children: list[list[int]] = [[] for _ in parents]
    tops = []
    for i, parent in enumerate(parents):
        (tops if parent is None else children[parent]).append(i)
    weights = list(weights)
    totals = [[0] * len(values) for values in own]
    while tops:
        top = tops.pop()
        path, half = [top], weights[top] / 2
        while (heavy := next((c for c in children[path[-1]] if weights[c] > half), None)) is not None:
            path.append(heavy)
        centroid = path[-1]
        below = [centroid]
        for i in below:
            below.extend(children[i])
        sums = [sum(column) for column in zip(*(own[i] for i in below))]
        for i in path:
            totals[i] = [a + b for a, b in zip(totals[i], sums)]
        tops.extend(children[centroid])
        children[centroid] = []
        if len(path) > 1:
            for i in path[:-1]:
                weights[i] -= weights[centroid]
            children[path[-2]].remove(centroid)
            tops.append(top)
    return totals


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of small parts, whose rows follow each other."""
    schema = pa.schema([("node", pa.string()), *((t, pa.int64()) for t in TOTALS)])

    def rows() -> Iterator[tuple]:
        nodes = (row for batch in batches for row in batch.to_pylist())
        for _, part in groupby(nodes, key=lambda row: row["part"]):
            part = list(part)
            index = {row["node"]: i for i, row in enumerate(part)}
            found = part_totals([index.get(row["parent"]) for row in part], [row["weight"] for row in part], [tuple(row[f"own_{t}"] for t in TOTALS) for row in part])
            for row, totals in zip(part, found):
                yield row["node"], *(row[t] + total for t, total in zip(TOTALS, totals))

    yield from batches_of(rows(), schema, 5000)


def _roll_up(nodes: DataFrame, lookup: DataFrame, part_weight: int) -> DataFrame:
    """(node, totals...) over each node's subtree."""
    names = ["part", "node", "parent", "conv_id", "depth", "weight", *(f"own_{t}" for t in TOTALS), *TOTALS]
    parts = nodes.select(*names)
    done, small = [], []
    while True:
        heavy = parts.groupBy("part").agg(F.max("weight").alias("whole")).filter(F.col("whole") > part_weight).select("part")
        small.append(parts.filter("part IS NOT NULL").join(heavy, "part", "left_anti"))
        done.append(parts.filter("part IS NULL").select("node", *TOTALS))
        large = parts.join(heavy, "part", "left_semi")
        if large.isEmpty():
            break
        parts = staged(_split(large, lookup), "tree-parts")
    rest, ready = small[0], done[0]
    for more_small, more_ready in zip(small[1:], done[1:]):
        rest, ready = rest.union(more_small), ready.union(more_ready)
    ddl = "node string, " + ", ".join(f"{t} long" for t in TOTALS)
    return rest.repartition("part").sortWithinPartitions("part").mapInArrow(_finish, ddl).union(ready)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of one node, which follow each other in order, joined to pieces of bounded length."""
    schema = pa.schema([("node", pa.string()), ("first", pa.int64()), ("ids", pa.string())])

    def rows() -> Iterator[tuple]:
        held: list[str] = []
        node = first = None
        size = 0
        for batch in batches:
            for now, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if held and (now != node or size > PIECE):
                    yield node, first, ",".join(held)
                    held, size = [], 0
                if not held:
                    node, first = now, conv
                held.append(str(conv))
                size += len(held[-1]) + 1
        if held:
            yield node, first, ",".join(held)

    yield from batches_of(rows(), schema, 100)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all pieces of each node, read one after the other."""
    schema = pa.schema([("node", pa.string()), ("ends_sha256", pa.string())])

    def rows() -> Iterator[tuple]:
        pieces = (piece for batch in batches for piece in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()))
        for node, mine in groupby(pieces, key=lambda piece: piece[0]):
            digest = hashlib.sha256(next(mine)[1].encode())
            for _, ids in mine:
                digest.update(b"," + ids.encode())
            yield node, digest.hexdigest()

    yield from batches_of(rows(), schema, 5000)


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, part_weight: int = PART_WEIGHT) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (see :func:`numbered_turns`):

    ``conv_id`` (its smallest member) and ``depth`` (its number of turns), which name it together;
    ``parent_conv_id``, null for the root; ``n_convs`` that begin with it; ``n_children``; over its subtree
    ``n_leaves`` and ``saved_tokens``, the bytes of texts that members share, counted for all but one of
    them; and ``ends_sha256`` of the ids of conversations that end there, ascending, joined by commas.

    ``conversations`` (conv_id) adds conversations without turns, which end at the root."""
    known = turns.select("conv_id").distinct()
    if conversations is not None:
        known = known.union(conversations.select(F.col("conv_id").cast("long")).filter("conv_id IS NOT NULL")).distinct()
    beginnings = staged(_beginnings(turns, known), "conversation-beginnings")
    nodes = staged(_nodes(beginnings), "conversation-nodes")
    totals = _roll_up(nodes, beginnings, part_weight)

    ends = beginnings.filter("left = 1").select("node", "conv_id")
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_joined_ids, "node string, first long, ids string")
    digests = pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node string, ends_sha256 string")

    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = nodes.drop(*TOTALS).join(totals, "node").join(digests, "node", "left").join(above, "parent", "left")
    nobody = hashlib.sha256(b"").hexdigest()
    return joined.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", *TOTALS, F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"))
