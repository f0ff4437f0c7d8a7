"""Near-duplicate documents by a chosen-path similarity join.

A text's set is its distinct runs of five words. Documents are linked when the intersection of
their sets is at least ``percent`` hundredths of the union, and belong together when a chain of
links joins them.

1. Each document gets a sketch: the smallest hash of its set under each of 64 hash functions.
   Documents with equal sets are one from here on.
2. Several trees branch the documents. At a node, two positions of the sketch are chosen by the node
   alone, and a document goes to one child for each, named by its hash there. Similar documents
   meet in ever more nodes, others part.
3. Nodes of up to ``NODE`` documents are compared exhaustively on their sketches. Documents that likely
   partners join are then compared on their full sets, a bounded number of runs at a time. Larger nodes
   branch further. Those that ``LEVELS`` branchings leave large hold nearly equal sets. The ones with
   the same smallest document are united, and cut into parts, each compared together with the same
   few documents of the node, which join them.
4. The confirmed links give the components. Documents of a large node that this leaves outside its
   main component are then compared with the whole node, in blocks, so no link within it is lost.

A pair that agrees in s of the sketch shares 2s nodes of the next level for each that it shares now,
so above s = 0.5 its nodes grow in number however long they stay
large. Over all sketches, a pair at 0.8 is expected to share no last node less than twice in
10,000 times; pairs above it, less often still. A linked pair has sketches ``MARGIN`` standard deviations
below what is expected about once in a million times.

Words are split at ASCII white space, with A-Z in lower case. A text of fewer than five words has
its whole word sequence as its only run; one without words (null, empty or blank) has an empty set
and is linked with nothing. A row without a key is reported alone, with a null component. Repeated
rows are exact copies. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.llm.common import Remembered, batches_of, mix, staged, utf8_values, word_code
from regflow.llm.components import connected_components

WORDS = 5
SKETCH = 64
TREES = 4
FIRST_LEVELS = 2
LEVELS = 6
NODE = 4096
ANCHORS = 8
MARGIN = 5
HELD = 2_000_000  # runs of documents that are compared at once, unless two alone have more


def run_codes(text: bytes, codes: Remembered) -> np.ndarray:
    """Sorted distinct 64-bit codes of the text's runs of words."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    w = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(w) - WORDS + 1)
    h = np.full(n, min(len(w), WORDS), np.uint64)
    for k in range(min(len(w), WORDS)):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + w[k : k + n])
    return np.unique(h)


def _sketch(runs: np.ndarray) -> np.ndarray:
    """Smallest hash under each of the functions; multiplying by odd numbers orders the already
    well-mixed codes anew."""
    factors = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(runs), 8192):
        least = np.minimum(least, np.multiply.outer(factors, runs[at : at + 8192]).min(axis=1))
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = Remembered(word_code)
    schema = pa.schema([("key", pa.int64()), ("n_runs", pa.int64()), ("same", pa.binary()), ("sketch", pa.binary())])

    def rows():
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), utf8_values(batch.column("text"))):
                runs = run_codes(text, codes)
                if not len(runs):
                    yield key, 0, None, None
                    continue
                same = np.array([np.bitwise_xor.reduce(mix(runs)), mix(runs + np.uint64(7)).sum()], np.uint64)
                yield key, len(runs), same.tobytes(), _sketch(runs).tobytes()

    yield from batches_of(rows(), schema)


def _branches(nodes: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, child) for each document row and each of the two positions chosen at its node."""
    out = []
    for way in range(2):
        chosen = mix(nodes + np.uint64(way + 1))
        at = (chosen % np.uint64(SKETCH)).astype(np.int64)
        out.append(mix(chosen ^ (sketches[np.arange(len(nodes)), at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))))
    return np.tile(np.arange(len(nodes)), 2), np.concatenate(out)


_NODES = pa.schema([("node", pa.int64()), ("key", pa.int64())])


def _sketch_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, SKETCH)


def _first_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sketches = batch.column("key").to_numpy(), _sketch_matrix(batch)
        for tree in range(TREES):
            rows, nodes = np.arange(len(keys)), np.full(len(keys), mix(np.uint64([tree + 100]))[0], np.uint64)
            for _ in range(FIRST_LEVELS):
                kept, nodes = _branches(nodes, sketches[rows])
                rows = rows[kept]
            yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), pa.array(keys[rows])], schema=_NODES)


def _next_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows, nodes = _branches(batch.column("node").to_numpy().view(np.uint64), _sketch_matrix(batch))
            yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), pa.array(batch.column("key").to_numpy()[rows])], schema=_NODES)


def _shared_nodes(nodes: DataFrame) -> DataFrame:
    """(node, key, size) of nodes with two documents or more; of small nodes with the same documents,
    one. Large ones all stay, as each branches in its own way. Nodes are summed up before they are
    joined, so a node holding most documents is only ever dealt out as single rows."""
    sums = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("key")).alias("who"), F.sum(F.xxhash64("key") % 1_000_003).alias("too"))
    one = sums.filter("size > 1").groupBy("size", "who", "too", F.when(F.col("size") > NODE, F.col("node"))).agg(F.min("node").alias("node")).select("node", "size")
    return staged(nodes.join(one, "node"), "shared-nodes")


def _candidate_nodes(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, key) of every node small enough to be compared exhaustively, and (node, key, size) of
    those that all branchings left large."""
    shared = _shared_nodes(sketches.select("key", "sketch").mapInArrow(_first_nodes, "node long, key long"))
    small = shared.filter(F.col("size") <= NODE).select("node", "key")
    for _ in range(LEVELS - FIRST_LEVELS):
        large = shared.filter(F.col("size") > NODE)
        if large.isEmpty():
            break
        shared = _shared_nodes(large.select("node", "key").join(sketches.select("key", "sketch"), "key").mapInArrow(_next_nodes, "node long, key long").distinct())
        small = small.union(shared.filter(F.col("size") <= NODE).select("node", "key"))
    return small, _united(shared.filter(F.col("size") > NODE))


def _united(large: DataFrame) -> DataFrame:
    """(node, key, size): nodes with the same smallest document as one, so every two documents that
    shared a node still do. The many nodes of a group of near copies become a few."""
    first = large.groupBy("node").agg(F.min("key").alias("first"))
    members = staged(large.select("node", "key").join(first, "node").select(F.col("first").alias("node"), "key").distinct(), "united-nodes")
    return members.join(members.groupBy("node").agg(F.count(F.lit(1)).alias("size")), "node")


def _parts_with_anchors(large: DataFrame) -> DataFrame:
    """(node, key): large nodes cut into parts, each with the same few documents of its node."""
    parts = F.ceil(F.col("size") / (NODE - ANCHORS))
    part = F.xxhash64("node", F.pmod(F.xxhash64("key", "node"), parts))
    # The anchors are the same few documents in each part of a node: its smallest keys.
    few = large.groupBy("node", "size").agg(*(F.min(F.when(F.pmod(F.xxhash64("key"), F.lit(ANCHORS)) == i, F.col("key"))).alias(f"k{i}") for i in range(ANCHORS)))
    anchors = (
        few.withColumn("p", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select(F.xxhash64("node", "p").alias("node"), F.explode(F.array(*(f"k{i}" for i in range(ANCHORS)))).alias("key"))
        .filter("key IS NOT NULL")
    )
    return large.select(part.alias("node"), "key").union(anchors).distinct()


def _outsiders(large: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, key) of the documents that aren't in the component that most of their node is in."""
    placed = large.join(groups.withColumnRenamed("node", "key"), "key", "left").select("node", "key", F.coalesce("component", "key").alias("component"))
    sizes = placed.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("node").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    return staged(placed.join(main, "node").filter("component <> main").select("node", "key"), "outsiders")


def _outsiders_with_all(large: DataFrame, outsiders: DataFrame) -> DataFrame:
    """(node, key): every block of a node's outsiders together with every part of the node."""
    half = NODE // 2
    sizes = outsiders.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / half).alias("blocks"))
    sizes = sizes.join(large.select("node", F.ceil(F.col("size") / half).alias("parts")).distinct(), "node")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block or part, once for each of the others."""
        placed = rows.select("node", "key").join(sizes, "node").withColumn("own", F.pmod(F.xxhash64("key", "node"), F.col(own)))
        return placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))

    members = dealt(large, "parts", "blocks").select(F.xxhash64("node", "own", "other").alias("node"), "key")
    return members.union(dealt(outsiders, "blocks", "parts").select(F.xxhash64("node", "other", "own").alias("node"), "key")).distinct()


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = Remembered(word_code)
    schema = pa.schema([("key", pa.int64()), ("runs", pa.binary())])
    rows = ((key, run_codes(text, codes).tobytes()) for batch in batches for key, text in zip(batch.column("key").to_pylist(), utf8_values(batch.column("text"))))
    yield from batches_of(rows, schema, 500)


def _reached(n: int, partners: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` items, the first item of its component. ``partners(i, rest)`` tells which of
    the items not reached yet are linked with ``i``, so groups of copies take few comparisons."""
    first, rest = np.arange(n), np.arange(n)
    while len(rest):
        start, rest = rest[0], rest[1:]
        waiting = [start]
        while waiting and len(rest):
            linked = partners(waiting.pop(), rest)
            first[rest[linked]] = start
            waiting.extend(rest[linked].tolist())
            rest = rest[~linked]
    return first


def _likely(percent: int):
    """(group, key): documents of a node to be compared on their full sets. A group holds those that
    likely partners join: sketches that agree about as linked sets' would. Groups with more than
    ``HELD`` runs are dealt into blocks, and each two blocks with likely partners form a group."""
    share = percent / 100
    least = SKETCH * share - MARGIN * (SKETCH * share * (1 - share)) ** 0.5

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        keys, runs = table.column("key").to_numpy(), table.column("n_runs").to_numpy()
        agree = np.zeros((len(keys),) * 2, np.uint8)
        for column in np.ascontiguousarray(_sketch_matrix(table).T):
            agree += column[:, None] == column[None, :]
        likely = agree >= least
        np.fill_diagonal(likely, False)
        paired = np.flatnonzero(likely.any(axis=1))
        cluster = _reached(len(paired), lambda i, rest: likely[paired[i], paired[rest]])
        order = np.argsort(cluster, kind="stable")
        groups = []
        for members in np.split(paired[order], np.flatnonzero(np.diff(cluster[order])) + 1):
            if runs[members].sum() <= HELD:
                groups.append(members)
                continue
            block = np.cumsum(runs[members]) // (HELD // 2)
            blocks = [members[block == b] for b in np.unique(block)]
            for i, one in enumerate(blocks):
                for other in blocks[i:]:
                    between = likely[np.ix_(one, other)]
                    groups.append(np.union1d(one[between.any(axis=1)], other[between.any(axis=0)]))
        groups = [g for g in groups if len(g)]
        if not groups:
            return pa.table({"node": keys[:0], "key": keys[:0]})
        # Equal groups of different nodes get the same name.
        names = [xxhash.xxh3_64_intdigest(keys[g].tobytes()) for g in groups]
        names = np.repeat(np.array(names, np.uint64), [len(g) for g in groups]).view(np.int64)
        return pa.table({"node": names, "key": keys[np.concatenate(groups)]})

    return run


def _linked_to(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component under the link rule."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, runs = np.unique(np.concatenate(sets), return_inverse=True)
    runs, ends = runs.astype(np.int32), np.cumsum(sizes)
    marked = np.zeros(len(runs), bool)
    held = {"rest": np.arange(len(sets)), "runs": runs}

    def partners(i: int, rest: np.ndarray) -> np.ndarray:
        if 2 * len(rest) < len(held["rest"]):  # leave out the runs of sets that are reached by now
            stay = np.zeros(len(sets), bool)
            stay[rest] = True
            held["runs"] = held["runs"][np.repeat(stay[held["rest"]], sizes[held["rest"]])]
            held["rest"] = rest
        own = runs[ends[i] - sizes[i] : ends[i]]
        marked[own] = True
        starts = np.cumsum(sizes[held["rest"]]) - sizes[held["rest"]]
        both = np.add.reduceat(marked[held["runs"]], starts, dtype=np.int64)[np.searchsorted(held["rest"], rest)]
        marked[own] = False
        return 100 * both >= percent * (sizes[i] + sizes[rest] - both)

    return _reached(len(sets), partners)


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        keys = table.column("key").to_numpy()
        first = _linked_to([np.frombuffer(x, np.uint64) for x in table.column("runs").to_pylist()], percent)
        moved = first != np.arange(len(keys))
        return pa.table({"a": keys[moved], "b": keys[first[moved]]})

    return run


def _links(nodes: DataFrame, sketches: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that join the documents of each node as their full sets do."""
    sketched = nodes.join(sketches, "key").select("node", "key", "n_runs", "sketch")
    nodes = staged(sketched.groupBy("node").applyInArrow(lambda t: _likely(percent)(t), "node long, key long").distinct(), "candidates")
    # Broadcast while they are few, the keys would let the plan, and what it costs, change with the input.
    sets = texts.join(nodes.select("key").distinct().hint("merge"), "key").mapInArrow(_full_sets, "key long, runs binary").dropDuplicates(["key"])
    return staged(nodes.join(sets, "key").groupBy("node").applyInArrow(lambda t: _compare(percent)(t.select(["key", "runs"])), "a long, b long"), "near-links")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """(``key``, ``n_shingles``, ``component_id``) for each row: the size of its set and the
    smallest key among the documents it belongs with, itself included."""
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sketches = staged(texts.mapInArrow(_sketches, "key long, n_runs long, same binary, sketch binary"), "sketches")
    alike = staged(sketches.filter("key IS NOT NULL AND n_runs > 0").groupBy("same").agg(F.min("key").alias("first")), "equal-sets")
    ones = staged(sketches.join(alike.withColumnRenamed("same", "_same"), (F.col("key") == F.col("first")) & (F.col("same") == F.col("_same"))).select("key", "n_runs", "sketch").dropDuplicates(["key"]), "distinct-sets")
    small, large = _candidate_nodes(ones)
    links = _links(small.union(_parts_with_anchors(large)), ones, texts, percent)
    groups = connected_components(links)
    outsiders = _outsiders(large, groups)
    if not outsiders.isEmpty():
        groups = connected_components(links.union(_links(_outsiders_with_all(large, outsiders), ones, texts, percent)))
    component = alike.join(groups, F.col("first") == F.col("node"), "left").select("same", F.coalesce("component", "first").alias("component_id"))
    return sketches.join(component, "same", "left").select(
        F.col("key").alias(key), F.col("n_runs").alias("n_shingles"), F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key")).alias("component_id")
    )
