"""Find hard negatives: rows of other labels that score nearly as high as an anchor's positives.

A geometric near-neighbour access tree prunes the search.  Each node deals its
rows to the nearest of several split points and keeps, for every split point,
the range of distances to the rows of each of its children.  What an anchor
looks for is a range of scores, and so a ring of distances around it; a child
whose ranges cannot meet the ring is left out with all below it.  Leaves are
compared in full, so the result is exact.

The split points come from a bounded sample.  Every row is then dealt to its
leaf and stored in blocks of bounded size, and anchors travel in packs to the
leaves that they cannot rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strand.llm.storage import stored

#: Children of a node, sampled rows that a node needs to have children, and rows of a stored block.
FANOUT, SPLIT_ROWS, BLOCK_ROWS = 12, 400, 4_096
#: Anchors that travel together.
PACK_ANCHORS = 1_024


@dataclass
class Node:
    """``points`` deal rows to ``children``; ``near`` and ``far`` bound the distances from each point to each child.

    ``norms`` are the smallest and largest squared lengths of each child's rows.
    A child without children of its own is the number of a leaf.
    """

    number: int
    points: np.ndarray
    children: list[Node | int] = field(default_factory=list)
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    norms: np.ndarray | None = None


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(1)[:, None] + (points**2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def grow_tree(sample: np.ndarray, fanout: int = FANOUT, split_rows: int = SPLIT_ROWS) -> tuple[list[Node], Node | int]:
    """All nodes in the order of their numbers, and the root, which is leaf 0 for a small sample."""
    nodes: list[Node] = []
    leaves = iter(range(len(sample) + 1))

    def grow(rows: np.ndarray) -> Node | int:
        if len(rows) < split_rows:
            return next(leaves)
        points, gap = rows[:1], distances(rows, rows[:1])[:, 0]
        while len(points) < fanout and gap.max() > 0:  # each next point is the furthest from all before it
            points = np.append(points, rows[gap.argmax()][None], 0)
            gap = np.minimum(gap, distances(rows, points[-1:])[:, 0])
        if len(points) < 2:
            return next(leaves)
        node = Node(len(nodes), points)
        nodes.append(node)
        nearest = distances(rows, points).argmin(1)
        node.children = [grow(rows[nearest == child]) for child in range(len(points))]
        return node

    return nodes, grow(sample)


def deal(root: Node | int, rows: np.ndarray, visit=None) -> np.ndarray:
    """The leaf of every row; ``visit(node, rows, distances, children)`` sees each node on the way."""
    leaf = np.zeros(len(rows), np.int32)

    def down(node: Node | int, at: np.ndarray) -> None:
        if isinstance(node, int):
            leaf[at] = node
        elif len(at):
            gaps = distances(rows[at], node.points)
            nearest = gaps.argmin(1)
            if visit:
                visit(node, rows[at], gaps, nearest)
            for child, below in enumerate(node.children):
                down(below, at[nearest == child])

    down(root, np.arange(len(rows)))
    return leaf


def leaves_to_search(root: Node | int, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> dict[int, np.ndarray]:
    """For each leaf, the anchors that may score between ``low`` and ``high`` (one column a range) with a row in it."""
    found: dict[int, np.ndarray] = {}
    norms = (anchors**2).sum(1)

    def down(node: Node | int, at: np.ndarray) -> None:
        if isinstance(node, int):
            found[node] = at
            return
        gaps = distances(anchors[at], node.points)[:, :, None]
        least = np.maximum(np.maximum(gaps - node.far, node.near - gaps).max(1), 0)
        most = (gaps + node.far).min(1)
        # score = (norm of anchor + norm of row - distance squared) / 2; 1 more covers rounding
        inner = norms[at, None, None] + node.norms[0] - 2 * high[at][:, :, None] - 1
        outer = norms[at, None, None] + node.norms[1] - 2 * low[at][:, :, None] + 1
        meets = (least[:, None] ** 2 <= outer) & (most[:, None] ** 2 >= inner) & (low <= high)[at][:, :, None]
        for child, below in enumerate(node.children):
            if (kept := at[meets[:, :, child].any(1)]).size:
                down(below, kept)

    down(root, np.arange(len(anchors)))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, "<i4").reshape(len(column), -1).astype(float)


def _measure(root: Node | int):
    """A function for mapInArrow: distances and lengths that bound the children of each node, for one task's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds: dict[tuple[int, int, int], tuple[float, float]] = {}

        def visit(node: Node, rows: np.ndarray, gaps: np.ndarray, nearest: np.ndarray) -> None:
            values = np.column_stack([gaps, (rows**2).sum(1)])
            for child in np.unique(nearest).tolist():
                part = values[nearest == child]
                for point, (a, b) in enumerate(zip(part.min(0).tolist(), part.max(0).tolist())):
                    near, far = bounds.get((node.number, child, point), (a, b))
                    bounds[node.number, child, point] = min(a, near), max(b, far)

        for batch in batches:
            if batch.num_rows:
                deal(root, _matrix(batch.column(0)), visit)
        rows = [(*key, *value) for key, value in bounds.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["node", "child", "point", "near", "far"])

    return run


def fitted_tree(rows: DataFrame, sample_rows: int, **shape: int) -> Node | int:
    """A tree over ``rows (id, vector)`` whose split points come from about ``sample_rows`` of them and whose ranges hold for all."""
    share = min(1.0, sample_rows / max(rows.count(), 1))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").toArrow()
    nodes, root = grow_tree(_matrix(sample.column(0).combine_chunks()) if sample.num_rows else np.empty((0, 1)), **shape)
    for node in nodes:  # a child without rows meets no ring
        size = len(node.points)
        node.near, node.far, node.norms = np.full((size, size), np.inf), np.full((size, size), -np.inf), np.zeros((2, size))
    columns = "node bigint, child bigint, point bigint, near double, far double"
    measured = rows.select("vector").mapInArrow(_measure(root), columns).groupBy("node", "child", "point")
    for m in measured.agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():  # nodes x children x points
        node = nodes[m.node]
        if m.point == len(node.points):
            node.norms[:, m.child] = m.near, m.far
        else:
            node.near[m.point, m.child], node.far[m.point, m.child] = m.near - 1e-6, m.far + 1e-6
    return root


def leaf_blocks(rows: DataFrame, root: Node | int) -> DataFrame:
    """``rows (id, label, vector)`` by leaf, in blocks of at most ``BLOCK_ROWS`` with ascending ids."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = deal(root, _matrix(batch.column("vector"))) if batch.num_rows else np.zeros(0, np.int32)
            yield batch.append_column("leaf", pa.array(leaf))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = np.asarray(batch.column("leaf"))
            cuts = np.flatnonzero(np.diff(leaf, prepend=-1, append=-1))
            for first, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                for start in range(first, end, BLOCK_ROWS):
                    part = batch.slice(start, min(BLOCK_ROWS, end - start))
                    ids, labels = (np.asarray(part.column(i)).astype("<i8").tobytes() for i in (0, 1))
                    packed = [ids, labels, b"".join(part.column(2).to_pylist())]
                    columns = [pa.array([int(leaf[start])], pa.int32()), *(pa.array([x], pa.binary()) for x in packed)]
                    yield pa.RecordBatch.from_arrays(columns, ["leaf", "ids", "labels", "vectors"])

    leaf_of = rows.select("id", "label", "vector").mapInArrow(assign, "id bigint, label bigint, vector binary, leaf int")
    dealt = leaf_of.repartitionByRange("leaf", F.xxhash64("id")).sortWithinPartitions("leaf", "id")
    return stored(dealt.mapInArrow(pack, "leaf int, ids binary, labels binary, vectors binary"), "leaf-blocks")


def _send_anchors(root: Node | int, own_leaf: bool):
    """A function for mapInArrow: packs of anchors for each leaf that they have to search."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, PACK_ANCHORS):
                batch = whole.slice(start, PACK_ANCHORS)
                keys = [np.asarray(batch.column(i)).astype("<i8") for i in range(3)]
                vectors = _matrix(batch.column(3))
                ranges = [np.array(batch.column(i).to_pylist(), "<f8") for i in (4, 5)]
                if own_leaf:
                    leaf = deal(root, vectors)
                    found = {number: np.flatnonzero(leaf == number) for number in np.unique(leaf).tolist()}
                else:
                    found = leaves_to_search(root, vectors, *ranges)
                for number, at in found.items():
                    packed = [x[at].tobytes() for x in (*keys, vectors.astype("<i4"), *ranges)]
                    columns = [pa.array([number], pa.int32()), *(pa.array([x], pa.binary()) for x in packed)]
                    yield pa.RecordBatch.from_arrays(columns, ["leaf", "anchors", "tags", "own", "sought", "low", "high"])

    return run


def _search(wanted: int, same_label: bool):
    """A function for mapInArrow: the best rows of a block in each range of each anchor of a pack."""

    def best(row: dict[str, bytes]) -> Iterator[tuple[np.ndarray, ...]]:
        ids, labels = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["labels"], "<i8")
        anchors, tags, own = (np.frombuffer(row[name], "<i8") for name in ("anchors", "tags", "own"))
        low, high = (np.frombuffer(row[name], "<f8").reshape(len(anchors), -1) for name in ("low", "high"))
        rows, sought = (np.frombuffer(row[name], "<i4").astype(float) for name in ("vectors", "sought"))
        scores = sought.reshape(len(anchors), -1) @ rows.reshape(len(ids), -1).T
        fits = (own[:, None] == labels) if same_label else (own[:, None] != labels)
        scores[~(fits & (anchors[:, None] != ids))] = -np.inf
        every = np.arange(len(anchors))
        for part in range(low.shape[1]):
            left = np.where((scores >= low[:, part, None]) & (scores <= high[:, part, None]), scores, -np.inf)
            for _ in range(min(wanted, len(ids))):
                at = left.argmax(1)  # of equal scores the first, which has the smallest id
                top = left[every, at]
                if not (found := top > -np.inf).any():
                    break
                left[every, at] = -np.inf
                yield anchors[found], tags[found], np.full(found.sum(), part), ids[at[found]], top[found].astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "leaf"}
                if parts := list(best(row)):
                    columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)]
                    yield pa.RecordBatch.from_arrays(columns, ["anchor", "tag", "part", "id", "score"])

    return run


def best_in_ranges(
    anchors: DataFrame, blocks: DataFrame, root: Node | int, wanted: int, same_label: bool, own_leaf: bool = False
) -> DataFrame:
    """The ``wanted`` best rows, ranked from 1, in each score range of ``anchors (id, tag, label, vector, low, high)``."""
    sent = anchors.select("id", "tag", "label", "vector", "low", "high").mapInArrow(
        _send_anchors(root, own_leaf),
        "leaf int, anchors binary, tags binary, own binary, sought binary, low binary, high binary",
    )
    found = sent.join(blocks, "leaf").mapInArrow(
        _search(wanted, same_label), "anchor bigint, tag bigint, part bigint, id bigint, score bigint"
    )
    order = Window.partitionBy("anchor", "tag", "part").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
    sample_rows: int = 20_000,
    **shape: int,
) -> DataFrame:
    """Hard negatives from ``vectors (vec_id, embedding, label)`` for the rows where ``is_anchor`` holds.

    Components are multiplied by ``scale`` and rounded down, and a score is the
    inner product of two such vectors.  Higher scores come first, then smaller
    ids.  An anchor's positives are its first rows of the same label; for each
    of them, its negatives are the first rows of other labels that score between
    ``least_percent`` and ``most_percent`` of what the positive does.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id or label, a null
    vector or a null or non-finite component take no part.  Equal rows count
    once, a row is no partner of another one with its id, and short vectors are
    filled up with zeros.  Other columns are ignored.  An empty table gives no
    rows.  Scores are exact while squared lengths stay below 2**53.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    size = usable.agg(F.max(F.size("embedding"))).first()[0] or 1

    def integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch.column(3):
                row = np.zeros(size, "<i4")
                values = np.array(vector.as_py(), float)
                row[: len(values)] = np.floor(scale * values)
                packed.append(row.tobytes())
            columns = [*batch.columns[:3], pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "anchor", "vector"])

    chosen = usable.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    rows = chosen.mapInArrow(integers, "id bigint, label bigint, anchor boolean, vector binary").distinct()
    rows = stored(rows.withColumn("tag", F.xxhash64("label", "vector")), "integer-vectors")
    root = fitted_tree(rows, sample_rows, **shape)
    blocks = leaf_blocks(rows, root)

    anchors = rows.where("anchor").drop("anchor")
    anywhere = F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf")))
    near = best_in_ranges(anchors.withColumns(dict(zip(("low", "high"), anywhere))), blocks, root, positives, True, own_leaf=True)
    # the worst of enough rows in the anchor's own leaf bounds what better ones score
    reached = near.where(F.col("rank") == positives).select(F.col("anchor").alias("id"), "tag", "score")
    bound = F.array(F.coalesce(F.col("score").cast("double"), F.lit(float("-inf"))))
    bounded = anchors.join(reached, ["id", "tag"], "left").withColumns({"low": bound, "high": anywhere[1]})
    found = stored(best_in_ranges(bounded, blocks, root, positives, True), "positives")

    ranges = found.groupBy(F.col("anchor").alias("id"), "tag").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))

    def limits(percent: int, rounded) -> Column:
        none = float("inf") if rounded is F.ceil else float("-inf")  # a range that nothing is in
        score = lambda rank: F.col("scores")[rank].cast("decimal(38,0)") * percent / 100
        return F.array(*(F.coalesce(rounded(score(rank)).cast("double"), F.lit(none)) for rank in range(1, positives + 1)))

    ringed = anchors.join(ranges, ["id", "tag"]).withColumns({"low": limits(least_percent, F.ceil), "high": limits(most_percent, F.floor)})
    hard = best_in_ranges(ringed, blocks, root, negatives, False).select(
        "anchor", "tag", (F.col("part") + 1).alias("positive_rank"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    known = found.select("anchor", "tag", F.col("rank").alias("positive_rank"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(known, ["anchor", "tag", "positive_rank"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
