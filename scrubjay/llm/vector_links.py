"""All pairs of vectors above a cosine limit, by dual traversal of cover trees.

Vectors of length one are points, and a cosine limit is a distance limit.  A cover tree
holds points in nested levels: a node's children are points of its own that cover it with
balls of at most half its radius.  Two trees are compared from their roots down.  A pair of
nodes whose balls lie too far apart is dropped with all that is below it; where the balls
lie wholly within the limit, all pairs below are links and are counted without a look at
them.  Only what is left at the bottom is compared, by exact cosines.

Vectors are dealt to blocks by the nearest of a few centres, and each block gets one tree.
Blocks that can hold links meet in a task for each pair.  So a block is sent as often
as there are others within its reach: few if the vectors form clusters, all if they don't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField, StructType

from scrubjay.llm.common import settled
from scrubjay.llm.components import components

LIMIT = 0.9
#: Vectors of a block.  A task holds the trees of two blocks.
BLOCK_VECTORS = 8192
#: Centres that deal vectors to blocks, and vectors from which they are chosen.
MOST_CENTRES, SAMPLED_VECTORS = 256, 4096
#: Nodes with no more vectors have no children.
LEAF_VECTORS = 24
#: Rows of a distance matrix computed at once.
STRIP = 512
#: Room for rounding in distances between points.
SLACK = 1e-6


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between the rows of ``a`` and of ``b``, all of length one."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover(points: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Groups of row numbers, each within ``radius`` of its first; the firsts lie farther apart."""
    left = np.arange(len(points))
    while len(left):
        heads = points[left[:STRIP]]
        apart, taken = distances(heads, heads) > radius, []
        for i in range(len(heads)):
            if apart[i, taken].all():
                taken.append(i)
        gap = distances(points[left], heads[taken])
        gap[taken, np.arange(len(taken))] = -1
        nearest, near = gap.argmin(1), gap.min(1) <= radius
        order = np.argsort(np.where(near, nearest, len(taken)), kind="stable")
        sizes = np.bincount(nearest[near], minlength=len(taken))
        for i, group in enumerate(np.split(left[order], np.cumsum(sizes))[:-1]):
            yield np.append(left[taken[i]], group[group != left[taken[i]]])
        left = left[~near]


class CoverTree:
    """Vectors in an order in which every node is a range, led by its centre.

    ``nodes`` has a row for each node: start, end, first child, one past the last child (0 for
    leaves); ``radius`` is how far a node's points lie from its centre.  ``copies`` says how
    many equal vectors each one stands for.
    """

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, nodes: np.ndarray | None = None,
                 radius: np.ndarray | None = None):
        self.ids, self.copies, self.vectors, self.nodes, self.radius = ids, copies, vectors, nodes, radius
        # Powers of two keep very long and very short vectors in range, and change no cosine.
        exact = vectors.astype(float)
        self.exact = np.ldexp(exact, -np.frexp(np.abs(exact).max(1))[1][:, None])
        self.length = np.sqrt((self.exact ** 2).sum(1))
        self.points = self.exact / self.length[:, None]
        self.total = np.append(0, np.cumsum(copies))

    def built(self) -> CoverTree:
        """The same vectors with their nodes."""
        points, order = self.points, np.arange(len(self.ids))
        nodes, radii, scales = [[0, len(order), 0, 0]], [], [2.0]
        for at, (start, end, *_) in enumerate(nodes):
            own = order[start:end].copy()
            radii.append(float(distances(points[own[:1]], points[own]).max()) if end - start > 1 else 0.0)
            # Levels that would hold the centre alone are passed over.
            scale = min(scales[at], radii[at]) / 2
            if end - start > LEAF_VECTORS and scale > SLACK:
                groups = list(cover(points[own], scale))
                order[start:end] = own[np.concatenate(groups)]
                nodes[at][2:] = len(nodes), len(nodes) + len(groups)
                for group in groups:
                    nodes.append([start, start + len(group), 0, 0])
                    scales.append(scale)
                    start += len(group)
        return CoverTree(self.ids[order], self.copies[order], self.vectors[order], np.array(nodes), np.array(radii))

    def children(self, node: int) -> np.ndarray:
        """A node's children, or a leaf itself."""
        first, last = self.nodes[node, 2:]
        return np.arange(first, last) if last else np.array([node])

    def heads(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.nodes[nodes, 0]]

    def size(self, nodes: np.ndarray) -> np.ndarray:
        """How many vectors lie below each node, copies included."""
        return self.total[self.nodes[nodes, 1]] - self.total[self.nodes[nodes, 0]]


class Meeting:
    """Dual traversal of two trees, or of a tree with itself.

    ``links`` counts the partners of each vector of both (a vector is its own partner), and
    ``home`` has one number for all vectors that links connect."""

    def __init__(self, a: CoverTree, b: CoverTree, limit: float):
        self.a, self.b, self.limit, self.reach = a, b, limit, float(np.sqrt(2 - 2 * limit))
        self.shift = 0 if a is b else len(a.ids)
        self.ids = a.ids if a is b else np.append(a.ids, b.ids)
        self.links, self.home = np.zeros(len(self.ids), np.int64), np.arange(len(self.ids))
        # Links of whole nodes: changes at their first place and after their last one.
        self.change = np.zeros(len(self.ids) + 1, np.int64)
        todo = [(0, 0)]
        while todo:
            todo += self.meet(*todo.pop())
        self.links += np.cumsum(self.change)[:-1]

    def connect(self, places: np.ndarray) -> None:
        homes = np.unique(self.home[places])
        if len(homes) > 1:
            to = np.arange(len(self.home))
            to[homes] = homes[0]
            self.home = to[self.home]

    def meet(self, one: int, two: int) -> Iterator[tuple[int, int]]:
        """Settles what the children of two nodes allow; returns the pairs to look at more closely."""
        a, b, same = self.a, self.b, self.a is self.b and one == two
        left, right = a.children(one), b.children(two)
        if left[0] == one and right[0] == two and not (a.nodes[one, 3] or b.nodes[two, 3]):
            self.compare(a.nodes[one, :2], b.nodes[two, :2], same)
            return
        heads = b.heads(right)
        for first in range(0, len(left), STRIP):
            rows = left[first:first + STRIP]
            gap, reach = distances(a.heads(rows), heads), a.radius[rows, None] + b.radius[right]
            near = gap <= self.reach + reach + SLACK
            if same:
                # Every pair once; a node with itself lies within its own diameter.
                gap[rows[:, None] == right] = 0
                near &= rows[:, None] < right
                near |= rows[:, None] == right
            whole = near & (gap + reach <= self.reach - SLACK)
            some = whole.any(1)
            if some.any():
                self.take(rows[some], right, whole[some])
            i, j = np.nonzero(near & ~whole)
            yield from zip(rows[i].tolist(), right[j].tolist())

    def take(self, rows: np.ndarray, right: np.ndarray, whole: np.ndarray) -> None:
        """Links all vectors below each of ``rows`` with all below the nodes of ``right`` marked in ``whole``."""
        a, b = self.a, self.b
        back = whole & (rows[:, None] != right) if a is b else whole
        for nodes, shift, partners in ((a.nodes[rows], 0, whole @ b.size(right)),
                                       (b.nodes[right], self.shift, a.size(rows) @ back)):
            np.add.at(self.change, nodes[:, 0] + shift, partners)
            np.subtract.at(self.change, nodes[:, 1] + shift, partners)
        for (start, end), partners in zip(a.nodes[rows, :2], whole):
            met = [np.arange(*r) + self.shift for r in b.nodes[right[partners], :2]]
            self.connect(np.concatenate([np.arange(start, end), *met]))

    def compare(self, one: np.ndarray, two: np.ndarray, same: bool) -> None:
        """Exact cosines between two ranges of vectors."""
        a, b, (low, high) = self.a, self.b, two
        for first in range(*one, STRIP):
            rows = np.arange(first, min(first + STRIP, one[1]))
            linked = a.exact[rows] @ b.exact[low:high].T / (a.length[rows, None] * b.length[low:high]) >= self.limit
            if same:
                linked |= rows[:, None] == np.arange(low, high)
            else:
                self.links[low + self.shift:high + self.shift] += a.copies[rows] @ linked
            self.links[rows] += linked @ b.copies[low:high]
            for row, partners in zip(rows, linked):
                if partners.any():
                    self.connect(np.append(np.flatnonzero(partners) + low + self.shift, row))


def _far_apart(points: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the points, each the farthest from those before it."""
    chosen, gap = [0], distances(points, points[:1])[:, 0]
    while len(chosen) < min(n, len(points)):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _tree(rows: pd.DataFrame, width: int) -> CoverTree:
    """The rows (node, copies, vector) without nodes yet; shorter vectors end in zeros."""
    return CoverTree(rows["node"].to_numpy(), rows["copies"].to_numpy(),
                     np.stack([np.pad(v, (0, width - len(v))) for v in rows["vector"]]))


def _block_trees(vectors: DataFrame, centres: np.ndarray, width: int) -> DataFrame:
    """cell, part, reach and packed tree of every block of ``vectors`` (node, copies, vector).

    A cell holds the vectors nearest to one centre, ``reach`` is the largest distance from it.
    Large cells have several parts, chosen by hash."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                gap = distances(_tree(batch, width).points, centres)
                yield batch.assign(cell=gap.argmin(1), gap=gap.min(1))

    schema = StructType([*vectors.schema, StructField("cell", IntegerType()), StructField("gap", DoubleType())])
    dealt = settled(vectors.mapInPandas(deal, schema))
    parts = dealt.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("parts"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        tree = _tree(rows, width).built()
        packed = {name: [getattr(tree, name).tobytes()] for name in ("ids", "copies", "vectors", "nodes", "radius")}
        return pd.DataFrame({"cell": rows["cell"][:1], "part": rows["part"][:1], "reach": [rows["gap"].max()], **packed})

    return settled(dealt.join(F.broadcast(parts), "cell")
                   .withColumn("part", F.pmod(F.xxhash64("node", F.lit(3)), F.col("parts")).cast("int"))
                   .groupBy("cell", "part").applyInPandas(build, "cell int, part int, reach double, ids binary, copies binary, "
                                                          "vectors binary, nodes binary, radius binary"))


def _meetings(trees: DataFrame, centres: np.ndarray, limit: float) -> DataFrame:
    """cell, part, low and high: every block, for each meeting of two blocks (or of one with itself) that it is in."""
    cells = trees.groupBy("cell").agg(F.max("reach"), F.count("*")).collect()
    reach = np.sqrt(2 - 2 * limit) + SLACK
    near = [(a, b, n, m) for a, r, n in cells for b, q, m in cells
            if a <= b and distances(centres[a:a + 1], centres[b:b + 1])[0, 0] <= r + q + reach]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    pairs = (trees.sparkSession.createDataFrame(near, "a int, b int, n int, m int")
             .withColumn("i", every("n")).withColumn("j", every("m")).filter("a < b or i <= j"))
    pairs = pairs.select(F.struct(F.col("a").alias("cell"), F.col("i").alias("part")).alias("low"),
                         F.struct(F.col("b").alias("cell"), F.col("j").alias("part")).alias("high"))
    return pairs.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("x")).select("x.*", "low", "high")


def linked(vectors: DataFrame, limit: float = LIMIT) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors`` (vec_id, embedding).

    Rows are linked if their cosine, in double precision, is at least ``limit`` (above 0).
    ``n_links`` counts the other rows linked with a row; a component's id is the smallest vec_id
    that links lead to, and the row of that id is kept.  Vectors that are null, empty or zero,
    or hold null, NaN or infinity, are linked with nothing.  A shorter vector is compared as if
    it ended in zeros.  Rows of one vec_id are separate vectors.  Rows without an id count as
    links of others; their component is null if it has no id at all, and they are kept then.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    keys = [F.xxhash64("vector", F.lit(i)).alias(f"key{i}") for i in (1, 2)]
    classes = settled(rows.filter(_usable(F.col("vector"))).groupBy("vector").agg(F.count("*").alias("copies"))
                      .select(F.monotonically_increasing_id().alias("node"), "copies", "vector"))
    n, width = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    sample = classes.orderBy(F.xxhash64("node")).limit(SAMPLED_VECTORS).toPandas()
    centres = _far_apart(_tree(sample, width).points, min(MOST_CENTRES, -(-n // (2 * BLOCK_VECTORS))))
    trees = _block_trees(classes, centres, width)
    kind = np.float32 if classes.schema["vector"].dataType == ArrayType(FloatType()) else float

    def meet(blocks: pd.DataFrame) -> pd.DataFrame:
        sides = [CoverTree(np.frombuffer(r.ids, np.int64), np.frombuffer(r.copies, np.int64),
                           np.frombuffer(r.vectors, kind).reshape(-1, width), np.frombuffer(r.nodes, np.int64).reshape(-1, 4),
                           np.frombuffer(r.radius)) for r in blocks.itertuples()]
        met = Meeting(sides[0], sides[-1], limit)
        found = pd.DataFrame({"node": met.ids, "links": met.links, "home": met.ids[met.home]})
        return found[found["links"] > 0]

    met = settled(trees.drop("reach").join(_meetings(trees, centres, limit), ["cell", "part"])
                  .groupBy("low", "high").applyInPandas(meet, "node long, links long, home long"))
    groups = components(met.select(F.col("node").alias("a"), F.col("home").alias("b")))
    counts = met.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    told = classes.select("node", *keys).join(counts, "node").join(groups, "node", "left").select(
        "key1", "key2", "n_links", F.coalesce("component", "node").alias("component"))
    placed = settled(rows.select("vec_id", F.when(_usable(F.col("vector")), F.col("vector")).alias("vector"))
                     .select("vec_id", *[F.when(F.col("vector").isNotNull(), k).alias(f"key{i}") for i, k in enumerate(keys, 1)])
                     .join(told, ["key1", "key2"], "left").select("vec_id", "n_links", "component"))
    least = placed.filter("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    return placed.join(least, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("least", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("least", "vec_id"), F.col("least").isNull()).alias("kept"))


def embedding_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each embedding belongs to, and which one to keep."""
    return linked(spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet"))
