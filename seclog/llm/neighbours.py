"""Nearest vectors by inner product, found through low-dimensional projections.

Vectors are projected to a few dimensions with normally distributed weights.
The projected squared distance, divided by the true one, then follows a
chi-square distribution, whatever the vectors are.  A kd-tree over the
projections yields a query's projected neighbours nearest first; each is
compared in full, until the test says that a vector nearer than the worst
answer so far would almost surely have turned up already.

The top of that tree cuts the table into cells, each searched in tasks of
bounded size.  A query first goes to the few cells nearest to it.  The worst
answer found there then goes through the same test for all other cells, and
only those that fail it are read.

Largest inner product becomes smallest distance by one more coordinate that
gives all vectors of a cell the same length, and by stretching the query to it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seclog.session import shared_dir

PROJECTED = 6
LEAF = 64
LEAVES_AT_ONCE = 16
CONFIDENCE = 0.97
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 16_384
# Bounds what routing a query takes; cells beyond BLOCK_VECTORS are searched in parts.
MAX_CELLS = 4_096
# Vectors that the borders of cells are fitted on.
SAMPLED = 65_536
FIRST_CELLS = 4
SEED = 7


def chi_square_cdf(x: np.ndarray, freedom: int) -> np.ndarray:
    """Closed form for an even number of degrees of freedom."""
    half = np.asarray(x, dtype=float) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))


def projection(width: int) -> np.ndarray:
    """Weights of the length coordinate, then of each coordinate of a vector."""
    return np.random.default_rng(SEED).standard_normal((width + 1, PROJECTED))


def gaps_to(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared projected distance from a point to each box."""
    gaps = np.maximum(np.maximum(low - at, at - high), 0)
    return np.einsum("ij,ij->i", gaps, gaps)


def nothing_nearer(gaps: np.ndarray, reach: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Whether boxes this far away almost surely hold no product above ``score``.

    ``reach`` is the squared length of their vectors and of the query.
    """
    worst = 2 * (reach - score)
    # A hundred times the distance is as certain as any more.
    ratio = np.minimum(gaps, 1e4 * np.maximum(worst, 0)) / np.where(worst > 0, worst, 1)
    return (worst <= 0) | (chi_square_cdf(ratio, PROJECTED) >= CONFIDENCE)


class ProjectedTree:
    """A kd-tree over the projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.reach = squares.max(initial=0.0)
        level = np.sqrt(np.maximum(self.reach - squares, 0))
        self.weights = projection(vectors.shape[1])
        points = np.column_stack([level, vectors]) @ self.weights
        self.leaves: list[np.ndarray] = []
        parts = [np.arange(len(vectors))]
        while parts:
            rows = parts.pop()
            if len(rows) <= LEAF:
                self.leaves.append(rows)
                continue
            axis = np.ptp(points[rows], axis=0).argmax()
            half = np.argpartition(points[rows, axis], len(rows) // 2)
            parts += [rows[half[: len(rows) // 2]], rows[half[len(rows) // 2 :]]]
        self.low = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in self.leaves])

    def nearest(self, query: np.ndarray, k: int, floor: float = -math.inf) -> tuple[np.ndarray, np.ndarray]:
        """Places and inner products of the k nearest vectors, best first.

        Products below ``floor`` are of no use and left out.
        """
        stretch = math.sqrt(self.reach / (query @ query))
        gaps = gaps_to(stretch * query @ self.weights[1:], self.low, self.high)
        order = np.argsort(gaps)
        rows, scores = np.empty(0, dtype=np.int64), np.empty(0)
        for start in range(0, len(order), LEAVES_AT_ONCE):
            if len(rows) == k:
                floor = max(floor, scores[-1])
            if nothing_nearer(gaps[order[start]], self.reach, stretch * floor):
                break
            new = np.concatenate([self.leaves[i] for i in order[start : start + LEAVES_AT_ONCE]])
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            best = np.argsort(-scores, kind="stable")[:k]
            rows, scores = rows[best], scores[best]
        return rows[scores >= floor], scores[scores >= floor]


def _usable(vector: Column) -> Column:
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), dtype=float).reshape(len(vectors), -1)


def _kind(rows: DataFrame) -> str:
    return rows.schema["vector"].dataType.simpleString()


def places(vectors: pa.Array) -> np.ndarray:
    """Each vector's projections and, last, its length."""
    widths = np.asarray(pc.list_value_length(vectors))
    found = np.empty((len(vectors), PROJECTED + 1))
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        matrix = _matrix(vectors.take(pa.array(rows)))
        found[rows] = np.column_stack([matrix @ projection(width)[1:], np.linalg.norm(matrix, axis=1)])
    return found


class Borders:
    """The top of the kd-tree: halves a sample ``depth`` times."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.axis, self.cut = np.zeros(2**depth - 1, dtype=int), np.zeros(2**depth - 1)
        parts = {0: sample}
        for node in range(2**depth - 1):
            part = parts.pop(node)
            if len(part):
                self.axis[node] = np.ptp(part, axis=0).argmax()
                self.cut[node] = np.median(part[:, self.axis[node]])
            above = part[:, self.axis[node]] > self.cut[node]
            parts |= {2 * node + 1: part[~above], 2 * node + 2: part[above]}

    def cells(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), dtype=int)
        for _ in range(self.depth):
            above = points[np.arange(len(points)), self.axis[node]] > self.cut[node]
            node = 2 * node + 1 + above
        return node - len(self.axis)


class CellMap:
    """Where each filled cell lies in projection."""

    def __init__(self, cells: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.cells = cells
        self.reach = high[:, -1] ** 2
        # The length coordinate of a cell's vectors is between 0 and this.
        level = np.sqrt(np.maximum(self.reach - low[:, -1] ** 2, 0))[:, None] * projection(0)
        self.low = low[:, :-1] + np.minimum(level, 0)
        self.high = high[:, :-1] + np.maximum(level, 0)

    def route(self, place: np.ndarray, floor: float | None) -> np.ndarray:
        """The first cells to search or, given the worst answer found in them,
        all others that may hold a better one."""
        stretch = np.sqrt(self.reach) / place[-1]
        gaps = gaps_to(stretch[:, None] * place[:-1], self.low, self.high)
        order = np.argsort(gaps / self.reach, kind="stable")
        if floor is None:
            return self.cells[order[:FIRST_CELLS]]
        others = order[FIRST_CELLS:]
        return self.cells[others[~nothing_nearer(gaps[others], self.reach[others], stretch[others] * floor)]]


def search_block(base: pa.Table, asking: pa.Table, k: int) -> pa.Table:
    """The k nearest of ``base`` (ids, vector) for each row of ``asking``."""
    query_ids, scores, ids = [], [], []
    if base.num_rows and asking.num_rows:
        tree, ids_at = ProjectedTree(_matrix(base["vector"])), base["ids"].to_pylist()
        asked = zip(asking["vec_id"].to_pylist(), asking["floor"].to_pylist(), _matrix(asking["vector"]))
        for query_id, floor, query in asked:
            found, products = tree.nearest(query, k, floor)
            query_ids += [query_id] * len(found)
            scores += products.tolist()
            ids += [ids_at[i] for i in found]
    columns = [pa.array(query_ids, pa.int64()), pa.array(scores, pa.float64()), pa.array(ids, pa.list_(pa.int64()))]
    return pa.table(columns, ["query_id", "score", "ids"])


def _best(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def into_cells(distinct: DataFrame) -> tuple[DataFrame, CellMap]:
    """Add ``cell`` and ``part`` to every vector, and tell where the cells lie."""
    n = distinct.count()
    depth = math.ceil(math.log2(min(max(n / BLOCK_VECTORS, 1), MAX_CELLS)))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"place": places(batch["vector"]).tolist()})

    sample = []
    if depth:
        some = distinct.select("vector").sample(min(1.0, SAMPLED / n), seed=SEED).limit(SAMPLED)
        sample = [r.place for r in some.mapInArrow(project, "place array<double>").collect()]
    borders = Borders(np.array(sample).reshape(-1, PROJECTED + 1), depth)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places(batch["vector"])
            batch = batch.append_column("place", pa.array(found.tolist(), pa.list_(pa.float64())))
            yield batch.append_column("cell", pa.array(borders.cells(found), pa.int32()))

    schema = f"key bigint, vector {_kind(distinct)}, ids array<bigint>, place array<double>, cell int"
    placed = distinct.mapInArrow(assign, schema).checkpoint()
    axes = [F.col("place")[i] for i in range(PROJECTED + 1)]
    box = [F.array(*map(F.min, axes)).alias("low"), F.array(*map(F.max, axes)).alias("high")]
    parts = F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("parts")
    # At most MAX_CELLS rows.
    cells = placed.groupBy("cell").agg(parts, *box).checkpoint()
    known = cells.collect()
    corners = [np.array([r[side] for r in known]).reshape(-1, PROJECTED + 1) for side in ("low", "high")]
    part = F.pmod("key", "parts").cast("int").alias("part")
    indexed = placed.join(F.broadcast(cells.select("cell", "parts")), "cell")
    indexed = indexed.select("ids", "vector", "cell", part, "parts")
    return indexed, CellMap(np.array([r.cell for r in known], dtype=int), *corners)


def routed(queries: DataFrame, cell_map: CellMap) -> DataFrame:
    """Add the cells to search for each query (vec_id, vector, floor)."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = zip(places(batch["vector"]), batch["floor"].to_pylist())
            cells = [cell_map.route(place, floor).tolist() for place, floor in asked]
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    return queries.mapInArrow(route, f"vec_id bigint, vector {_kind(queries)}, floor double, cells array<int>")


def _search(indexed: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, vec_id and score of each query's nearest in every cell it goes to."""
    floor = F.coalesce("floor", F.lit(-math.inf)).alias("floor")
    asked = queries.select("vec_id", "vector", floor, F.explode("cells").alias("cell"))
    # Many queries may want one cell: they are dealt to several copies of it.
    # A tree is built again for each copy, which is little beside its queries.
    copies = F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("copies")
    asked_cells = F.broadcast(asked.groupBy("cell").agg(copies))
    all_copies = F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1)).alias("copy")
    all_parts = F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)).alias("part")
    width = F.size("vector").alias("width")
    base = indexed.join(asked_cells, "cell").select("cell", "part", "ids", "vector", width, all_copies)
    copy = F.pmod(F.xxhash64("vec_id"), "copies").cast("int").alias("copy")
    parts = F.broadcast(indexed.groupBy("cell").agg(F.first("parts").alias("parts")))
    asked = asked.join(asked_cells, "cell").join(parts, "cell")
    asked = asked.select("cell", "vec_id", "vector", "floor", width, copy, all_parts)

    def search(base: pa.Table, asking: pa.Table) -> pa.Table:
        # One more than asked for, as the query's own vector is among them.
        return search_block(base, asking, k + 1)

    keys = ["width", "cell", "part", "copy"]
    found = (
        base.groupBy(*keys)
        .cogroup(asked.groupBy(*keys))
        .applyInArrow(search, "query_id bigint, score double, ids array<bigint>")
    )
    return found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """query_id, rank, vec_id and score: for every query row its k nearest
    other rows by inner product, nearest first, ties to the smaller id.

    Equal vectors are indexed once with their k + 1 smallest ids, which is all
    any answer can use.  Vectors that are null, zero or hold a null or
    non-finite value, and rows without an id, take no part.  Vectors are only
    compared with those of their own length; of rows that repeat an id the
    smallest vector counts.  An empty table has no answers.
    """
    shared_dir(vectors.sparkSession)
    vector = F.col(vector_col)
    rows = (
        vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), vector.alias("vector"), is_query.alias("asks"))
        .where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks"))
        .withColumn("key", F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")))
        .checkpoint()
    )
    place = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    distinct = (
        rows.select("key", "vec_id", "vector", place.alias("place"))
        .where(F.col("place") <= k + 1)
        .groupBy("key")
        .agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .select(F.col("key.a").alias("key"), "vector", "ids")
        .checkpoint()
    )
    indexed, cell_map = into_cells(distinct)
    queries = rows.where("asks").select("vec_id", "vector")
    nearby = routed(queries.withColumn("floor", F.lit(None).cast("double")), cell_map).checkpoint()
    first = _best(_search(indexed, nearby, k), k).checkpoint()
    if len(cell_map.cells) <= FIRST_CELLS:
        return first
    # Without k answers yet, any other cell may hold one.
    worst = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    asked = queries.join(worst, "vec_id", "left").fillna(-math.inf, "floor").select("vec_id", "vector", "floor")
    others = _search(indexed, routed(asked, cell_map).checkpoint(), k)
    return _best(first.drop("rank").unionByName(others), k)
