"""Exact search for the highest inner products through a metric tree (M-tree).

Inner products become distances when every vector gets one more component that
brings all vectors to the same length: the nearest vectors to a query, whose own
extra component is zero, are then those with the highest products.

The tree has three levels. Routing vectors head the regions of the root; a region
is cut into pages, each with a centre, a radius that covers its vectors, and its
centre's distance from the routing vector; a page keeps each vector's distance
from the centre. A query visits the pages in order of their smallest possible
distance and stops when that exceeds its k-th best. By the triangle inequality,
the stored distances rule out pages and vectors before any distance to them is
computed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.llm.batches import map_slices, send_package
from tradescope.session import materialize

# Vectors from which routing vectors are chosen and first bounds are found; rows of a page; queries sent at once.
SAMPLE, ROUTES, PAGE_ROWS, QUERIES_AT_ONCE = 2000, 48, 256, 4096
# Squared lengths must stay below this, so that every product fits in 64 bits.
LARGEST_SQUARE = float(1 << 62)
PAGE_SCHEMA = ("route int, centre binary, radius double, from_route double, vec_ids binary, vectors binary, "
               "from_centre binary")


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, the components as floor(scale * x), of all usable vectors.

    Vectors that are missing or hold a missing or non-finite component take no part, nor do
    those so long that a product with them needs more than 64 bits.
    """
    return (vectors.selectExpr("CAST(vec_id AS BIGINT) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS x")
            .where(f"""vec_id IS NOT NULL AND x IS NOT NULL AND forall(x, c -> c IS NOT NULL)
                   AND aggregate(x, 0D, (s, c) -> s + pow(abs({scale}D * c) + 1, 2)) < {LARGEST_SQUARE}D""")
            .selectExpr("vec_id", f"transform(x, c -> CAST(floor({scale} * c) AS BIGINT)) AS v"))


def _matrix(column, width: int) -> np.ndarray:
    """Vectors as rows, the shorter ones ending in zeros."""
    rows = column.to_pylist()
    if all(len(row) == width for row in rows):
        return np.array(rows, np.int64).reshape(len(rows), width)
    return np.array([row + [0] * (width - len(row)) for row in rows], np.int64).reshape(len(rows), width)


@dataclass
class Space:
    """The routing vectors, and the common length that the extra component gives."""

    width: int
    square: float
    routes: np.ndarray

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with their extra component."""
        points = vectors.astype(np.float64)
        return np.column_stack([points, np.sqrt(np.maximum(self.square - (points ** 2).sum(axis=1), 0))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1)[None] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _spread(points: np.ndarray, count: int) -> np.ndarray:
    """Points far from each other, each the farthest from those before."""
    chosen = [0]
    nearest = _distances(points, points[:1])[:, 0]
    while len(chosen) < min(count, len(points)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def build_pages(vectors: DataFrame, space: Space) -> DataFrame:
    """The tree's pages. Rows are ordered by region and distance, so that a crowded region spreads over many tasks."""
    sent = vectors.sparkSession.sparkContext.broadcast(space)

    def route(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = _matrix(batch.column("v"), sent.value.width)
        away = _distances(sent.value.lifted(rows), sent.value.routes)
        nearest = away.argmin(axis=1)
        packed = pa.array([row.tobytes() for row in rows.astype(np.int32)], pa.binary())
        return pa.record_batch([batch.column("vec_id"), pa.array(nearest, pa.int32()),
                                pa.array(away[np.arange(len(rows)), nearest]), packed], ["vec_id", "route", "away", "v"])

    def page(batch: pa.RecordBatch) -> pa.RecordBatch:
        routes = np.asarray(batch.column("route"))
        found = []
        for number in np.unique(routes):
            mine = batch.filter(pa.array(routes == number))
            raw = b"".join(mine.column("v").to_pylist())
            points = sent.value.lifted(np.frombuffer(raw, np.int32).reshape(mine.num_rows, sent.value.width))
            centre = points[_distances(points, points.mean(axis=0)[None]).argmin()][None]
            apart = _distances(points, centre)[:, 0]
            found.append({"route": int(number), "centre": centre.tobytes(), "radius": float(apart.max()),
                          "from_route": float(_distances(centre, sent.value.routes[number][None])[0, 0]),
                          "vec_ids": np.asarray(mine.column("vec_id"), np.int64).tobytes(), "vectors": raw,
                          "from_centre": apart.tobytes()})
        return pa.RecordBatch.from_pylist(found, schema=pa.schema(
            [("route", pa.int32()), ("centre", pa.binary()), ("radius", pa.float64()), ("from_route", pa.float64()),
             ("vec_ids", pa.binary()), ("vectors", pa.binary()), ("from_centre", pa.binary())]))

    routed = map_slices(vectors, route, "vec_id long, route int, away double, v binary")
    order = ["route", "away", "vec_id"]
    return materialize(map_slices(routed.repartitionByRange(*order).sortWithinPartitions(*order), page, PAGE_SCHEMA,
                                  PAGE_ROWS))


class Search:
    """The best ``k`` vectors so far of each query of a block, and the search that improves them."""

    def __init__(self, space: Space, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        self.space, self.ids, self.queries, self.k = space, ids, queries, k
        # A score that k vectors are known to reach, and what has been found.
        self.least = least
        self.best: list[list[tuple[int, int]]] = [[] for _ in ids]
        self.points = np.column_stack([queries.astype(np.float64), np.zeros(len(queries))])
        self.to_routes = _distances(self.points, space.routes)
        self.base = (self.points ** 2).sum(axis=1) + space.square

    def reach(self) -> np.ndarray:
        """The distance beyond which no vector can be among the best, with room for rounding."""
        return np.sqrt(np.maximum(self.base - 2 * self.least, 0)) * (1 + 1e-9) + 1e-3 + np.sqrt(1e-14 * self.space.square)

    def visit(self, pages: list[dict]) -> None:
        """Search some pages, each query taking them in order of their smallest possible distance."""
        reach = self.reach()
        nearest = np.full((len(self.ids), len(pages)), np.inf)
        to_centre = np.full_like(nearest, np.inf)
        for number, page in enumerate(pages):
            near = np.abs(self.to_routes[:, page["route"]] - page["from_route"]) - page["radius"] <= reach
            centre = np.frombuffer(page["centre"])[None]
            to_centre[near, number] = _distances(self.points[near], centre)[:, 0]
            nearest[near, number] = to_centre[near, number] - page["radius"]
        order = nearest.argsort(axis=1)
        for turn in range(len(pages)):
            number = order[:, turn]
            open_ = np.flatnonzero(nearest[np.arange(len(number)), number] <= self.reach())
            if not len(open_):
                break
            for page in np.unique(number[open_]):
                chosen = open_[number[open_] == page]
                self._scan(pages[page], chosen, to_centre[chosen, page])

    def _scan(self, page: dict, chosen: np.ndarray, to_centre: np.ndarray) -> None:
        possible = np.abs(to_centre[:, None] - np.frombuffer(page["from_centre"])) <= self.reach()[chosen, None]
        members = np.flatnonzero(possible.any(axis=0))
        vectors = np.frombuffer(page["vectors"], np.int32).reshape(-1, self.space.width)[members].astype(np.int64)
        ids = np.frombuffer(page["vec_ids"], np.int64)[members]
        scores = _products(self.queries[chosen], vectors)
        wanted = (scores >= self.least[chosen, None]) & (ids != self.ids[chosen, None]) & possible[:, members]
        for row in np.flatnonzero(wanted.any(axis=1)):
            query, columns = chosen[row], np.flatnonzero(wanted[row])
            first = columns[np.lexsort((ids[columns], -scores[row, columns]))[:self.k]]
            best = sorted(self.best[query] + list(zip((-scores[row, first]).tolist(), ids[first].tolist())))[:self.k]
            self.best[query] = best
            if len(best) == self.k:
                self.least[query] = max(self.least[query], -best[-1][0])


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; through floating point, which is faster, where that is exact too."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def top_products(vectors: DataFrame, queries: str, k: int, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's ``k`` highest inner products.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on
    ``vec_id`` that picks the queries. Components count as floor(scale * x). A
    query doesn't find itself; equal scores go by the smaller ``vec_id``. Shorter
    vectors count as ending in zeros. Queries are sent out in blocks of
    QUERIES_AT_ONCE, each of which searches the whole tree.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, scale)
    square, width, n_queries = whole.selectExpr(
        "max(aggregate(v, 0D, (s, c) -> s + CAST(c AS DOUBLE) * c))", "max(size(v))", f"count_if({queries})").first()
    result = "query_id long, vec_id long, score long"
    if not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    sample_ids, sample_rows = np.asarray(sample.column("vec_id")), _matrix(sample.column("v"), width)
    space = Space(width, square, np.zeros((0, width + 1)))
    space.routes = _spread(space.lifted(sample_rows), ROUTES)
    pages = build_pages(whole, space)
    send_package(spark.sparkContext)

    def block(number: int, blocks: int) -> DataFrame:
        asked = whole.where(f"({queries}) AND pmod(xxhash64(vec_id), {blocks}) = {number}").toArrow()
        ids, rows = np.asarray(asked.column("vec_id")), _matrix(asked.column("v"), width)
        known = np.where(ids[:, None] == sample_ids, np.iinfo(np.int64).min, _products(rows, sample_rows))
        least = np.sort(known, axis=1)[:, -k] if known.shape[1] >= k else np.full(len(ids), np.iinfo(np.int64).min)
        sent = spark.sparkContext.broadcast((space, ids, rows, np.maximum(least, -(1 << 62))))

        def search(batches):
            space, ids, rows, least = sent.value
            state = Search(space, ids, rows, least.copy(), k)
            for batch in batches:
                state.visit(batch.to_pylist())
            found = [(query, vec, -score) for query, best in zip(ids.tolist(), state.best) for score, vec in best]
            yield pa.record_batch([pa.array([row[i] for row in found], pa.int64()) for i in range(3)],
                                  ["query_id", "vec_id", "score"])

        return pages.mapInArrow(search, result)

    blocks = -(-n_queries // QUERIES_AT_ONCE)
    found = block(0, blocks)
    for number in range(1, blocks):
        found = found.union(block(number, blocks))
    return found.selectExpr("query_id", "CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank",
                            "vec_id", "score").where(f"rank <= {k}")
