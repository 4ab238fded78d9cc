"""Near-duplicate vectors: all pairs with a high cosine, found tile by tile.

Vectors are turned to their principal axes, so the leading dimensions carry most of every product.
A tree of cuts along these axes deals the vectors into tiles, and only tiles close enough to hold a
link are compared. For a pair of tiles the leading dimensions are multiplied first; the rest of a
product is at most the product of the two remaining lengths, which rules out almost all pairs. The
exact cosine is computed for the others. Tasks return link counts and components, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from logpulse.llm.common import saved
from logpulse.llm.components import connected_components, local_components

# Every vector goes to as many tasks as there are tiles. So their number stays the same until a tile would hold too much.
TILES = 8
TILE_BYTES = 48_000_000
SAMPLE = 20_000
LEADING = 16
BLOCK = 2048
# Side of the rows of a tile that is compared with itself.
ALONE = 2


def _unit(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        if batch.num_rows:
            unit = _unit(batch)
            total = total + unit.T @ unit
    if not np.isscalar(total):
        yield pa.RecordBatch.from_pydict({"moments": [total.tobytes()]})


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Columns are the principal axes of all unit vectors, the heaviest first."""
    total = np.zeros((size, size))
    for row in saved(vectors.mapInArrow(_moments, "moments binary")).toLocalIterator():
        total += np.frombuffer(row.moments).reshape(size, size)
    return np.linalg.eigh(total)[1][:, ::-1].copy()


class Tiles:
    """Cuts space at medians of a sample until a tile should hold at most `rows` of `total` vectors."""

    def __init__(self, sample: np.ndarray, total: int, rows: float):
        self.cuts: list[tuple[int, float, int, int]] = []
        self.low, self.high = [], []
        size = sample.shape[1]
        self.root = self._cut(sample, total / max(1, len(sample)), rows, np.full(size, -np.inf), np.full(size, np.inf))

    def _cut(self, sample: np.ndarray, weight: float, rows: float, low: np.ndarray, high: np.ndarray) -> int:
        """Number of a cut, or -1 minus the number of a tile."""
        if len(sample) * weight > rows and len(sample) > 8:
            axis = int(sample[:, :LEADING].std(axis=0).argmax())
            at = float(np.median(sample[:, axis]))
            left = sample[:, axis] < at
            if left.any():
                here = len(self.cuts)
                self.cuts.append((axis, at, 0, 0))
                below, above = high.copy(), low.copy()
                below[axis] = above[axis] = at
                self.cuts[here] = axis, at, self._cut(sample[left], weight, rows, low, below), self._cut(sample[~left], weight, rows, above, high)
                return here
        self.low.append(low)
        self.high.append(high)
        return -len(self.low)

    def find(self, vectors: np.ndarray) -> np.ndarray:
        tiles = np.zeros(len(vectors), np.int64)
        todo = [(self.root, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                tiles[rows] = -node - 1
            else:
                axis, at, below, above = self.cuts[node]
                left = vectors[rows, axis] < at
                todo += [(below, rows[left]), (above, rows[~left])]
        return tiles

    def near(self, distance: float) -> list[list[tuple[int, int]]]:
        """For each tile the (pair, side) of every pair of tiles within distance, itself included."""
        low, high = np.array(self.low), np.array(self.high)
        pairs: list[list[tuple[int, int]]] = [[] for _ in low]
        number = 0
        for i in range(len(low)):
            gap = np.maximum(0, np.maximum(low[i:] - high[i], low[i] - high[i:]))
            for j in (i + np.flatnonzero((gap**2).sum(axis=1) <= distance**2 + 1e-9)).tolist():
                pairs[i].append((number, 0 if i != j else ALONE))
                if i != j:
                    pairs[j].append((number, 1))
                number += 1
        return pairs


def _dealer(plan):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes, tiles, near = plan.value
        for batch in batches:
            if not batch.num_rows:
                continue
            turned = _unit(batch) @ axes
            goes = [near[t] for t in tiles.find(turned).tolist()]
            source = np.repeat(np.arange(len(goes)), [len(g) for g in goes])
            pair, side = np.array([p for g in goes for p in g], np.int64).reshape(-1, 2).T
            for at in range(0, len(source), 20_000):
                rows = source[at : at + 20_000]
                yield pa.RecordBatch.from_arrays([pa.array(pair[at : at + 20_000].copy()), pa.array(side[at : at + 20_000].astype(np.int32)), batch.column("id").take(pa.array(rows)),
                                                  batch.column("copies").take(pa.array(rows)), pa.array([turned[r].tobytes() for r in rows], pa.binary())],
                                                 names=["pair", "side", "id", "copies", "turned"])

    return deal


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (row of left, row of right) with a product of threshold or more."""
    lead = min(LEADING, left.shape[1])
    short = lambda x: np.column_stack([x[:, :lead], np.sqrt((x[:, lead:] ** 2).sum(axis=1))]).astype(np.float32)
    left_short, right_short = short(left), short(right)
    for a in range(0, len(left), BLOCK):
        for b in range(0, len(right), BLOCK):
            rows, columns = np.nonzero(left_short[a : a + BLOCK] @ right_short[b : b + BLOCK].T >= threshold - 1e-4)
            for k in range(0, len(rows), 100_000):
                i, j = rows[k : k + 100_000] + a, columns[k : k + 100_000] + b
                hit = np.einsum("ij,ij->i", left[i], right[j]) >= threshold
                yield i[hit], j[hit]


def _compare(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, split: int, threshold: float) -> pa.RecordBatch:
    """Links within one tile (split 0) or between the rows before and after split."""
    degree, label, found = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
    for i, j in linked_pairs(vectors[:split] if split else vectors, vectors[split:], threshold):
        j = j + split
        if not split:
            i, j = i[i < j], j[i < j]
        degree += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
        apart = label[i] != label[j]
        if apart.any():
            found = [np.concatenate([label, i[apart]]), np.concatenate([np.arange(len(ids)), j[apart]])]
            label = local_components(len(ids), *found)
    linked = np.flatnonzero(degree)
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]]), pa.array(degree[linked])], names=["a", "b", "n"])


def _comparer(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def finish() -> Iterator[pa.RecordBatch]:
            if held:
                table = pa.Table.from_batches(held).combine_chunks()
                vectors = np.frombuffer(b"".join(table["turned"].to_pylist())).reshape(len(table), -1)
                side = table["side"].to_numpy()
                first = int(np.count_nonzero(side == 0))
                if side[0] == ALONE or 0 < first < len(side):
                    yield _compare(table["id"].to_numpy(), table["copies"].to_numpy(), vectors, first, threshold)
                held.clear()

        for batch in batches:
            pair = batch.column("pair").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(pair)) + 1).tolist(), len(pair)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    if held and held[0].column("pair")[0].as_py() != pair[a]:
                        yield from finish()
                    held.append(batch.slice(a, b - a))
        yield from finish()

    return compare


def _links(groups: DataFrame, size: int, total: int, threshold: float, tile_rows: int | None) -> DataFrame:
    """Links among `total` distinct vectors of one length: ids a and b, and the number n of links that a has here."""
    axes = principal_axes(groups, size)
    chosen = groups.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(min(1.0, SAMPLE / total) * 1_000_000)).select("vector")
    sample = np.array([row.vector for row in saved(chosen).toLocalIterator()]).reshape(-1, size)
    sample = sample / np.abs(sample).max(axis=1, keepdims=True)
    tiles = Tiles(sample / np.linalg.norm(sample, axis=1, keepdims=True) @ axes, total, tile_rows or min(1.2 * total / TILES, TILE_BYTES / (8 * size)))
    near = tiles.near(np.sqrt(max(0.0, 2 - 2 * threshold)))
    plan = groups.sparkSession.sparkContext.broadcast((axes, tiles, near))
    dealt = groups.mapInArrow(_dealer(plan), "pair long, side int, id long, copies long, turned binary")
    return saved(dealt.repartition("pair").sortWithinPartitions("pair", "side", "id")
                 .mapInArrow(_comparer(threshold), "a long, b long, n long"))


def link_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9, tile_rows: int | None = None) -> DataFrame:
    """Per vector: id_col, n_links (others with a cosine of threshold or more), component_id, kept.

    component_id is the smallest id that links reach, and kept marks the vector with that id. Vectors
    that are null, zero, or hold null or non-finite numbers link with nothing, and others only with
    vectors of their own length. Equal vectors are compared once and count as links of each other. An
    empty table gives no rows. A tile has at most about tile_rows vectors, by default an eighth of them.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    good = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = saved(rows.select("id", F.when(good, F.col("vector")).alias("vector")))
    groups = saved(rows.filter("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    links = df.sparkSession.createDataFrame([], "a long, b long, n long")
    for size, total in groups.groupBy(F.size("vector")).count().collect():
        links = links.unionAll(_links(groups.filter(F.size("vector") == size), size, total, threshold, tile_rows))
    found = connected_components(links.select("a", "b"))
    classes = (groups.join(links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n")), "id", "left").join(found, "id", "left")
               .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (rows.join(classes, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
