"""Near copies among embeddings, found with an inverted multi-index.

Either half of the vectors has a codebook of its own. The nearest code of each
half names a vector's home among the cells of a grid. Near copies may have their
homes in cells nearby, so a vector visits these as well, the likeliest first. How
far it goes is set by a target recall: vectors at the least wanted cosine from those
of a sample must have been reached so often. In a cell, visitors and residents are
compared exactly, so nothing below the wanted cosine is ever linked.

Two cells only need one visit, so vectors visit cells with higher numbers than their
home. A crowded cell is cut into blocks, which each hold a bounded number of
residents and let the visitors pass by.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.detection import broadcast_if_bounded
from ..plans.workspace import stage
from .components import connected_components

#: Vectors that the codebooks and the reach are fitted on; all vectors are indexed.
SAMPLE_VECTORS = 20_000
#: The least codes of each half, and vectors per cell from which on there are more codes.
LEAST_CODES, CELL_VECTORS = 8, 50_000
#: Residents of a block, and visitors compared with them at a time.
BLOCK_VECTORS, VISITORS = 4_096, 512
#: The most cells whose sizes are broadcast.
BROADCAST_CELLS = 1_000_000


def unit_vectors(vectors: list) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    rows = np.array(vectors, "f8")
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class MultiIndex:
    """Codebooks for the halves of unit vectors, and how far to look for near copies."""

    def __init__(self, sample: np.ndarray, codes: int, cosine: float, recall: float, rounds: int = 10):
        rng = np.random.default_rng(11)
        self.width = sample.shape[1]
        self._middle = self.width // 2
        self.codebooks = [self._fit(half, codes, rounds, rng) for half in self._halves(sample)]
        # A copy at the least wanted cosine, in any direction, for each vector of the sample.
        away = rng.normal(size=sample.shape)
        away -= (away * sample).sum(axis=1, keepdims=True) * sample
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
        copies = cosine * sample + math.sqrt(1 - cosine * cosine) * away
        rows = np.arange(len(sample))
        found = [gaps[rows, home] for (gaps, _), (_, home) in zip(self.gaps(sample), self.gaps(copies))]
        self.reach = float(np.quantile(found[0] + found[1], recall))

    def _halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors[:, :self._middle], vectors[:, self._middle:]]

    @staticmethod
    def _distances(half: np.ndarray, codebook: np.ndarray) -> np.ndarray:
        return (half**2).sum(axis=1)[:, None] - 2 * half @ codebook.T + (codebook**2).sum(axis=1)

    def _fit(self, half: np.ndarray, codes: int, rounds: int, rng) -> np.ndarray:
        distinct = np.unique(half, axis=0)
        codebook = distinct[rng.choice(len(distinct), min(codes, len(distinct)), replace=False)]
        for _ in range(rounds):
            nearest = self._distances(half, codebook).argmin(axis=1)
            counts = np.bincount(nearest, minlength=len(codebook))
            sums = np.zeros_like(codebook)
            np.add.at(sums, nearest, half)
            codebook = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], codebook)
        return codebook

    def gaps(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half: the squared way from each vector to the border of each code's region, and the nearest code."""
        found = []
        for half, codebook in zip(self._halves(vectors), self.codebooks):
            distances = self._distances(half, codebook)
            home = distances.argmin(axis=1)
            apart = np.sqrt(np.maximum(self._distances(codebook, codebook), 0))[home]
            beyond = np.maximum(distances - distances[np.arange(len(home)), home][:, None], 0)
            found.append(((np.divide(beyond, 2 * apart, out=np.zeros_like(beyond), where=apart > 0)) ** 2, home))
        return found

    def cells(self, vectors: np.ndarray) -> list[list[int]]:
        """The cells that each vector goes to: its home, then those within reach, the nearest first."""
        (first, home_a), (second, home_b) = self.gaps(vectors)
        columns = len(self.codebooks[1])
        near_a, near_b = first.argsort(axis=1, kind="stable"), second.argsort(axis=1, kind="stable")
        found = []
        for row in range(len(vectors)):
            home = int(home_a[row]) * columns + int(home_b[row])
            visited = [a * columns + b for a, b in nearest_cells(
                first[row], second[row], near_a[row], near_b[row], self.reach)]
            found.append([home] + [cell for cell in visited if cell != home])
        return found


def nearest_cells(first: np.ndarray, second: np.ndarray, near_a: np.ndarray, near_b: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Cells of a grid by the growing sum of their row's and column's distance, as long as that is within ``reach``.

    ``near_a`` and ``near_b`` have the rows and columns in order. A cell comes up once the cell before it in its row or
    column was taken, so only the border of what was visited is ever looked at.
    """
    border, seen = [(float(first[near_a[0]] + second[near_b[0]]), 0, 0)], {(0, 0)}
    while border and border[0][0] <= reach:
        _, i, j = heapq.heappop(border)
        yield int(near_a[i]), int(near_b[j])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(near_a) and y < len(near_b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(border, (float(first[near_a[x]] + second[near_b[y]]), x, y))


class Block:
    """Residents of one block, the links found among them, and those with visitors."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray, cosine: float):
        self.nodes, self.copies, self.vectors, self.cosine = nodes, copies, vectors, cosine
        self.links = np.zeros(len(nodes), np.int64)
        self.group = np.arange(len(nodes))
        for start in range(0, len(nodes), VISITORS):
            near = vectors[start:start + VISITORS] @ vectors.T >= cosine
            near[np.arange(len(near)), np.arange(start, start + len(near))] = False
            self.links[start:start + VISITORS] = near @ copies
            self._join(near, np.arange(start, start + len(near)))

    def _join(self, near: np.ndarray, own: np.ndarray | None = None) -> None:
        """Residents near the same vector belong to one group, with the vector itself if it lives here."""
        for row in np.flatnonzero(near.any(axis=1)):
            groups = self.group[near[row]]
            if own is not None:
                groups = np.append(groups, self.group[own[row]])
            if (groups != groups[0]).any():
                self.group[np.isin(self.group, groups)] = groups.min()

    def meet(self, nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> list[tuple[int, int, int]]:
        """Compare visitors with the residents: each one's node, a resident that it is linked with, and its links here."""
        near = vectors @ self.vectors.T >= self.cosine
        self.links += near.T @ copies
        self._join(near)
        found = np.flatnonzero(near.any(axis=1))
        return list(zip(nodes[found].tolist(), self.nodes[near[found].argmax(axis=1)].tolist(), (near[found] @ self.copies).tolist()))

    def residents(self) -> list[tuple[int, int, int]]:
        """The same for residents, with the first one of their group."""
        found = np.flatnonzero(self.links)
        return list(zip(self.nodes[found].tolist(), self.nodes[self.group[found]].tolist(), self.links[found].tolist()))


def _usable(vector: str) -> Column:
    """True for vectors with a direction: there, without null or non-finite components, and not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _at_home_and_visiting(vectors: DataFrame, index, block_vectors: int) -> DataFrame:
    """A row for each vector and block that it goes to, with ``visits`` false at home."""

    def place(batches) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for start in range(0, batch.num_rows, 2_048):
                part = batch.slice(start, 2_048)
                width = index.value.width
                rows = [(v + [0.0] * width)[:width] for v in part["vector"].to_pylist()]
                # A vector with nothing in the columns of the codebooks still needs a home.
                rows = [v if any(v) else [1.0] * width for v in rows]
                cells = index.value.cells(unit_vectors(rows))
                home = [c[0] for c in cells]
                higher = [[cell for cell in c[1:] if cell > c[0]] for c in cells]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(home, pa.int32()), pa.array(higher, pa.list_(pa.int32()))],
                    names=[*part.schema.names, "home", "others"],
                )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    placed = stage(vectors.mapInArrow(place, f"{schema}, home int, others array<int>"), "placed-vectors")
    sizes = placed.groupBy("label", "width", F.col("home").alias("cell")).agg(
        F.ceil(F.count(F.lit(1)) / block_vectors).cast("int").alias("blocks")
    )
    sizes = broadcast_if_bounded(stage(sizes, "cell-sizes"), BROADCAST_CELLS)
    going = placed.withColumn("cell", F.explode(F.concat(F.array("home"), "others"))).join(sizes, ["label", "width", "cell"])
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    first = F.when(F.col("cell") == F.col("home"), own).otherwise(0)
    return going.withColumn("block", F.explode(F.sequence(first, F.col("blocks") - 1))).select(
        "label", "width", "cell", "block", ((F.col("cell") != F.col("home")) | (F.col("block") != own)).alias("visits"),
        "node", "copies", "vector",
    )


def _compared(rows: DataFrame, cosine: float) -> DataFrame:
    """``node``, ``other`` and ``links``: a vector linked with another, and how many it is linked with in a block."""
    place = ["label", "width", "cell", "block"]

    def compare(batches) -> Iterator:
        import pyarrow as pa

        def written(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found) if found else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["node", "other", "links"])

        def settled(held: list) -> Block:
            return Block(*(np.concatenate(part) for part in zip(*held)), cosine)

        at, held, block = None, [], None
        for batch in batches:
            keys = list(zip(*(batch[name].to_pylist() for name in (*place, "visits"))))
            borders = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for start, end in zip(borders[:-1], borders[1:]):
                *where, visits = keys[start]
                if where != at:
                    if held or block:
                        yield written((block or settled(held)).residents())
                    at, held, block = where, [], None
                for some in range(start, end, VISITORS):
                    part = batch.slice(some, min(VISITORS, end - some))
                    row = (part["node"].to_numpy(), part["copies"].to_numpy(), unit_vectors(part["vector"].to_pylist()))
                    if not visits:
                        held.append(row)
                    elif held or block:
                        block = block or settled(held)
                        held = []
                        yield written(block.meet(*row))
        if held or block:
            yield written((block or settled(held)).residents())

    # Residents come before the visitors of their block.
    return rows.repartition(*place).sortWithinPartitions(*place, "visits").mapInArrow(compare, "node long, other long, links long")


def near_vectors(
    rows: DataFrame, cosine: float = 0.93, recall: float = 0.99, sample_vectors: int = SAMPLE_VECTORS,
    codes: int | None = None, block_vectors: int = BLOCK_VECTORS,
    vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Each vector's near copies: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their labels are equal and their cosine is ``cosine`` or more. About ``recall`` of the
    links right at that cosine are found, and more of the closer ones. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept`` is true for the vector that
    has this id itself. Vectors without a label, or without a direction (null, zero, or with null or non-finite
    components), are linked with nothing, and so are those of different length. Exact copies are compared once.
    ``codes`` of each half's codebook grow with the number of vectors, so that cells stay small.
    """
    rows = rows.select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")
    )
    good = F.col("label").isNotNull() & _usable("vector")
    keys = {name: F.when(good, F.xxhash64("vector", F.lit(seed))) for seed, name in enumerate(("key", "more"))}
    keyed = rows.withColumns(keys)
    same = ["label", "key", "more"]
    distinct = keyed.filter("key is not null").groupBy(*same).agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")
    )
    distinct = stage(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    sample = distinct.orderBy("key", "more").select("vector").limit(sample_vectors).collect()
    if sample:
        width = max(len(row["vector"]) for row in sample)
        known = unit_vectors([row["vector"] for row in sample if len(row["vector"]) == width])
        codes = codes or max(LEAST_CODES, math.ceil(math.sqrt(distinct.count() / CELL_VECTORS)))
        index = rows.sparkSession.sparkContext.broadcast(MultiIndex(known, codes, cosine, recall))
        vectors = distinct.select("label", F.size("vector").alias("width"), "node", "copies", "vector")
        found = stage(_compared(_at_home_and_visiting(vectors, index, block_vectors), cosine), "near-vectors")
    else:
        found = rows.sparkSession.createDataFrame([], "node long, other long, links long")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "other"))
    named = distinct.select(*same, "node", "first_id", "copies").join(links, "node", "left").join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "component").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return keyed.drop("vector").join(named, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
