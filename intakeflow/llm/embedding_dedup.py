"""Near-duplicate embeddings by cosine, compared tile by tile."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.llm.components import connected_components
from intakeflow.llm.nearest import usable_vectors
from intakeflow.operators.common import materialise, sequential_ids

# Room for rounding in single-precision products.
SLACK = 1e-4


@dataclass(frozen=True)
class Settings:
    """Vectors whose cosine is at least ``threshold`` are linked.

    The principal axes come from at most ``sample`` vectors; they decide the
    speed only, never the result.  Products are summed over the first ``leading``
    axes, then over twice as many, and so on.  A tile holds ``tile`` vectors; a
    task compares two tiles, ``block`` vectors of one at a time."""

    threshold: float = 0.95
    sample: int = 16_384
    leading: int = 16
    tile: int = 16_384
    block: int = 512
    seed: int = 1


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one, in double precision."""
    rows = vectors.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """An orthogonal matrix whose first columns carry most of the vectors' length."""
    units = unit_rows(vectors)
    return np.linalg.eigh(units.T @ units)[1][:, ::-1]


class Tile:
    """Vectors turned to the principal axes, with the length left after each."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray):
        self.units = unit_rows(vectors)
        self.turned = (self.units @ axes).astype(np.float32)
        squares = np.cumsum((self.turned.astype(np.float64) ** 2)[:, ::-1], axis=1)[:, ::-1]
        self.rest = np.sqrt(np.c_[squares, np.zeros(len(squares))]).astype(np.float32)

    def leading(self, rows: slice, width: int) -> np.ndarray:
        """The first ``width`` coordinates and the length of the remainder.  The
        product of two such rows is the largest cosine they can still reach."""
        return np.c_[self.turned[rows, :width], self.rest[rows, width]]


def close_pairs(left: Tile, rows: slice, right: Tile, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``left`` and ``right`` of all pairs that reach the threshold.

    Pairs that cannot reach it any more are given up after each set of axes.
    While many are left, whole blocks are multiplied; then single pairs.
    """
    size, least = left.turned.shape[1], settings.threshold - SLACK
    width = min(settings.leading, size)
    a, b = np.nonzero(left.leading(rows, width) @ right.leading(slice(None), width).T >= least)
    while width < size and len(a):
        before, width = width, min(2 * width, size)
        if len(a) * 16 > (rows.stop - rows.start) * len(right.units):
            a, b = np.nonzero(left.leading(rows, width) @ right.leading(slice(None), width).T >= least)
            continue
        kept = []
        for at in range(0, len(a), 1 << 16):
            i, j = a[at:at + (1 << 16)] + rows.start, b[at:at + (1 << 16)]
            reach = (np.einsum("ij,ij->i", left.turned[i, :width], right.turned[j, :width])
                     + left.rest[i, width] * right.rest[j, width])
            kept.append(reach >= least)
        kept = np.concatenate(kept)
        a, b = a[kept], b[kept]
    a = a + rows.start
    # The exact measure decides, in parts so that dense blocks stay small.
    exact = [np.einsum("ij,ij->i", left.units[a[at:at + (1 << 16)]], right.units[b[at:at + (1 << 16)]])
             >= settings.threshold for at in range(0, len(a), 1 << 16)]
    linked = np.concatenate(exact) if exact else np.zeros(0, bool)
    return a[linked], b[linked]


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the smallest label of their group, in place.

    ``labels`` points from each position to one of its group, in the end to the
    smallest.
    """
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(labels, high, low)
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels[:] = further


def compare(left: tuple, right: tuple | None, axes: np.ndarray, settings: Settings) -> tuple[np.ndarray, ...]:
    """Links between two tiles, or within one: ``node``, ``links`` (rows that it
    is linked to) and ``other``, a node of the same group.

    A tile is its nodes, their numbers of copies, and their vectors.
    """
    first = Tile(left[2], axes)
    second = Tile(right[2], axes) if right else first
    nodes, copies = (np.concatenate([x, y]) for x, y in zip(left[:2], right[:2])) if right else left[:2]
    shift = len(left[0]) if right else 0
    links, labels = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for at in range(0, len(left[0]), settings.block):
        a, b = close_pairs(first, slice(at, min(at + settings.block, len(left[0]))), second, settings)
        if not right:
            a, b = a[a < b], b[a < b]
        b = b + shift
        for x, y in ((a, b), (b, a)):
            links += np.bincount(x, weights=copies[y], minlength=len(nodes)).astype(np.int64)
        merge_labels(labels, a, b)
    found = np.flatnonzero(links)
    return nodes[found], links[found], nodes[labels[found]]


def tile_reach(lowest: np.ndarray, highest: np.ndarray, threshold: float) -> np.ndarray:
    """For each tile, the last one that can hold a close vector.

    Tiles follow each other along the first axis; unit vectors with a cosine of
    at least ``threshold`` are at most ``sqrt(2 - 2 * threshold)`` apart on it.
    """
    gap = np.sqrt(2 - 2 * threshold) + SLACK
    return np.maximum(np.searchsorted(lowest, highest + gap, side="right") - 1, np.arange(len(lowest)))


def _key(vector: Column) -> list[Column]:
    """Two 64-bit hashes that stand for a vector in joins."""
    return [F.xxhash64(vector).alias("k1"), F.xxhash64(F.lit(1), F.reverse(vector)).alias("k2")]


def _tile(table: pa.Table) -> tuple:
    vectors = table.column("vector").combine_chunks()
    values = vectors.flatten().to_numpy()
    return (table.column("node").to_numpy(), table.column("copies").to_numpy(),
            values.reshape(len(vectors), -1))


def linked_vectors(distinct: DataFrame, axes: np.ndarray, settings: Settings) -> DataFrame:
    """``node``, ``links`` and ``other`` (see :func:`compare`) of all vectors that
    have a close one.

    ``distinct`` has ``node`` (numbers from 0 in the order of ``lead``), ``lead``
    (the coordinate on the first axis), ``copies`` and ``vector``.  A tile is sent
    to a task for each tile within reach of it on that axis.
    """
    tiled = distinct.withColumn("tile", F.floor(F.col("node") / settings.tile))
    # One row for each tile.
    bounds = tiled.groupBy("tile").agg(F.min("lead").alias("low"), F.max("lead").alias("high")).toPandas()
    bounds = bounds.sort_values("tile")
    last = tile_reach(bounds["low"].to_numpy(), bounds["high"].to_numpy(), settings.threshold)
    tiles = np.arange(len(last))
    reach = F.broadcast(distinct.sparkSession.createDataFrame(pd.DataFrame(
        {"tile": tiles, "first": np.searchsorted(last, tiles), "last": last})))
    placed = tiled.join(reach, "tile")
    columns = ["home", "visitor", "node", "copies", "vector"]
    homes = placed.withColumn("home", F.col("tile")).withColumn(
        "visitor", F.explode(F.sequence("tile", "last"))).select(*columns)
    visitors = placed.where("first < tile").withColumn("visitor", F.col("tile")).withColumn(
        "home", F.explode(F.sequence("first", F.col("tile") - 1))).select(*columns).toDF(*columns)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = compare(_tile(left), _tile(right) if len(right) else None, axes, settings)
        return pa.Table.from_arrays([pa.array(column) for column in found], ["node", "links", "other"])

    cell = ["home", "visitor"]
    return homes.groupBy(*cell).cogroup(visitors.groupBy(*cell)).applyInArrow(
        run, "node long, links long, other long")


def near_duplicate_vectors(table: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Group vectors whose cosine reaches the threshold, also in steps.

    Reads ``vec_id`` and ``embedding``; other columns are ignored.  Returns one
    row for each row: ``vec_id``, ``n_links`` (other rows within the threshold),
    ``component_id`` (the smallest vec_id of the group) and ``kept``, whether the
    row is that one.  Rows without a usable vector (see
    :func:`~intakeflow.llm.nearest.usable_vectors`) link with nothing.  Rows that
    repeat a vec_id count as rows of their own, and are kept alike.  A null
    vec_id never names a group that holds another.  An empty table gives an
    empty table.

    Equal vectors are compared once and counted by their number, and close pairs
    are counted where they are found, so even a group with most of the rows
    leaves one row for each of its vectors and tile.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"),
                        *_key(F.col("embedding").cast("array<float>")))
    usable = usable_vectors(table)
    drawn = usable.orderBy(F.xxhash64(F.lit(settings.seed), "vec_id", "vector")).limit(settings.sample)
    sample = [row["vector"] for row in drawn.select("vector").collect()]
    if not sample:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    axes = principal_axes(np.array(sample, np.float32))

    @F.pandas_udf("double")
    def lead(vectors: pd.Series) -> pd.Series:
        return pd.Series(unit_rows(np.stack(vectors.to_numpy())) @ axes[:, 0])

    counted = usable.groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
    distinct = sequential_ids(counted.withColumn("lead", lead("vector")), [F.col("lead"), F.col("vector")],
                              "node", start=0)
    linked = materialise(linked_vectors(distinct, axes, settings))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(linked.select("node", "other"))
    named = (distinct.select("node", "copies", "first_id", *_key(F.col("vector")))
             .join(links, "node", "left").join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(first, "component").where("links > 0 or copies > 1").select(
        "k1", "k2", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(labels, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
