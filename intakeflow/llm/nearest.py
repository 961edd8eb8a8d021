"""Approximate nearest neighbours by cosine, with an adaptive dimension scan."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.operators.common import materialise


@dataclass(frozen=True)
class Settings:
    """``sample`` vectors at most are used to place the lists' centres, of which
    there are about a quarter of the square root of the number of vectors,
    ``most_lists`` at most.  ``probed`` is the share of lists searched for a query,
    ``fewest_probed`` the least number.  A list is searched in pages of about
    ``page`` vectors and ``page`` queries.  ``columns`` dimensions are scanned
    at a time; ``caution`` is how far, in standard errors, a partial distance
    must be over the limit before a candidate is given up.

    The default share suits vectors without clusters, where neighbours are
    spread over many lists; clustered vectors need a much smaller one."""

    sample: int = 16_384
    most_lists: int = 4096
    probed: float = 0.75
    fewest_probed: int = 16
    page: int = 8192
    columns: int = 16
    caution: float = 2.1
    seed: int = 1


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that have a direction: no null, no
    null or non-finite component, not all zero; and of the most frequent length."""
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"),
                        F.col("embedding").cast("array<float>").alias("vector")).where(
        F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(
        F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (sizes["size"] if sizes else 0))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def place_centres(vectors: np.ndarray, count: int, seed: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means on a bounded sample."""
    units = _unit(vectors)
    rng = np.random.default_rng(seed)
    centres = units[rng.choice(len(units), min(count, len(units)), replace=False)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        norms = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix: after it, any dimensions are a fair sample of
    a distance."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def cosines(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosine of a vector with each row, in double precision; equal rows get
    equal results wherever they stand."""
    query, rows = query.astype(np.float64), rows.astype(np.float64)
    return ((rows * query).sum(axis=1)
            / (math.sqrt((query * query).sum()) * np.sqrt((rows * rows).sum(axis=1))))


def adaptive_scan(query: np.ndarray, blocks: list[np.ndarray], wanted: int,
                  caution: float) -> np.ndarray:
    """Positions of the candidates that may be among the ``wanted`` nearest.

    ``blocks`` holds the rotated unit vectors' dimensions, some columns each.
    The first candidates are measured in full and set a limit.  The others'
    partial distances, scaled up to all dimensions, are tested against it after
    each block, and those beyond it by more than chance explains are given up.
    """
    size, count = len(query), len(blocks[0])
    first = sum(((block[:4 * wanted] - query[at:at + block.shape[1]]) ** 2).sum(axis=1)
                for at, block in _placed(blocks))
    if count <= 4 * wanted:
        return np.arange(count)
    limit = np.partition(first, wanted - 1)[wanted - 1] + 1e-9
    alive, total = np.arange(count), np.zeros(count)
    for at, block in _placed(blocks):
        seen = at + block.shape[1]
        total = total + ((block[alive] - query[at:seen]) ** 2).sum(axis=1)
        slack = 1.0 if seen == size else (1 + caution / math.sqrt(seen)) ** 2
        kept = total * (size / seen) <= limit * slack
        alive, total = alive[kept], total[kept]
    if len(alive) > wanted:
        edge = np.partition(total, wanted - 1)[wanted - 1] + 1e-9
        alive = alive[total <= edge]
    return alive


def _placed(blocks: list[np.ndarray]):
    at = 0
    for block in blocks:
        yield at, block
        at += block.shape[1]


def nearest_neighbours(table: DataFrame, is_query, k: int = 5,
                       settings: Settings = Settings()) -> DataFrame:
    """The ``k`` nearest rows found of each query, by cosine.

    Reads ``vec_id`` and ``embedding``; other columns are ignored.  ``is_query``
    is a condition on ``vec_id``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, nearest first, ties to the smaller vec_id.  A
    query's own vec_id is no candidate.  Rows without a usable vector (see
    :func:`usable_vectors`) or vec_id take no part; a table of fewer rows gives
    all there are.

    Equal vectors are searched once: of each distinct vector only the ``k + 1``
    smallest vec_ids can be among anyone's nearest.  Vectors lie in lists around
    centres; a query searches the lists nearest to it, page by page, so that no
    task holds a whole list.
    """
    spark = table.sparkSession
    rows = usable_vectors(table).where("vec_id is not null").dropDuplicates(["vec_id"])
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = materialise(rows.withColumn("place", smallest).where(F.col("place") <= k + 1))
    distinct = members.where("place = 1").select(F.col("vec_id").alias("key"), "vector")
    count = distinct.count()
    answer = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], answer)

    drawn = distinct.orderBy(F.xxhash64(F.lit(settings.seed), "key")).limit(settings.sample)
    sample = np.array([row["vector"] for row in drawn.select("vector").collect()], np.float32)
    lists = max(1, min(settings.most_lists, math.ceil(math.sqrt(count) / 4), len(sample)))
    centres = place_centres(sample, lists, settings.seed)
    probes = min(lists, max(settings.fewest_probed, math.ceil(settings.probed * lists)))
    turn = rotation(sample.shape[1], settings.seed)

    def assigned(frame: DataFrame, depth: int) -> DataFrame:
        """Each vector's ``depth`` nearest lists."""
        @F.pandas_udf("array<int>")
        def near(vectors: pd.Series) -> pd.Series:
            similar = _unit(np.stack(vectors.to_numpy())) @ centres.T
            return pd.Series(list(np.argpartition(-similar, depth - 1, axis=1)[:, :depth]
                                  .astype(np.int32)))
        return frame.withColumn("list", F.explode(near("vector")))

    # A query vector may stand for many query rows.
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    asked = queries.groupBy("vector").agg(F.min("query_id").alias("key"))
    stored, asked = materialise(assigned(distinct, 1)), materialise(assigned(asked, probes))

    def pages(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("list").agg(
            F.ceil(F.count(F.lit(1)) / F.lit(settings.page)).cast("int").alias(name))

    # One row for each list, so at most ``most_lists`` rows.
    sizes = F.broadcast(pages(stored, "pages").join(pages(asked, "query_pages"), "list"))

    def dealt(frame: DataFrame, own: str, other: str, prefix: str) -> DataFrame:
        return (frame.join(sizes, "list")
                .withColumn(own, F.pmod(F.xxhash64("key"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .select(*(F.col(c).alias(prefix + c)
                          for c in ("list", "page", "query_page", "key", "vector"))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            keys, vectors = left["key"].to_numpy(), np.stack(left["vector"].to_numpy())
            rotated = _unit(vectors) @ turn
            blocks = [np.ascontiguousarray(rotated[:, at:at + settings.columns])
                      for at in range(0, rotated.shape[1], settings.columns)]
            wanted = np.stack(right["asked_vector"].to_numpy())
            for key, query, turned in zip(right["asked_key"], wanted, _unit(wanted) @ turn):
                alive = adaptive_scan(turned, blocks, k + 1, settings.caution)
                scores = cosines(query, vectors[alive])
                best = np.lexsort((keys[alive], -scores))[:k + 1]
                found.append((np.full(len(best), key), keys[alive[best]], scores[best]))
        columns = map(np.concatenate, zip(*found)) if found else [np.empty(0)] * 3
        return pd.DataFrame(dict(zip(("asked", "near", "score"), columns)))

    cells = ["list", "page", "query_page"]
    found = (dealt(stored, "page", "query_page", "").groupBy(*cells)
             .cogroup(dealt(asked, "query_page", "page", "asked_")
                      .groupBy(*(f"asked_{c}" for c in cells)))
             .applyInPandas(search, "asked long, near long, score double"))
    best = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "near"))
    found = found.withColumn("place", best).where(F.col("place") <= k + 1).drop("place")

    # From distinct vectors back to rows.
    heads = distinct.select(F.col("key").alias("near"), F.col("vector").alias("near_vector"))
    ids = (members.select("vec_id", F.col("vector").alias("member_vector"))
           .join(heads, F.col("member_vector") == F.col("near_vector")).select("near", "vec_id"))
    heads = asked.select(F.col("key").alias("asked"), F.col("vector").alias("asked_vector")).distinct()
    asked_ids = queries.select("query_id", F.col("vector").alias("query_vector")).join(
        heads, F.col("query_vector") == F.col("asked_vector"))
    merged = (asked_ids.select("query_id", "asked").join(found, "asked").join(ids, "near")
              .where("vec_id <> query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
