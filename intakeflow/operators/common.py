"""Helpers shared by operators: rates, scalar attachment and dense ids."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def pct(numerator: Column, denominator: Column, scale: float = 100.0) -> Column:
    """``scale * numerator / denominator`` as double; null when the
    denominator is 0 or null (where R would give NaN or Inf)."""
    return F.try_divide(numerator.cast("double") * F.lit(scale), denominator.cast("double"))


def rounded(c: Column, digits: int) -> Column:
    """Round half to even."""
    return F.bround(c, digits)


def enrolled_rate(flag: Column, scale: float = 100.0) -> Column:
    """Aggregate: share of true among non-null flags; null when none."""
    return pct(F.count_if(flag), F.count(flag), scale)


def distinct_count(*cols: str) -> Column:
    """Exact distinct count where null is a value of its own."""
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate) to every row.

    The one-row side is broadcast, so the large side is neither shuffled nor
    paired with more than one row.
    """
    key = "__one_row_key"
    return (df.withColumn(key, F.lit(0))
            .join(F.broadcast(one_row.withColumn(key, F.lit(0))), key, "inner")
            .drop(key))


def combine_one_row(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with distinct columns into one row.

    A union followed by one global aggregate: no join between them.
    """
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols += f.columns
    return merged.agg(*[F.max(c).alias(c) for c in cols])


def sequential_ids(df: DataFrame, order: list, name: str, start: int = 1) -> DataFrame:
    """Number the rows of ``df`` consecutively in ``order`` without a
    single-partition window.

    The rows are range-partitioned on the sort key and sorted within each
    partition; ``monotonically_increasing_id`` then encodes (partition, row
    position).  A small per-partition count table (one row per partition)
    gives each partition's offset.  The range-partitioned table is
    checkpointed to the shared checkpoint folder so both passes see the same
    partition boundaries and a lost executor cannot renumber rows.  ``order``
    should make rows unique; ties would be numbered arbitrarily.
    """
    from intakeflow.session import checkpoint_dir

    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("__mid", F.monotonically_increasing_id()))
    checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    part = F.shiftright(F.col("__mid"), 33)
    pos = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = ranged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the cumulative window runs over the partition
    # count, not over the data.
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (ranged.withColumn("__part", part)
            .join(F.broadcast(offsets.select("__part", "__offset")), "__part")
            .withColumn(name, (F.col("__offset") + pos + F.lit(start)).cast("long"))
            .drop("__mid", "__part", "__offset"))


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null matches null (the key appears once).

    The right side's keys are renamed first, so the join is unambiguous even
    when both sides derive from the same input.
    """
    keys = list(keys)
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where one intermediate feeds several branches of a job: each
    branch then starts from the stored rows instead of recomputing the
    shuffles that produced them, and a lost executor costs a re-read, not a
    recomputation of the whole lineage.
    """
    from intakeflow.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def at_once(*steps: Callable) -> list:
    """Results of functions that start Spark jobs, run at the same time.

    Jobs that don't need each other share the executors this way; one after the
    other, each would leave most of them idle during its last tasks.  An error in
    any step is raised once all have ended.
    """
    session = SparkSession.active()
    with ThreadPoolExecutor(len(steps)) as pool:
        # Each thread gets its own copy of the session's job properties.
        started = [pool.submit(inheritable_thread_target(session)(step)) for step in steps]
    return [step.result() for step in started]


def previous_in_order(df: DataFrame, group_keys, order: list, columns, prefix: str = "prev_",
                      position: str = "__pos", step: int = 1) -> DataFrame:
    """Values of the previous row of the same group, for groups of any size.

    Rows are numbered consecutively in (group keys, ``order``) order by
    :func:`sequential_ids`, which range-partitions on the full sort key, so
    even one enormous group is spread over many tasks.  Each row is then
    joined to the row numbered one less (an equi-join on a unique number,
    evenly spread) and keeps its values when that row is in the same group.
    The row number stays in ``position``.  With ``step=-1`` the values come
    from the next row instead.
    """
    keys = list(group_keys)
    full_order = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    numbered = sequential_ids(df, full_order, position)
    prev = numbered.select((F.col(position) + step).alias(position),
                           *[F.col(k).alias(f"__pk_{k}") for k in keys],
                           *[F.col(c).alias(f"__pv_{c}") for c in columns])
    joined = numbered.join(prev, position, "left")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__pk_{k}"))
    for c in columns:
        joined = joined.withColumn(f"{prefix}{c}", F.when(same, F.col(f"__pv_{c}")))
    return joined.drop(*[f"__pk_{k}" for k in keys], *[f"__pv_{c}" for c in columns])


def has_rows(df: DataFrame) -> bool:
    """Whether ``df`` holds any row (a one-row probe).

    Used to plan a special path only when its input is not empty.  On a
    Parquet source a null test is pushed into the scan, where the row-group
    statistics skip row groups without nulls.
    """
    return bool(df.limit(1).take(1))


@dataclass(frozen=True)
class HotKeyRule:
    """When a group key is too large for one window task.

    A key is hot when a seeded sample of ``fraction`` of the rows holds at
    least ``rows * fraction`` of its rows, that is when it has about
    ``rows`` rows or more.  A real student-year holds tens of events, so the
    default only catches placeholder or broken ids.  A key the sample misses
    is not hot enough to hurt a window task.
    """

    rows: int = 100_000
    fraction: float = 0.01
    seed: int = 17


DEFAULT_HOT_KEYS = HotKeyRule()

# The hot key list is broadcast only up to this many keys (a few MB); a
# longer list is joined with an ordinary shuffle join.
BROADCAST_KEY_LIMIT = 100_000


def split_hot(df: DataFrame, keys, rule: HotKeyRule = DEFAULT_HOT_KEYS):
    """Split ``df`` into rows of ordinary groups and rows of hot groups.

    Rows whose first key is null form one group per value of the other keys
    (nulls match nulls) and always count as hot; other hot keys come from a
    sample of the key columns only.  The hot key list is stored in the
    shared checkpoint folder, so every branch (and any recomputation after a
    lost executor) routes a key the same way.  Its length is bounded by
    about (rows in df) / ``rule.rows``; it is counted, and broadcast only
    when it is short.  Without hot keys no join is planned at all.  Returns
    ``(ordinary, hot)``; every row lands in exactly one of them.
    """
    keys = list(keys)
    known = df.where(F.col(keys[0]).isNotNull())
    unknown = df.where(F.col(keys[0]).isNull())
    sampled = known.select(*keys)
    if rule.fraction < 1:
        sampled = sampled.sample(fraction=rule.fraction, seed=rule.seed)
    counted = sampled.groupBy(*keys).agg(F.count(F.lit(1)).alias("_sampled"))
    found = counted.where(F.col("_sampled") >= rule.rows * rule.fraction).select(*keys)
    # Usually no key is hot: a one-row probe settles it, and routing then
    # depends on the null test alone, so nothing needs storing.
    if not has_rows(found):
        return known, unknown
    hot_keys = materialise(found)
    n_hot = hot_keys.count()
    if n_hot <= BROADCAST_KEY_LIMIT:
        hot_keys = F.broadcast(hot_keys)
    ordinary = join_null_safe(known, hot_keys, keys, "left_anti")
    hot = join_null_safe(known, hot_keys, keys, "left_semi").unionByName(unknown)
    return ordinary, hot
