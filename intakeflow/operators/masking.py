"""Demo extracts: student sampling and attribute shuffling.

These make a smaller, scrambled copy for demonstrations.  They leave the
student hash and all dates as they are, so the result is not anonymous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.operators.common import (DEFAULT_HOT_KEYS, HotKeyRule, attach_one_row, has_rows,
                                         join_null_safe, sequential_ids, split_hot)


def sample_students(events: DataFrame, years=(2023, 2024), step: int = 100) -> DataFrame:
    """All events of every ``step``-th student of the chosen years.

    Distinct non-null student ids are numbered from 1 in ascending code-point
    order (distributed numbering, no single-partition window); students whose
    number is a multiple of ``step`` are kept with every one of their rows in
    those years.
    """
    kept = events.where(F.col("schooljaar").isin(*years))
    students = kept.where(F.col("bsnhash").isNotNull()).select("bsnhash").distinct()
    numbered = sequential_ids(students, [F.col("bsnhash").asc()], "_student_no")
    chosen = numbered.where(F.pmod(F.col("_student_no"), F.lit(step)) == 0).select("bsnhash")
    return kept.join(chosen, "bsnhash", "left_semi")


# Primes between 1,000 and 2,000: more than can all divide a table's number of
# combinations.
STEPS = [n for n in range(1001, 2000, 2) if all(n % d for d in range(3, 45, 2))]


def shuffle_attributes(df: DataFrame, id_col: str, group_vars, seed: int = 42,
                       hot: HotKeyRule = DEFAULT_HOT_KEYS) -> DataFrame:
    """Replace each id's distinct combinations of ``group_vars`` by
    combinations drawn from the whole table, without repeats within an id.

    The M distinct combinations are numbered 0..M-1 in the order of a seeded
    hash.  An id's j-th own combination (in a seeded order) becomes number
    ``(h(seed, id) + j * step(seed, id)) mod M``.  The step is a prime that does
    not divide M, so an id never draws a combination twice, and which
    combinations appear together differs from id to id.  Every id keeps its number of distinct
    combinations and its row count; draws are uniform over the M
    combinations and repeatable for a given seed.  Row-level values outside
    ``group_vars`` are unchanged.
    """
    group_vars = list(group_vars)
    combo = F.struct(*[F.col(c) for c in group_vars])
    tuples = df.select(*group_vars).distinct()
    hashed = tuples.withColumn("_h", F.md5(F.concat_ws(
        "\u0001", F.lit(str(seed)), F.to_json(F.struct(*[F.col(c) for c in group_vars])))))
    numbered = sequential_ids(hashed, [F.col("_h").asc()] + [F.col(c).asc() for c in group_vars],
                              "_combo_no", start=0).drop("_h")
    m = numbered.agg(F.count(F.lit(1)).alias("_m"))
    own = df.select(id_col, *group_vars).distinct()
    # A real id holds a handful of combinations, so a window per id is
    # small.  Rows without an id, and those of a placeholder id, form a group that
    # may hold most of the combinations; such groups are numbered together by
    # distributed numbering instead, each from its own first number.
    draw_order = [F.xxhash64(F.lit(seed), combo).asc()] + [F.col(c).asc() for c in group_vars]
    per_id = Window.partitionBy(id_col).orderBy(*draw_order)
    ordinary, large = split_hot(own, [id_col], hot)
    own = ordinary.withColumn("_j", F.row_number().over(per_id) - 1)
    if has_rows(large):
        numbered_ids = sequential_ids(large, [F.col(id_col).asc_nulls_first(), *draw_order], "_n")
        first = numbered_ids.groupBy(id_col).agg(F.min("_n").alias("_first"))
        own = own.unionByName(join_null_safe(numbered_ids, first, [id_col]).withColumn(
            "_j", F.col("_n") - F.col("_first")).drop("_n", "_first"))
    steps = F.filter(F.array(*map(F.lit, STEPS)), lambda p: F.col("_m") % p != 0)
    pick = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col)), F.size(steps)).cast("int")
    first = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.col("_m"))
    own = attach_one_row(own, m).withColumn(
        "_combo_no", F.pmod(first + F.col("_j") * F.get(steps, pick), F.col("_m")))
    replacement = numbered.select("_combo_no", *[F.col(c).alias(f"_new_{c}") for c in group_vars])
    mapping = own.join(replacement, "_combo_no").drop("_combo_no", "_j", "_m")
    keys = [id_col] + group_vars
    renamed = mapping.withColumnsRenamed({c: f"_old_{c}" for c in keys})
    cond = [df[c].eqNullSafe(renamed[f"_old_{c}"]) for c in keys]
    out = df.join(renamed, cond, "left")
    for c in group_vars:
        out = out.withColumn(c, F.col(f"_new_{c}"))
    return out.drop(*[f"_new_{c}" for c in group_vars], *[f"_old_{c}" for c in keys])


# Reference SQL (DuckDB dialect, tables as views) for the defaults; tests
# compare the Spark operator with it.
SAMPLE_STUDENTS_SQL = """
WITH k AS (SELECT * FROM status_events WHERE schooljaar IN (2023, 2024)),
s AS (SELECT bsnhash, row_number() OVER (ORDER BY bsnhash) AS n
      FROM (SELECT DISTINCT bsnhash FROM k WHERE bsnhash IS NOT NULL))
SELECT k.event_seq, k.bsnhash, k.schooljaar FROM k JOIN s ON s.bsnhash = k.bsnhash
WHERE s.n % 100 = 0
"""
