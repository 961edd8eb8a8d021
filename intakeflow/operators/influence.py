"""Which institutions win the applicants of others, also by way of third ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.operators.enrich import with_school_year
from intakeflow.operators.monitoring import applicant_destinations
from intakeflow.operators.seasons import YEAR


def stationary_shares(source: np.ndarray, target: np.ndarray, weight: np.ndarray, size: int,
                      follow: float) -> np.ndarray:
    """Where a walker over weighted links is found in the long run.

    From each node the walker follows a link, in proportion to its weight, with
    probability ``follow``, and otherwise starts again anywhere; without a link
    to follow it always starts again.  The shares add up to 1.
    """
    leaving = np.bincount(source, weight, size)
    step = weight / leaving[source]
    share = np.full(size, 1 / size)
    while True:
        arrived = follow * np.bincount(target, step * share[source], size)
        following = arrived + (1 - arrived.sum()) / size
        if np.abs(following - share).sum() < 1e-13 * size:
            return following
        share = following


def institution_influence(events: DataFrame, follow: float = 0.85) -> DataFrame:
    """How strongly each institution draws the applicants of others in a season.

    A student who applied at one institution and enrolled at another counts as
    ``lost`` by the first and ``won`` by the second.  ``influence`` also weighs
    from whom they were won: students of an institution that itself wins many
    count for more.  1 is the average of the season.  ``follow`` is how far such
    chains reach; at 0 every institution is average.

    Students are counted first.  A season's ranking works on those counts, at
    most one for each pair of institutions whatever the number of students.
    """
    seasons = with_school_year(events).where(F.col(YEAR).isNotNull()).withColumn("schooljaar", F.col(YEAR))
    moves = (applicant_destinations(seasons).where("from_institution is not null")
             .select(F.col("schooljaar").alias(YEAR), "from_institution", "to_institution",
                     F.when(F.col("outcome") == "other", F.col("students")).otherwise(0).alias("students")))

    def rank(season: pd.DataFrame) -> pd.DataFrame:
        codes, source = np.unique(season["from_institution"].to_numpy(str), return_inverse=True)
        moved = ((season["students"] > 0) & season["to_institution"].notna()).to_numpy()
        source, weight = source[moved], season["students"].to_numpy(float)[moved]
        # Whoever enrols a student has that student as an applicant too.
        target = np.searchsorted(codes, season["to_institution"].to_numpy()[moved].astype(str))
        share = stationary_shares(source, target, weight, len(codes), follow)
        return pd.DataFrame({YEAR: season[YEAR].iloc[0], "institution": codes,
                             "won": np.bincount(target, weight, len(codes)).astype(int),
                             "lost": np.bincount(source, weight, len(codes)).astype(int),
                             "influence": share * len(codes)})

    return moves.groupBy(YEAR).applyInPandas(
        rank, f"{YEAR} int, institution string, won long, lost long, influence double")
