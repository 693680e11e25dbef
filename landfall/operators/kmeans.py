"""Lloyd's k-means with column expressions.

Each round assigns every point to its nearest centre with one projection
(distances to the k centres are plain arithmetic on the feature columns, so
the step stays in whole-stage codegen) and moves the centres with one
grouped average.  Only the k centres ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _squared_distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    terms = [(F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c)))
             for f, c in zip(features, centre)]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre (Euclidean); ties go to the earlier centre."""
    distances = [_squared_distance(features, c) for c in centres]
    # Centre i wins when it is strictly nearer than every earlier centre and
    # no farther than every later one.
    best = F.lit(len(centres) - 1)
    for i in range(len(centres) - 2, -1, -1):
        wins = F.lit(True)
        for j in range(len(centres)):
            if j < i:
                wins = wins & (distances[i] < distances[j])
            elif j > i:
                wins = wins & (distances[i] <= distances[j])
        best = F.when(wins, F.lit(i)).otherwise(best)
    return best


def kmeans(points: DataFrame, features: Sequence[str], initial: Sequence[Sequence[float]],
           max_rounds: int = 50) -> tuple[list[list[float]], DataFrame]:
    """Run k-means from ``initial`` centres; return centres and assignments.

    Stops when an update leaves every centre where it was (then no
    assignment can change) or after ``max_rounds`` assignment rounds.  A
    centre with no points stays put.  The assignments frame adds a
    ``cluster`` column holding the centre index.
    """
    cached = points.persist(StorageLevel.MEMORY_AND_DISK)
    centres = [list(map(float, c)) for c in initial]
    for _ in range(max_rounds):
        assigned = cached.withColumn("cluster", nearest_centre(features, centres))
        means = {r["cluster"]: [r[f] for f in features]
                 for r in assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in features])
                 .collect()}
        moved = [means.get(i, c) for i, c in enumerate(centres)]
        if moved == centres:
            break
        centres = moved
    result = cached.withColumn("cluster", nearest_centre(features, centres))
    return centres, result
