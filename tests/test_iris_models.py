"""Clustering and classification of iris samples, against exact versions."""

import numpy as np
from pyspark.sql import functions as F

from landfall.functions.labels import IRIS_SPECIES, canonical_species
from landfall.plans import iris
from landfall.sources.tables import read_table


def _exact_kmeans(x, centres, rounds=50):
    assign = None
    for _ in range(rounds):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        centres = np.array([x[assign == k].mean(axis=0) if (assign == k).any() else centres[k]
                            for k in range(len(centres))])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1)


def test_kmeans_matches_exact_computation(spark, sf001):
    samples = read_table(spark, sf001, "iris_samples")
    got = {r.sample_id: r.cluster for r in iris.species_clusters(samples).collect()}
    rows = iris.complete_points(samples).select(
        "sample_id", *iris.MEASUREMENTS, canonical_species(F.col("species")).alias("s")).collect()
    ids = np.array([r.sample_id for r in rows])
    x = np.array([[r[m] for m in iris.MEASUREMENTS] for r in rows])
    labels = np.array([r.s for r in rows], dtype=object)
    centres = np.array([x[labels == s].mean(axis=0) for s in IRIS_SPECIES])
    exact = _exact_kmeans(x, centres)
    differ = sum(got[i] != IRIS_SPECIES[k] for i, k in zip(ids, exact))
    assert len(got) == len(ids)
    assert differ <= 0.001 * len(ids)


def test_classifier_accuracy_on_held_out(spark, sf001):
    samples = read_table(spark, sf001, "iris_samples")
    out = iris.species_classifier(samples)
    labels = iris.complete_points(samples).select(
        "sample_id", canonical_species(F.col("species")).alias("label"))
    held = out.where("held_out").join(labels, "sample_id").collect()
    assert held
    accuracy = sum(r.predicted == r.label for r in held) / len(held)
    assert accuracy >= 0.9
    rows = out.collect()
    assert all(r.predicted in IRIS_SPECIES for r in rows)
    unlabeled = iris.complete_points(samples).where(
        ~F.coalesce(canonical_species(F.col("species")).isin(IRIS_SPECIES), F.lit(False))).count()
    assert sum(not r.held_out for r in rows) == unlabeled


def test_quartiles_within_rank_error(spark, sf001):
    samples = read_table(spark, sf001, "iris_samples")
    got = {r.species: r for r in iris.quartiles(samples).collect()}
    rows = samples.select(canonical_species(F.col("species")).alias("s"), "petal_length") \
        .where("s IS NOT NULL AND petal_length IS NOT NULL").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.s, []).append(r.petal_length)
    assert set(got) == set(groups)
    for species, values in groups.items():
        values.sort()
        n = len(values)
        assert got[species].n == n
        for q, est in ((0.25, got[species].q1), (0.5, got[species].median), (0.75, got[species].q3)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_facilities_approx_within_five_percent(spark, sf001):
    from landfall.functions.labels import state_code
    from landfall.plans import staffing
    reports = read_table(spark, sf001, "staffing_reports")
    got = {r.state: r.approx_facilities for r in staffing.facilities_approx(reports).collect()}
    exact = {r.state: r.n for r in reports.groupBy(state_code(F.col("state_code")).alias("state"))
             .agg(F.countDistinct("facility_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n
