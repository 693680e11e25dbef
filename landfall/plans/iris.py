"""Iris measurement samples: label clean-up, statistics and quality checks.

``iris_samples`` gains rows over the year; ``sample_id`` is unique.  Labels
come in variants (``Iris-setosa``, ``SETOSA``, padded); the canonical species
is the label trimmed, lower-cased and without one leading ``iris-``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.labels import IRIS_SPECIES, canonical_species
from landfall.functions.text import trim_whitespace
from landfall.functions.timestamps import (
    compact_stamp, iso_text, spaced_text, utc_date)
from landfall.operators.kmeans import kmeans
from landfall.operators.numbering import with_row_number
from landfall.sources.tables import read_table

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
# Measurements are in cm; above this a value is implausible (likely mm).
MAX_PLAUSIBLE_CM = 20.0
# Relative rank error of the approximate quartiles is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def label_normalize(samples: DataFrame) -> DataFrame:
    return samples.select("sample_id", F.col("species").alias("species_raw"),
                          canonical_species(F.col("species")).alias("species"))


def label_variants(samples: DataFrame) -> DataFrame:
    """How often each raw label spelling occurs, next to its canonical species."""
    return (samples.groupBy(F.col("species").alias("species_raw"))
            .agg(F.count(F.lit(1)).alias("samples"))
            .withColumn("species", canonical_species(F.col("species_raw"))))


def species_stats(samples: DataFrame) -> DataFrame:
    """Rows and mean measurements per canonical species (unlabeled left out)."""
    labeled = (samples.withColumn("_species", canonical_species(F.col("species")))
               .where(F.col("_species").isNotNull()))
    return labeled.groupBy(F.col("_species").alias("species")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(m).alias(f"mean_{m}") for m in MEASUREMENTS])


def outliers(samples: DataFrame) -> DataFrame:
    """Samples with a measurement at most 0 or above ``MAX_PLAUSIBLE_CM``."""
    non_positive = F.greatest(*[F.coalesce(F.col(m) <= 0, F.lit(False)) for m in MEASUREMENTS])
    too_large = F.greatest(*[F.coalesce(F.col(m) > MAX_PLAUSIBLE_CM, F.lit(False))
                             for m in MEASUREMENTS])
    return (samples.where(non_positive | too_large)
            .select("sample_id", *MEASUREMENTS,
                    F.when(non_positive, F.lit("non_positive"))
                    .otherwise(F.lit("too_large")).alias("reason")))


def duplicate_measurements(samples: DataFrame) -> DataFrame:
    """Groups of two or more samples with identical measurements and label.

    NULLs compare equal (grouping treats them so).  The id list of a group
    must fit in one row.
    """
    groups = samples.groupBy(*MEASUREMENTS, "species").agg(
        F.min("sample_id").alias("first_sample_id"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("sample_id")).alias("sample_ids"))
    return groups.where(F.col("copies") >= 2).select("first_sample_id", "copies", "sample_ids")


def daily_loads(samples: DataFrame) -> DataFrame:
    """Samples, labeled samples and the id range per UTC load day."""
    labeled = F.coalesce(trim_whitespace(F.col("species")) != "", F.lit(False))
    return (samples.withColumn("day", utc_date(F.col("loaded_at")))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("samples"),
                F.count_if(labeled).alias("labeled"),
                F.min("sample_id").alias("first_sample_id"),
                F.max("sample_id").alias("last_sample_id")))


def timestamp_formats(samples: DataFrame) -> DataFrame:
    """Load time as ISO text, space-separated text and a compact name stamp (UTC)."""
    ts = F.col("loaded_at")
    return samples.select("sample_id", iso_text(ts).alias("iso"),
                          spaced_text(ts).alias("spaced"), compact_stamp(ts).alias("compact"))


def global_row_number(samples: DataFrame) -> DataFrame:
    """sample_id and its exact 1-based position in sample_id order."""
    return with_row_number(samples.select("sample_id"), "sample_id", "rn")


def quartiles(samples: DataFrame) -> DataFrame:
    """Approximate q1, median and q3 of petal_length per canonical species.

    ``percentile_approx`` returns values present in the group whose rank is
    within n / QUANTILE_ACCURACY of the exact rank; its sketches merge
    map-side, so a large species is never gathered in one task.
    """
    labeled = (samples.withColumn("_species", canonical_species(F.col("species")))
               .where(F.col("_species").isNotNull() & F.col("petal_length").isNotNull()))
    q = F.percentile_approx("petal_length", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (labeled.groupBy(F.col("_species").alias("species"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("species", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def complete_points(samples: DataFrame) -> DataFrame:
    """Samples with all four measurements present."""
    cond = F.lit(True)
    for m in MEASUREMENTS:
        cond = cond & F.col(m).isNotNull()
    return samples.where(cond)


def species_clusters(samples: DataFrame, max_rounds: int = 50) -> DataFrame:
    """k-means into three clusters, started from the labeled species means.

    Returns ``sample_id`` and ``cluster``, the species name of the centre the
    sample ends nearest to.
    """
    points = complete_points(samples).select(
        "sample_id", *MEASUREMENTS, canonical_species(F.col("species")).alias("_species"))
    means = {r["_species"]: [r[m] for m in MEASUREMENTS]
             for r in points.where(F.col("_species").isin(IRIS_SPECIES))
             .groupBy("_species").agg(*[F.avg(m).alias(m) for m in MEASUREMENTS]).collect()}
    missing = [s for s in IRIS_SPECIES if s not in means]
    if missing:
        raise ValueError(f"no labeled points for {missing}")
    _, assigned = kmeans(points, MEASUREMENTS, [means[s] for s in IRIS_SPECIES], max_rounds)
    names = F.element_at(F.array(*[F.lit(s) for s in IRIS_SPECIES]), F.col("cluster") + 1)
    return assigned.select("sample_id", names.alias("cluster"))


def _model_features(samples: DataFrame) -> DataFrame:
    # Measurements above the plausible range were recorded in mm, and a
    # negative width is a sign slip: bring both back to cm before learning.
    in_mm = F.greatest(*[F.col(m) > MAX_PLAUSIBLE_CM for m in MEASUREMENTS])
    cleaned = samples
    for m in MEASUREMENTS:
        cleaned = cleaned.withColumn(
            f"_{m}", F.abs(F.when(in_mm, F.col(m) / 10.0).otherwise(F.col(m))))
    return cleaned


def species_classifier(samples: DataFrame, holdout_modulus: int = 10) -> DataFrame:
    """Learn species from labeled samples; predict unlabeled and held-out ones.

    Labeled samples with ``sample_id % holdout_modulus == 0`` are held out
    and never trained on.  A multinomial logistic regression (Spark ML,
    trained with distributed aggregation) predicts one of the three species.
    Returns ``sample_id, held_out, predicted``.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    points = _model_features(complete_points(samples)).withColumn(
        "_species", canonical_species(F.col("species")))
    labeled = F.col("_species").isin(IRIS_SPECIES)
    label_index = F.array_position(F.array(*[F.lit(s) for s in IRIS_SPECIES]),
                                   F.col("_species")) - 1
    points = (points.withColumn("_labeled", F.coalesce(labeled, F.lit(False)))
              .withColumn("held_out", F.col("_labeled")
                          & (F.col("sample_id") % holdout_modulus == 0))
              .withColumn("label", F.when(F.col("_labeled"), label_index.cast("double"))))
    assembler = VectorAssembler(inputCols=[f"_{m}" for m in MEASUREMENTS], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    assembled = assembler.transform(points)
    train = assembled.where(F.col("_labeled") & ~F.col("held_out"))
    scaler_model = scaler.fit(train)
    model = LogisticRegression(family="multinomial", maxIter=200, regParam=1e-4) \
        .fit(scaler_model.transform(train))
    scored = model.transform(scaler_model.transform(
        assembled.where(~F.col("_labeled") | F.col("held_out"))))
    names = F.element_at(F.array(*[F.lit(s) for s in IRIS_SPECIES]),
                         F.col("prediction").cast("int") + 1)
    return scored.select("sample_id", "held_out", names.alias("predicted"))


def repeated_samples(samples: DataFrame) -> DataFrame:
    """Each sample with the same measurements and label as another, and the first such sample.

    Groups are counted map-side and joined back, so one of any size is never
    gathered in one task.  NULLs compare equal.
    """
    alike = [*MEASUREMENTS, "species"]
    groups = samples.groupBy(*[F.col(c).alias(f"_{c}") for c in alike]).agg(
        F.min("sample_id").alias("first_sample_id"), F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") >= 2)
    return samples.join(groups, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in alike]) \
        .select("sample_id", "first_sample_id", "copies")


# --------------------------------------------------------------------------
# Queries over a folder of tables
# --------------------------------------------------------------------------

def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "iris_samples")


def iris_label_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_normalize(_samples(spark, tables_dir))


def iris_species_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return species_stats(_samples(spark, tables_dir))


def iris_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers(_samples(spark, tables_dir))


def iris_duplicate_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_measurements(_samples(spark, tables_dir))


def iris_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_loads(_samples(spark, tables_dir))


def iris_timestamp_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timestamp_formats(_samples(spark, tables_dir))


def iris_global_row_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return global_row_number(_samples(spark, tables_dir))


def iris_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quartiles(_samples(spark, tables_dir))


def iris_kmeans_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return species_clusters(_samples(spark, tables_dir))


def iris_species_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return species_classifier(_samples(spark, tables_dir))


def iris_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_variants(_samples(spark, tables_dir))


def iris_repeated_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_samples(read_table(spark, tables_dir, "iris_samples"))
