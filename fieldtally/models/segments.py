"""Working styles: employees clustered by time in the field, calls per report and filing delay."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.numbers import coalesce_zero
from fieldtally.functions.predicates import all_not_null
from fieldtally.models.evaluation import publish_evaluation
from fieldtally.operators.extracts import filter_submitted
from fieldtally.settings import FIELD_WORK
from fieldtally.sources.tables import read_table
from fieldtally.workspace import materialize_with_metrics, resolve_output_folder

HABIT_FEATURES = ("field_share", "calls_per_report", "mean_delay")

# Centroids initialised on outliers leave most variance unexplained; if so, try the next seed.
_SEEDS = (1, 2, 3, 4, 5)
_MAX_UNEXPLAINED_VARIANCE = 0.65


def work_habits(daily_work: DataFrame) -> DataFrame:
    """Compute ``HABIT_FEATURES`` for each employee from their submitted reports."""
    reports = filter_submitted(daily_work).filter(
        all_not_null("employee_code", "work_date", "filed_date")
    )
    return reports.groupBy("employee_code").agg(
        F.avg(F.col("activity1").eqNullSafe(FIELD_WORK).cast("int")).alias(
            "field_share"
        ),
        F.avg(coalesce_zero("doctor_calls")).alias("calls_per_report"),
        F.avg(F.datediff("filed_date", "work_date")).alias("mean_delay"),
    )


def assign_segments(habits: DataFrame, num_segments: int = 3) -> DataFrame:
    """Add a ``segment`` column using k-means on features standardised to mean 0 and variance 1."""
    moments = {
        name: F.struct(F.avg(name), F.stddev_pop(name)) for name in HABIT_FEATURES
    }
    habits, stats = materialize_with_metrics(habits, employees=F.count("*"), **moments)
    total_sum_squares = stats["employees"] * sum(
        bool(stats[name][1]) for name in HABIT_FEATURES
    )
    if not total_sum_squares:
        return habits.withColumn("segment", F.lit(0))

    def standardize(name: str) -> Column:
        mean, stddev = stats[name]
        return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)

    features = habits.withColumn(
        "features", array_to_vector(F.array(*map(standardize, HABIT_FEATURES)))
    )
    models = []
    for seed in _SEEDS:
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
        )
        models.append(kmeans.fit(features))
        if (
            models[-1].summary.trainingCost
            <= _MAX_UNEXPLAINED_VARIANCE * total_sum_squares
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")


def segment_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster employees into three working styles, and publish each segment's size and profile."""
    employees = assign_segments(work_habits(read_table(spark, data_dir, "daily_work")))
    profiles = employees.groupBy("segment").agg(
        F.count("*").alias("employees"),
        *(F.avg(name).alias(name) for name in HABIT_FEATURES),
    )
    publish_evaluation(
        profiles, resolve_output_folder(spark, output_dir), "Working styles"
    )
    return employees
