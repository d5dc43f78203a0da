"""Expected daily volume model for detecting anomalies per producer.

Weekly seasonality is estimated across all producers. Each producer then gets its own mean and a least-squares
coefficient for that seasonality. By Chebyshev's inequality, bounds at 3.2 residual standard deviations exclude less
than 10% of the training days, regardless of the distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.retail import landing_day
from eventgate.session import materialize

MODEL_TABLE = "volume_model"

_WEEKDAYS = range(7)


def daily_volumes(events_df: DataFrame) -> DataFrame:
    """Count rows per non-null source for every day in the events' date range, filling missing days with zero."""
    counts_df = materialize(
        events_df.groupBy("source", landing_day()).agg(F.count("*").alias("n_rows"))
    )
    return materialize(_fill_missing_days(counts_df, counts_df))


def fit(volumes_df: DataFrame, n_stddevs: float = 3.2) -> DataFrame:
    """Estimate the expected row count and its bounds per weekday for each source with nonzero volume."""
    lifts = F.lit(_weekday_lifts(volumes_df))
    moments_df = (
        volumes_df.withColumn("lift", lifts[F.weekday("landing_day")])
        .groupBy("source")
        .agg(
            F.avg("n_rows").alias("mean"),
            F.var_pop("n_rows").alias("variance"),
            F.var_pop("lift").alias("lift_variance"),
            F.covar_pop("n_rows", "lift").alias("covariance"),
        )
        .filter(F.col("mean") > 0)
    )
    mean, variance = F.col("mean"), F.col("variance")
    slope = F.least(
        F.greatest(F.try_divide("covariance", "lift_variance"), F.lit(0.0)), mean
    )
    residual_variance = (
        variance
        - 2 * slope * F.col("covariance")
        + slope * slope * F.col("lift_variance")
    )
    # The variance floor prevents floating-point noise from flagging a producer that fits the seasonality perfectly.
    margin = n_stddevs * F.sqrt(F.greatest(residual_variance, variance / 100))
    expected = F.greatest(mean + slope * F.col("lift"), F.lit(0.0))
    return moments_df.select("*", F.posexplode(lifts).alias("weekday", "lift")).select(
        "source",
        "weekday",
        expected.alias("expected_rows"),
        F.greatest(expected - margin, F.lit(0.0)).alias("lower_rows"),
        (expected + margin).alias("upper_rows"),
    )


def score(volumes_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return the expected volume per day for each source in the model, and flag volumes that are out of bounds.

    A source that is absent from ``volumes_df`` sent no events, so its count is zero on every day.
    """
    return (
        _fill_missing_days(volumes_df, model_df)
        .withColumn("weekday", F.weekday("landing_day"))
        .join(model_df, ["source", "weekday"])
        .drop("weekday")
        .withColumn(
            "is_anomaly",
            ~F.col("n_rows").between(F.col("lower_rows"), F.col("upper_rows")),
        )
    )


def _fill_missing_days(counts_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    date_range = counts_df.agg(
        F.sequence(F.min("landing_day"), F.max("landing_day"))
    ).scalar()
    zero_counts_df = (
        sources_df.select("source")
        .distinct()
        .select("source", F.explode(date_range), F.lit(0))
    )
    return (
        counts_df.union(zero_counts_df)
        .dropna()
        .groupBy("source", "landing_day")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _weekday_lifts(volumes_df: DataFrame) -> list[float]:
    """Return each weekday's relative lift over the overall daily mean, or zero for a weekday with no data."""
    means = dict(volumes_df.rollup(F.weekday("landing_day")).avg("n_rows").collect())
    overall_mean = means.get(None)
    return [
        means.get(weekday, overall_mean) / overall_mean - 1 if overall_mean else 0.0
        for weekday in _WEEKDAYS
    ]
