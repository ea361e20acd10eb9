"""Models over the kept ride pairs: estimator calibration, robust bias, a
ride-length model, duration anomalies and bias drift.

All fitting is distributed: calibration and drift use mergeable aggregates,
the ride-length model uses Spark ML, and the robust bias solves per city on
a bounded histogram.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfeatures.config import reliable_checkpoint
from streamfeatures.functions.measures import scaled_error, utc_day_of_week, utc_hour_of_day
from streamfeatures.operators.robust import robust_location
from streamfeatures.operators.temporal import tumbling_sums
from streamfeatures.plans.rides import kept_pairs, kept_rides, load

TRAIN_BEFORE = datetime(2024, 3, 13, tzinfo=timezone.utc)
ANOMALY_Z = 3.5
DRIFT_Z = 4.0


def estimate_calibration_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city OLS of actual minutes on estimated minutes, with the fit's RMSE.

    Uses population variance and covariance aggregates (numerically stable,
    mergeable partial states): slope = cov(x, y) / var(x), intercept =
    mean(y) - slope * mean(x), residual variance = var(y) - slope * cov(x, y).
    """
    kept = kept_rides(*load(spark, data_dir), "minutes")
    x = F.col("estimate_mins").cast("double")
    y = F.col("duration_secs") / F.lit(60.0)
    stats = kept.groupBy("city").agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"),
        F.min("estimate_mins").alias("lo"),
        F.max("estimate_mins").alias("hi"),
    )
    slope = F.col("cxy") / F.col("vx")
    fitted = stats.filter(F.col("lo") < F.col("hi")).withColumn("slope", slope)
    return fitted.select(
        "city",
        "rides",
        (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"),
        "slope",
        F.sqrt(F.greatest(F.col("vy") - F.col("slope") * F.col("cxy"), F.lit(0.0))).alias("rmse"),
    )


def robust_city_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: rides, plain mean error and Huber M-estimate of the error (minutes)."""
    kept = kept_rides(*load(spark, data_dir), "minutes")
    errors = kept.select("city", scaled_error("estimate_mins", "duration_secs", "minutes").alias("error_secs"))
    return robust_location(errors, ["city"], "error_secs", scale=60.0)


def with_model_inputs(kept: DataFrame) -> DataFrame:
    """Model inputs of a kept pair: city, estimate, UTC start hour and weekday."""
    return kept.select(
        "ride_id",
        "start_ts",
        "end_ts",
        "city",
        "estimate_mins",
        "duration_secs",
        F.col("estimate_mins").cast("double").alias("estimate"),
        utc_hour_of_day("start_ts").cast("string").alias("hour"),
        utc_day_of_week("start_ts").cast("string").alias("weekday"),
    )


def duration_pipeline() -> Pipeline:
    """City, start hour and weekday one-hot, plus the estimate, into a linear model.

    The Huber loss keeps a few extreme rides from pulling the fit, which is
    judged by mean absolute error.
    """
    inputs = ["city", "hour", "weekday"]
    indexed = [f"{c}_ix" for c in inputs]
    encoded = [f"{c}_vec" for c in inputs]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=inputs, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=["estimate", *encoded], outputCol="features"),
            LinearRegression(
                featuresCol="features",
                labelCol="duration_secs",
                predictionCol="predicted_secs",
                loss="huber",
                maxIter=100,
            ),
        ]
    )


def split_train_test(rows: DataFrame, cutoff: datetime = TRAIN_BEFORE) -> tuple[DataFrame, DataFrame]:
    return rows.filter(F.col("start_ts") < F.lit(cutoff)), rows.filter(F.col("start_ts") >= F.lit(cutoff))


def ride_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on rides started before the cutoff; predict the length of the others."""
    rows = reliable_checkpoint(with_model_inputs(kept_pairs(*load(spark, data_dir), "minutes")))
    train, test = split_train_test(rows)
    model = duration_pipeline().fit(train)
    return model.transform(test).select("ride_id", "start_ts", "predicted_secs")


def duration_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every kept ride by how unusual its length is, and flag anomalies.

    A ride-length model (estimate, city, start hour, weekday) is fitted on all
    kept rides; each ride's residual is scaled by its city's robust spread:
    ``score = (residual - median) / (1.4826 * MAD)``, with approximate
    per-city quantiles (bounded memory however large a city is). Rides with
    ``|score| > 3.5`` are flagged.
    """
    rows = reliable_checkpoint(with_model_inputs(kept_pairs(*load(spark, data_dir), "minutes")))
    scored = duration_pipeline().fit(rows).transform(rows)
    scored = scored.withColumn("residual_secs", F.col("duration_secs") - F.col("predicted_secs"))
    med = scored.groupBy("city").agg(F.percentile_approx("residual_secs", 0.5, 10_000).alias("_med"))
    with_med = scored.join(med, "city")
    mad = with_med.groupBy("city").agg(
        F.percentile_approx(F.abs(F.col("residual_secs") - F.col("_med")), 0.5, 10_000).alias("_mad")
    )
    spread = F.greatest(F.col("_mad") * F.lit(1.4826), F.lit(1.0))
    out = with_med.join(mad, "city").withColumn("score", (F.col("residual_secs") - F.col("_med")) / spread)
    return out.select(
        "ride_id",
        "start_ts",
        "end_ts",
        "city",
        "estimate_mins",
        "duration_secs",
        "predicted_secs",
        "residual_secs",
        "score",
        (F.abs("score") > F.lit(ANOMALY_Z)).alias("is_anomaly"),
    )


def small_sample_limit(z: float, n: Column) -> Column:
    """The Student-t limit for ``n`` observations that is as rare as ``z`` is for a
    normal value (the first terms of its expansion in 1/n)."""
    return F.lit(z) + F.lit((z**3 + z) / 4) / n + F.lit((5 * z**5 + 16 * z**3 + 3 * z) / 96) / (n * n)


def bias_drift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and hour of ride end: the hour's mean error against the city's
    earlier level, as a z-score, and a drift flag.

    The earlier level is the mean and spread of all kept errors in earlier
    hours, from cumulative sums over the per-city hourly aggregates (one row
    per city and hour, so the running window never sees raw rides).
    ``z = (bias - baseline) / (sd / sqrt(rides))``; drift when ``|z|`` exceeds 4,
    widened for hours of few rides as Student's t is against the normal.
    """
    kept = kept_rides(*load(spark, data_dir), "minutes")
    err = scaled_error("estimate_mins", "duration_secs", "minutes").cast("double") / F.lit(60.0)
    hours = tumbling_sums(
        kept.withColumn("e", err),
        "end_ts",
        ["city"],
        timedelta(hours=1),
        {"s1": F.col("e"), "s2": F.col("e") * F.col("e")},
        count_name="rides",
        start_name="hour_start",
    )
    earlier = Window.partitionBy("city").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    hist = (
        hours.withColumn("n0", F.sum("rides").over(earlier))
        .withColumn("s10", F.sum("s1").over(earlier))
        .withColumn("s20", F.sum("s2").over(earlier))
    )
    baseline = F.col("s10") / F.col("n0")
    var = F.greatest(F.col("s20") / F.col("n0") - baseline * baseline, F.lit(0.0))
    bias = F.col("s1") / F.col("rides")
    z = (bias - baseline) / (F.sqrt(var) / F.sqrt(F.col("rides")))
    out = hist.select(
        "city",
        "hour_start",
        "rides",
        bias.alias("bias"),
        baseline.alias("baseline_bias"),
        F.when(var > 0, z).alias("z_score"),
    )
    return out.withColumn(
        "drift", F.coalesce(F.abs("z_score") > small_sample_limit(DRIFT_Z, F.col("rides")), F.lit(False))
    )
