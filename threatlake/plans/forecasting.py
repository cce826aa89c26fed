"""Forecasting jobs over stored login attempts and predictions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake import settings
from threatlake.functions.timefmt import ts_literal
from threatlake.operators import forecast as fc
from threatlake.operators import predictions as pr
from threatlake.operators import series as sr
from threatlake.sources.storage import append_table, new_run_dir, write_table
from threatlake.sources.tables import read_existing, read_table

AS_OF = settings.FORECAST_AS_OF
H = settings.FORECAST_HOURS


def _auth(spark, root):
    return read_table(spark, root, "auth_attempts", ["session_id", "timestamp"])


def _series(spark, root, as_of=AS_OF):
    return sr.login_series(_auth(spark, root), as_of)


def hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    return sr.hourly_volume(_auth(spark, root))


def fill_hours(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return _series(spark, root, as_of).select("hour", "attack_volume")


def series_levels(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return sr.series_levels(_series(spark, root, as_of))


def hourly_ewma(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return sr.ewma(_series(spark, root, as_of))


def seasonal_profile(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return sr.seasonal_profile(_series(spark, root, as_of))


def recent_error(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return sr.recent_error(_series(spark, root, as_of))


def lag_windows(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return sr.lag_windows(_series(spark, root, as_of), settings.SEQUENCE_LENGTH)


def target_hours(spark: SparkSession, root: str, as_of=AS_OF, hours: int = H) -> DataFrame:
    return sr.target_hours(sr.hourly_volume(_auth(spark, root)), as_of, hours)


def scale_series(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return sr.scale_series(_series(spark, root, as_of)).select("hour", "attack_volume", "scaled")


def baseline_forecast(spark: SparkSession, root: str, as_of=AS_OF, hours: int = H) -> DataFrame:
    return fc.baseline_forecast(sr.hourly_volume(_auth(spark, root)), as_of, hours)


def login_countries(auth: DataFrame, sessions: DataFrame, attackers: DataFrame) -> DataFrame:
    """Login attempts with their attacker's country ('' or NULL counted as 'Unknown')."""
    place = sessions.select("session_id", "src_ip").join(
        attackers.select("src_ip", "country"), "src_ip")
    country = F.coalesce(F.nullif(F.col("country"), F.lit("")), F.lit("Unknown"))
    return auth.join(place, "session_id").select(country.alias("country"), "timestamp")


def country_baseline_forecast(spark: SparkSession, root: str, as_of=AS_OF,
                              hours: int = H) -> DataFrame:
    """One baseline series per attacking country, all forecast in the same job."""
    logins = login_countries(_auth(spark, root), read_table(spark, root, "sessions"),
                             read_table(spark, root, "attackers"))
    return fc.baseline_forecast(sr.hourly_volume(logins, ["country"]), as_of, hours, ["country"])


def backtest_forecasts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Errors of each country's baseline forecasts, remade at every past hour, by horizon."""
    logins = login_countries(_auth(spark, root), read_table(spark, root, "sessions"), read_table(spark, root, "attackers"))
    return fc.backtest(sr.login_series(logins, as_of, ["country"]), ["country"])


def country_forecast(spark: SparkSession, root: str, as_of=AS_OF, hours: int = H,
                     model="ar") -> DataFrame:
    """The forecasting job's model choice for every attacking country in one job.

    Countries with enough filled hours get the sequence model (one fit per
    country on the executors), the rest the weighted baseline; ``note`` says
    which was used and why.
    """
    logins = login_countries(_auth(spark, root), read_table(spark, root, "sessions"),
                             read_table(spark, root, "attackers"))
    return fc.forecast(logins, as_of, hours, keys=["country"], model=model,
                       length=settings.SEQUENCE_LENGTH, min_points=settings.MIN_SEQUENCE_POINTS)


def sequence_forecast(spark: SparkSession, root: str, as_of=AS_OF, hours: int = H,
                      model="ar") -> DataFrame:
    """Recursive next-hour model over the scaled series (least-squares stand-in by default)."""
    return fc.sequence_forecast(_series(spark, root, as_of), hours, settings.SEQUENCE_LENGTH,
                                model).select("horizon_hours", "hour_target", "predicted_volume",
                                              "model_name")


def fit_error(spark: SparkSession, root: str, as_of=AS_OF, model="ar") -> DataFrame:
    return fc.fit_error(_series(spark, root, as_of), settings.SEQUENCE_LENGTH, model)


def forecast_accuracy(spark: SparkSession, root: str, until=settings.REPORT_AS_OF) -> DataFrame:
    """Error, bias and share within bounds of all stored forecasts, for each model and horizon.

    A forecast is judged by the login attempts of the hour it was made for, if that hour
    starts before ``until`` and is not before the first hour with an attempt. Forecasts
    stored before runs were recorded have no model and horizon and form a group.
    """
    volume = sr.hourly_volume(_auth(spark, root))
    made = read_table(spark, root, "predictions").withColumn("hour", F.date_trunc("hour", "hour_target"))
    judged = (made.where((F.col("hour") < ts_literal(until)) & (F.col("hour") >= volume.agg(F.min("hour")).scalar()))
              .join(volume, "hour", "left")
              .withColumn("actual", F.coalesce("attack_volume", F.lit(0))))
    error = F.col("predicted_volume") - F.col("actual")
    within = (F.col("confidence_lower") <= F.col("actual")) & (F.col("actual") <= F.col("confidence_upper"))
    bounded = F.col("confidence_lower").isNotNull() & F.col("confidence_upper").isNotNull()
    return judged.groupBy("model_name", "horizon_hours").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs(error)).alias("mean_abs_error"),
        F.avg(error).alias("bias"), F.avg(F.when(bounded, within.cast("double"))).alias("within_bounds"))


def _append_run(spark: SparkSession, root: str, out_dir: str | None, forecast: DataFrame,
                created_at, model_name: str, note: str) -> DataFrame:
    """Append one run to the predictions table of ``out_dir`` and return its rows.

    The first run there starts from a copy of the stored table; later runs add part
    files to the same table and continue its ids. Without ``out_dir`` the table lies in
    a fresh run folder.
    """
    folder = out_dir or new_run_dir(spark, "forecast")
    path = f"{folder.rstrip('/')}/predictions.parquet"
    if read_existing(spark, path) is None:
        write_table(pr.evolve_predictions(read_table(spark, root, "predictions")), folder, "predictions")
    stored = spark.read.parquet(path)
    run_id = str(uuid.uuid4())
    append_table(pr.stamp_run(forecast, stored, run_id, created_at, model_name, note)
                 .select(*stored.columns), path)
    return spark.read.parquet(path).where(F.col("forecast_run_id") == run_id)


def append_forecast_run(spark: SparkSession, root: str, as_of=AS_OF,
                        created_at=settings.FORECAST_CREATED_AT, out_dir: str | None = None,
                        model_name: str = fc.BASELINE_MODEL, note: str = "") -> DataFrame:
    """Append the baseline forecast as one new run; returns the appended rows."""
    forecast = fc.baseline_forecast(sr.hourly_volume(_auth(spark, root)), as_of, H)
    return _append_run(spark, root, out_dir, forecast, created_at, model_name, note)


def forecast_hourly(spark: SparkSession, root: str, as_of=AS_OF,
                    created_at=settings.FORECAST_CREATED_AT, model="ar",
                    out_dir: str | None = None) -> DataFrame:
    """The whole forecasting job: series, model choice, bounds, risk, one appended run."""
    return append_forecast(spark, root, _auth(spark, root), as_of, created_at, model, out_dir)


def append_forecast(spark: SparkSession, root: str, logins: DataFrame, as_of, created_at,
                    model="ar", out_dir: str | None = None) -> DataFrame:
    """Forecast the volume of ``logins`` and append it as one run; returns the appended rows."""
    result = fc.forecast(logins, as_of, H, model=model,
                         length=settings.SEQUENCE_LENGTH, min_points=settings.MIN_SEQUENCE_POINTS)
    first = result.select("model_name", "note").limit(1).collect()
    model_name, note = (first[0]["model_name"], first[0]["note"]) if first else (fc.BASELINE_MODEL, "")
    return _append_run(spark, root, out_dir, result, created_at, model_name, note)
