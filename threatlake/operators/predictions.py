"""Reading and appending stored forecast runs.

A run is the set of rows sharing one ``forecast_run_id``. The latest run is
the run of the row with the greatest (``created_at``, ``prediction_id``)
among rows with a run id: one global max over a struct, combined
map-side, then a semi-join against that single id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlake.functions.timefmt import ts_literal
from threatlake.schemas import PREDICTIONS

NOTE_WIDTH = 255


def _check_limit(limit: int, high: int) -> None:
    if limit < 1 or limit > high:
        raise ValueError(f"limit must be 1..{high}, got {limit}")


def has_run_columns(predictions: DataFrame) -> bool:
    return "forecast_run_id" in predictions.columns


def latest_run_id(predictions: DataFrame) -> DataFrame:
    """At most one row: the newest run's id."""
    newest = predictions.filter(F.col("forecast_run_id").isNotNull()).agg(
        F.max(F.struct("created_at", "prediction_id", "forecast_run_id")).alias("m"))
    return newest.select(F.col("m.forecast_run_id").alias("forecast_run_id")).filter(
        F.col("forecast_run_id").isNotNull())


def latest_run(predictions: DataFrame) -> DataFrame:
    """All rows of the newest run, columns as stored."""
    # A single id: broadcasting it is bounded by construction.
    return predictions.join(F.broadcast(latest_run_id(predictions)), "forecast_run_id",
                            "left_semi").select(*predictions.columns)


def latest_predictions(predictions: DataFrame, limit: int = 24) -> DataFrame:
    """The newest run by horizon (NULL last), then target hour; ``hour_target`` as ``target_time``."""
    _check_limit(limit, 168)
    rows = latest_run(predictions)
    return rows.orderBy(F.col("horizon_hours").asc_nulls_last(), "hour_target",
                        "prediction_id").limit(limit).select(
        "prediction_id", "forecast_run_id", "horizon_hours",
        F.col("hour_target").alias("target_time"), "predicted_volume", "model_name",
        "confidence_lower", "confidence_upper", "risk_level", "note", "created_at")


def legacy_predictions(predictions: DataFrame, limit: int = 24) -> DataFrame:
    """A table without run columns: latest targets first."""
    _check_limit(limit, 168)
    return predictions.select("prediction_id", "hour_target", "predicted_volume",
                              "created_at").orderBy(
        F.col("hour_target").desc(), F.col("prediction_id").desc()).limit(limit).select(
        "prediction_id", F.col("hour_target").alias("target_time"), "predicted_volume",
        "created_at")


def read_predictions(predictions: DataFrame, limit: int = 24) -> DataFrame:
    """What a forecast reader is served from a table of either layout, with its ``position``.

    The newest run if the table records runs and has one, else the latest targets with
    NULL in the columns that only runs have.
    """
    if has_run_columns(predictions) and not latest_run_id(predictions).isEmpty():
        served = latest_predictions(predictions, limit)
        order = [F.col("horizon_hours").asc_nulls_last(), F.col("target_time"), F.col("prediction_id")]
    else:
        served = legacy_predictions(predictions, limit)
        order = [F.col("target_time").desc(), F.col("prediction_id").desc()]
    served = evolve_predictions(served.withColumnRenamed("target_time", "hour_target")) \
        .withColumnRenamed("hour_target", "target_time")
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order))  # at most 168 rows
    return served.select(
        place.alias("position"), "prediction_id", "forecast_run_id", "horizon_hours", "target_time",
        "predicted_volume", "model_name", "confidence_lower", "confidence_upper", "risk_level", "note", "created_at")


def next_hour_prediction(predictions: DataFrame, as_of) -> DataFrame:
    """The newest run's nearest target after ``as_of``, else its latest target."""
    rows = latest_run(predictions)
    future = F.col("hour_target") > ts_literal(as_of)
    return rows.orderBy(future.desc(), F.when(future, F.col("hour_target")).asc_nulls_last(),
                        F.col("hour_target").desc(), F.col("prediction_id").desc()).limit(1).select(
        F.col("predicted_volume").alias("predicted_attacks_next_hour"))


def future_predictions(predictions: DataFrame, as_of, n: int = 24) -> DataFrame:
    """The newest run's first ``n`` targets strictly after ``as_of``."""
    rows = latest_run(predictions).filter(F.col("hour_target") > ts_literal(as_of))
    return rows.orderBy("hour_target", "prediction_id").limit(n).select(
        F.col("hour_target").alias("predicted_hour"), "horizon_hours",
        F.col("predicted_volume").alias("predicted_attacks"),
        F.col("confidence_lower").alias("low_estimate"),
        F.col("confidence_upper").alias("high_estimate"), "risk_level", "model_name")


def evolve_predictions(predictions: DataFrame) -> DataFrame:
    """Bring any layout up to the current one, adding missing columns as NULL."""
    cols = []
    for field in PREDICTIONS.fields:
        if field.name in predictions.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return predictions.select(*cols)


def stamp_run(forecast: DataFrame, stored: DataFrame, run_id: str, created_at,
              model_name: str | None = None, note: str = "") -> DataFrame:
    """Forecast rows stamped as one run: one id, one creation time, ids after the stored max.

    ``run_id`` is made once by the caller (a per-row ``uuid()`` would give
    every row its own). Notes are cut to 255 characters.
    """
    base = stored.agg(F.coalesce(F.max("prediction_id"), F.lit(0))).first()[0]
    model = F.col("model_name") if model_name is None else F.lit(model_name)
    # One run has one row per horizon, so the ordering below spans at most
    # the forecast horizon.
    order = Window.partitionBy(F.lit(run_id)).orderBy("horizon_hours", "hour_target")
    return forecast.select(
        (F.lit(int(base)) + F.row_number().over(order)).cast("bigint").alias("prediction_id"),
        F.lit(run_id).alias("forecast_run_id"),
        F.col("horizon_hours").cast("int").alias("horizon_hours"),
        "hour_target",
        F.col("predicted_volume").cast("int").alias("predicted_volume"),
        model.cast("string").alias("model_name"),
        F.col("confidence_lower").cast("int").alias("confidence_lower"),
        F.col("confidence_upper").cast("int").alias("confidence_upper"),
        "risk_level",
        F.substring(F.lit(note or ""), 1, NOTE_WIDTH).alias("note"),
        ts_literal(created_at).alias("created_at"),
    )
