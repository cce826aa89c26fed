"""The whole daily run over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatlake import settings
from threatlake.operators import clustering as cl
from threatlake.operators import features as ft
from threatlake.plans import forecasting, geolocation, ingest, scoring
from threatlake.schemas import TABLE_SCHEMAS
from threatlake.sources.storage import new_run_dir, write_table
from threatlake.sources.tables import read_existing, read_table


def save_stored_model(spark: SparkSession, stored: dict, folder: str) -> str | None:
    """Save the behaviour model that the stored clusters imply: scaler and cluster centres.

    Returns ``folder``, or None where nothing is saved because no attacker is in a cluster yet.
    """
    if stored["attackers"].where("cluster_group >= 0").isEmpty():
        return None
    clipped = ft.clip_outliers(_features(stored))
    stats = ft.scaler_stats(clipped)
    cl.save_model(stats, cl.stored_centroids(ft.standardize(clipped, stats), stored["attackers"]), folder)
    return folder


def _features(tables: dict) -> DataFrame:
    return ft.features_from_tables(*(tables[n] for n in ("attackers", "sessions", "auth_attempts", "commands")))


def daily_refresh(spark: SparkSession, root: str, as_of=settings.REFRESH_AS_OF,
                  out_dir: str | None = None) -> DataFrame:
    """Merge the logs, locate and rescore all attackers, forecast; returns the refreshed attackers.

    Everything after the merge works on the merged tables. Clusters come from the model of
    the tables before it, so a group keeps its number from day to day; where there are none
    yet, a first model is fitted. All results go into one fresh run folder; running again over merged tables adds no session, login or command.
    """
    run = new_run_dir(spark, "refresh", out_dir)
    stored = ingest.stored_entities(spark, root)
    model = save_stored_model(spark, stored, f"{run}/model")
    merge = f"{run}/merge"
    tables = ingest.merged_tables(spark, stored, ingest.merge_logs(spark, read_table(spark, root, "honeypot_lines"),
                                                                   stored, merge))
    located, detail = geolocation.geolocate(tables["attackers"], read_table(spark, root, "attacker_geolocation"),
                                            read_table(spark, root, "geo_lookups"), as_of)
    write_table(detail, run, "attacker_geolocation")
    scored, _ = scoring.score(located, _features(tables), model, f"{run}/model")
    path = write_table(scored, run, "attackers")
    forecasting.append_forecast(spark, root, tables["auth_attempts"], as_of, as_of, out_dir=run)
    return spark.read.parquet(path).select(
        "src_ip", "country", "isp", "cluster_group", "risk_score", "first_seen", "last_seen")


def first_refresh(spark: SparkSession, root: str, as_of=settings.REFRESH_AS_OF, out_dir: str | None = None,
                  model_dir: str | None = None) -> DataFrame:
    """Set up a new deployment from its log files alone; returns the scored attackers.

    Builds and writes all tables, fits the first behaviour model and forecasts. The model is
    saved in ``model_dir``, by default in the run's folder. If one is there already it is used
    again, so a second run over the same lines changes no row.
    """
    run = new_run_dir(spark, "first", out_dir)
    built = f"{run}/built"
    paths = ingest.backfill(spark, read_table(spark, root, "honeypot_lines"), read_table(spark, root, "country_ranges"), built)
    tables = {name: spark.read.parquet(paths[name]) for name in ("attackers", "sessions", "auth_attempts", "commands")}
    model_dir = model_dir or f"{run}/model"
    saved = read_existing(spark, f"{model_dir}/centroids.parquet")
    scored, _ = scoring.score(tables["attackers"], _features(tables), model_dir if saved is not None else None, model_dir)
    path = write_table(scored, run, "attackers")
    write_table(spark.createDataFrame([], TABLE_SCHEMAS["predictions"]), run, "predictions")
    forecasting.append_forecast(spark, root, tables["auth_attempts"], as_of, as_of, out_dir=run)
    return spark.read.parquet(path)
