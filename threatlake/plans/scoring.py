"""Attacker scoring jobs: features, risk, scaling, clustering, write-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake import settings
from threatlake.operators import clustering as cl
from threatlake.operators import features as ft
from threatlake.operators import history
from threatlake.session import ensure_checkpoint_dir
from threatlake.sources.storage import new_run_dir, read_days, store_days, write_table
from threatlake.sources.tables import read_table


def _tables(spark, root):
    return [read_table(spark, root, n) for n in ("attackers", "sessions", "auth_attempts", "commands")]


def attacker_activity(spark: SparkSession, root: str) -> DataFrame:
    return ft.attacker_activity(*_tables(spark, root))


def attacker_features_joined(spark: SparkSession, root: str) -> DataFrame:
    return ft.features_from_tables(*_tables(spark, root), weighting="joined")


def attacker_features_exact(spark: SparkSession, root: str) -> DataFrame:
    return ft.features_from_tables(*_tables(spark, root), weighting="exact")


def fixed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept on disk, as population statistics read it again and again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _features(spark, root) -> DataFrame:
    return fixed(ft.features_from_tables(*_tables(spark, root)))


def log_minmax(spark: SparkSession, root: str) -> DataFrame:
    return ft.log_minmax(_features(spark, root))


def risk_score(spark: SparkSession, root: str) -> DataFrame:
    return ft.risk_score(_features(spark, root))


def clip_outliers(spark: SparkSession, root: str) -> DataFrame:
    return ft.clip_outliers(_features(spark, root))


def approx_clip_outliers(spark: SparkSession, root: str) -> DataFrame:
    return ft.feature_caps(_features(spark, root), exact=False)


def _standardized(spark, root) -> DataFrame:
    return fixed(ft.standardize(ft.clip_outliers(_features(spark, root))))


def standardize(spark: SparkSession, root: str) -> DataFrame:
    return _standardized(spark, root)


def fit_kmeans(spark: SparkSession, root: str, k: int = settings.KMEANS_K,
               starts: int = settings.KMEANS_STARTS) -> DataFrame:
    assigned, _, _ = cl.fit_kmeans(_standardized(spark, root), k, starts, settings.KMEANS_SEED)
    return assigned.select("src_ip", "cluster")


def _stored_labels(spark, root, points):
    attackers = read_table(spark, root, "attackers")
    labels = attackers.filter(F.col("cluster_group").isNotNull() & (F.col("cluster_group") != -1))
    return points.join(labels.select("src_ip", F.col("cluster_group").alias("label")), "src_ip")


def silhouette(spark: SparkSession, root: str) -> DataFrame:
    points = _standardized(spark, root)
    return cl.silhouette(_stored_labels(spark, root, points), "label")


def approx_silhouette(spark: SparkSession, root: str) -> DataFrame:
    points = _standardized(spark, root)
    return cl.approx_silhouette(_stored_labels(spark, root, points), "label").select("silhouette", "n_points")


def select_k(spark: SparkSession, root: str, starts: int = settings.KMEANS_STARTS) -> DataFrame:
    """Candidate k values with their silhouettes and the chosen one."""
    k, _, _, scores = cl.select_k(_standardized(spark, root), starts, settings.KMEANS_SEED)
    rows = [(int(kk), s, kk == k) for kk, s in scores] or [(int(k), None, True)]
    return spark.createDataFrame(rows, "k int, silhouette double, chosen boolean")


def assign_clusters(spark: SparkSession, root: str) -> DataFrame:
    points = _standardized(spark, root)
    centroids = cl.stored_centroids(points, read_table(spark, root, "attackers"))
    return cl.assign_clusters(points, centroids)


def apply_scores(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """New risk (unclipped features) and nearest stored cluster for featured attackers."""
    attackers = read_table(spark, root, "attackers")
    features = _features(spark, root)
    risk = ft.risk_score(features)
    points = ft.standardize(ft.clip_outliers(features))
    assigned = cl.assign_clusters(points, cl.stored_centroids(points, attackers))
    scores = risk.join(assigned.select("src_ip", "cluster"), "src_ip")
    updated = cl.apply_scores(attackers, scores)
    path = write_table(updated, new_run_dir(spark, "scores", out_dir), "attackers")
    return spark.read.parquet(path)


def score(attackers: DataFrame, features: DataFrame, model_dir: str | None = None,
          save_dir: str | None = None, starts: int = settings.KMEANS_STARTS,
          seed: int = settings.KMEANS_SEED):
    """The whole scoring step on frames; returns (updated attackers, chosen k or None).

    Fewer than two featured attackers change nothing. Risk uses unclipped
    features; clustering uses features clipped at their 99th percentile and
    standardised. A saved model (scaler and centres) is reused when given
    and when there are at least as many attackers as saved clusters;
    otherwise k is chosen afresh and, without a saved model, the new model
    is stored in ``save_dir``.
    """
    spark = attackers.sparkSession
    features = fixed(features)
    n = features.count()
    if n < 2:
        return attackers, None
    risk = ft.risk_score(features)
    clipped = ft.clip_outliers(features)
    saved = cl.load_model(spark, model_dir) if model_dir else None
    if saved is not None:
        stats, centroids = saved
        points = fixed(ft.standardize(clipped, stats))
        if n >= centroids.count():
            assigned = cl.assign_clusters(points, centroids)
            k = centroids.count()
        else:
            k, assigned, _, _ = cl.select_k(points, starts, seed)
    else:
        stats = ft.scaler_stats(clipped)
        points = fixed(ft.standardize(clipped, stats))
        k, assigned, centroids, _ = cl.select_k(points, starts, seed)
        if save_dir:
            cl.save_model(stats, centroids, save_dir)
    scores = risk.join(assigned.select("src_ip", "cluster"), "src_ip")
    return cl.apply_scores(attackers, scores), k


def score_attackers(spark: SparkSession, root: str, out_dir: str | None = None,
                    starts: int = settings.KMEANS_STARTS, model_dir: str | None = None) -> DataFrame:
    """Score and cluster every featured attacker and write the updated table and model.

    ``model_dir`` names the folder of a model saved by an earlier run, which is then used again.
    """
    attackers = read_table(spark, root, "attackers")
    features = ft.features_from_tables(*_tables(spark, root))
    run = new_run_dir(spark, "scoring", out_dir)
    updated, _ = score(attackers, features, model_dir, f"{run}/model", starts)
    path = write_table(updated, run, "attackers")
    return spark.read.parquet(path)


def save_load_model(spark: SparkSession, root: str, out_dir: str | None = None,
                    starts: int = settings.KMEANS_STARTS) -> DataFrame:
    """Fit, store and reload a model; report each attacker's cluster before and after reload."""
    features = _features(spark, root)
    clipped = ft.clip_outliers(features)
    stats = ft.scaler_stats(clipped)
    points = fixed(ft.standardize(clipped, stats))
    _, assigned, centroids, _ = cl.select_k(points, starts, settings.KMEANS_SEED)
    path = new_run_dir(spark, "model", out_dir)
    cl.save_model(stats, centroids, path)
    stats2, centroids2 = cl.load_model(spark, path)
    again = cl.assign_clusters(ft.standardize(clipped, stats2), centroids2)
    return assigned.select("src_ip", F.col("cluster").alias("fitted_cluster")).join(
        again.select("src_ip", F.col("cluster").alias("reloaded_cluster")), "src_ip")



def risk_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every attacker's risk at the end of every day, written by day and read back."""
    path = f"{new_run_dir(spark, 'history', out_dir)}/risk_history.parquet"
    store_days(history.risk_history(*_tables(spark, root)), path, "day")
    return read_days(spark, path).select("day", "src_ip", "risk_score", "change")
