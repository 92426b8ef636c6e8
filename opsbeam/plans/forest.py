"""The opt-in multivariate detector: feature vectors, attribution, isolation forest, signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsbeam.functions.text import fixed_decimals
from opsbeam.operators import features as feat
from opsbeam.operators import forest
from opsbeam.plans import incidents
from opsbeam.sources.ingest import valid_metric_points
from opsbeam.sources.tables import read_table

SCORE_CRITICAL = 0.6


def multivariate_signals_frame(flagged: DataFrame, attribution: DataFrame, features) -> DataFrame:
    """Signals for flagged vectors, naming the feature that deviates most from its window mean."""
    top = attribution.select("seq", F.col("top_features")[0].alias("top"))
    joined = flagged.select("seq", "entity", "ts", "score").join(top, "seq")
    description = F.concat(
        F.lit("multivariate outlier across " + ", ".join(features) + " (top factor: "),
        F.col("top.feature"), F.lit(", "), fixed_decimals(F.col("top.deviation"), 1),
        F.lit("σ from window mean)"))
    return joined.select(
        F.lit("multivariate").alias("kind"), "seq", "entity", description.alias("description"),
        F.when(F.col("score") > SCORE_CRITICAL, "critical").otherwise("warning").alias("severity"),
        "score", "ts", F.lit("iforest").alias("source_id"))


def multivariate_signals_from_points(points: DataFrame, features=feat.DEFAULT_FEATURES) -> DataFrame:
    vectors = feat.align_features(points, features).checkpoint()
    flagged = forest.forest_anomalies(vectors, dims=len(features))
    return multivariate_signals_frame(flagged, feat.feature_attribution(vectors, features), list(features))


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.align_features(valid_metric_points(read_table(spark, data_dir, "metric_points")))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vectors(spark, data_dir)


def feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_attribution(_vectors(spark, data_dir))


def forest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest.forest_anomalies(_vectors(spark, data_dir))


def multivariate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    points = valid_metric_points(read_table(spark, data_dir, "metric_points"))
    return multivariate_signals_from_points(points)


def multivariate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric, multivariate and log signals correlated into incidents, with status."""
    st = incidents.incident_state(spark, data_dir, features=list(feat.DEFAULT_FEATURES))
    return st.with_status().select(*incidents.INCIDENT_COLUMNS, "status")
