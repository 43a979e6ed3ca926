"""Learned views of driving: per-car profiles and a gear classifier.

Both train with Spark MLlib, whose estimators run distributed over the
partitions of the training frame.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.rules import MAX_RPM
from fleetlens.operators.rollups import fleet_rollup
from fleetlens.plans import base
from fleetlens.session import scratch_root

PROFILE_FEATURES = ("mean_speed", "high_rpm_share", "alert_share", "overspeed_share")
PROFILES = 4
SEED = 42


def car_features(flagged: DataFrame, fleet: DataFrame) -> DataFrame:
    """Per car of the fleet: mean speed, share of readings above the rpm limit, alert share
    and speeding share.  Cars with no non-null speed are left out."""
    partial = {"n": F.count(F.lit(1)), "speeds": F.count("speed"), "speed_sum": F.sum("speed"),
               "high_rpm": F.count_if(F.col("rpm") > MAX_RPM), "alerts": F.count_if("is_alert"),
               "overspeeds": F.count_if("overspeed")}
    n = F.sum("n")
    agg = fleet_rollup(flagged, fleet, {}, partial, ["car_id"], [
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
        (F.sum("high_rpm") / n).alias("high_rpm_share"),
        (F.sum("alerts") / n).alias("alert_share"),
        (F.sum("overspeeds") / n).alias("overspeed_share"),
        n.alias("readings")])
    return agg.where(F.col("mean_speed").isNotNull())


def cluster_driving_profiles(spark: SparkSession, data_dir: str, k: int = PROFILES) -> DataFrame:
    """Group cars into ``k`` driving profiles by k-means on standardised
    per-car features; one row per car with its features and profile.

    Fitting reads the features several times, so they are checkpointed to the shared folder and
    the messages are decoded once.
    """
    scratch_root(spark)
    feats = car_features(base.flagged(spark, data_dir), base.fleet(spark, data_dir)).checkpoint()
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="profile"),
    ]).fit(feats)
    return model.transform(feats).select("car_id", *PROFILE_FEATURES, "readings",
                                         F.col("profile").cast("int"))


TRAIN_SHARE_PERCENT = 80


def split_column() -> F.Column:
    """A stable train/test split by event, so that copies of one event fall on one side.

    Readings without an event id are split by their message position.
    """
    position = F.concat_ws(":", "topic_partition", "topic_offset")
    h = F.pmod(F.xxhash64(F.coalesce("event_id", position)), F.lit(100))
    return F.when(h < TRAIN_SHARE_PERCENT, F.lit("train")).otherwise(F.lit("test"))


def gear_classifier(spark: SparkSession, data_dir: str, max_depth: int = 10) -> DataFrame:
    """Train a decision tree that predicts the gear from speed and rpm on the
    training share of enriched readings, and score every reading with it.

    Returns each scored reading with its split (``train`` or ``test``) and
    predicted gear; accuracy on the ``test`` rows is the held-out accuracy.
    """
    rows = (base.enriched(spark, data_dir, keep=("topic_partition", "topic_offset"))
            .where(F.col("speed").isNotNull() & F.col("rpm").isNotNull()
                   & F.col("gear").isNotNull() & (F.col("gear") >= 0))
            .withColumn("split", split_column())
            .withColumn("label", F.col("gear").cast("double")))
    assembler = VectorAssembler(inputCols=["speed", "rpm"], outputCol="features")
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth,
                                  maxBins=64, seed=SEED)
    model = Pipeline(stages=[assembler, tree]).fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows)
    return scored.select("event_id", "car_id", "event_time", "speed", "rpm", "gear",
                         F.col("prediction").cast("int").alias("predicted_gear"), "split")
