"""Models over the directory: brewery-type classification and geographic clustering."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.geo import haversine_km, valid_point
from strata.functions.text import normal_key, website_host, with_normal_lookup

log = logging.getLogger(__name__)


def labelled(current: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Current breweries with `label` (a known type code or null) and model text."""
    codes = type_codes.select(F.col("type_code").alias("label"))
    n = with_normal_lookup(current, ["brewery_type"], normal_key, "label_raw_")
    n = n.join(codes, F.col("label_raw_brewery_type") == F.col("label"), "left").drop("label_raw_brewery_type")
    host = F.coalesce(website_host(F.col("website_url")), F.lit(""))
    text = F.concat_ws(" ", F.lower(F.coalesce(F.col("name"), F.lit(""))),
                       F.regexp_replace(host, r"[.\-]", " "))
    return n.withColumn("text", text)


def type_pipeline(features: int = 1 << 14, smoothing: float = 0.5) -> Pipeline:
    """Words and word pairs of name and website host, hashed, multinomial naive Bayes.

    Naive Bayes fits in a single aggregation pass over the training rows.
    """
    tok = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2)
    bi = NGram(n=2, inputCol="words", outputCol="pairs")
    tf1 = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=features)
    tf2 = HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=features)
    vec = VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="features")
    idx = StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip")
    nb = NaiveBayes(featuresCol="features", labelCol="y", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[tok, bi, tf1, tf2, vec, idx, nb])


def train_type_classifier(current: DataFrame, type_codes: DataFrame, model_path: str | None = None):
    """Fit on labelled ids not ending in '0'; returns (model, predictions, holdout accuracy).

    Predictions cover the holdout (labelled ids ending in '0') and the ids
    without a known type; `predicted_type` is always a type code.
    """
    data = labelled(current, type_codes).checkpoint(eager=True)
    holdout = F.col("id").endswith("0")
    train = data.where(F.col("label").isNotNull() & ~holdout)
    model = type_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    labels = model.stages[-2].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    targets = data.where((F.col("label").isNotNull() & holdout) | F.col("label").isNull())
    # The label column only has to be indexable here; the true label is kept aside.
    scoring = targets.withColumnRenamed("label", "true_label").withColumn("label", F.lit(labels[0]))
    scored = to_text.transform(model.transform(scoring))
    scored = scored.select("id", "predicted_type", "true_label",
                           (F.col("true_label").isNotNull() & holdout).alias("in_holdout"))
    acc = scored.where("in_holdout").agg(F.avg((F.col("predicted_type") == F.col("true_label")).cast("double"))).first()[0]
    return model, scored.select("id", "predicted_type", "in_holdout"), acc


def load_type_classifier(path: str) -> PipelineModel:
    """A stored type classifier, for scoring later."""
    return PipelineModel.load(path)


def geo_kmeans_clusters(current: DataFrame, k: int = 12, seed: int = 7, max_rounds: int = 40) -> DataFrame:
    """k-means regions over the unit-sphere positions of located breweries.

    Output per brewery: its cluster, the cluster centre as latitude/longitude,
    and the great-circle distance to that centre. The centres are refined for at
    most `max_rounds` rounds; a warning is logged if they were still moving then.
    """
    p = current.where(valid_point(F.col("latitude"), F.col("longitude"))).select("id", "latitude", "longitude")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    xyz = p.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    # The iterations rescan their input, so the feature rows are stored once first.
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(xyz).checkpoint(eager=True)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=max_rounds).fit(vec)
    if model.summary.numIter >= max_rounds:
        log.warning("cluster centres were still moving after %s rounds", max_rounds)
    centres = [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())]
    cdf = current.sparkSession.createDataFrame(centres, "cluster int, cx double, cy double, cz double").select(
        "cluster",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_latitude"),
        F.degrees(F.atan2("cy", "cx")).alias("center_longitude"))
    out = model.transform(vec).select("id", "latitude", "longitude", F.col("cluster").cast("int")).join(cdf, "cluster")
    return out.select("id", "cluster", "center_latitude", "center_longitude",
                      haversine_km(F.col("latitude"), F.col("longitude"), F.col("center_latitude"),
                                   F.col("center_longitude")).alias("distance_km"))
