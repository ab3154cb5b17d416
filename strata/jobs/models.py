"""Approximate summaries and learned models over the directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import current, feed
from strata.operators import approx as A
from strata.operators import learn as ML
from strata.session import new_work_path, read_table

log = logging.getLogger(__name__)


def approx_distinct_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct breweries ever listed per normalised state (HyperLogLog++)."""
    return A.approx_distinct_by_state(feed(spark, data_dir))


def approx_coordinate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate coordinate percentiles of current breweries per state."""
    return A.approx_coordinate_quantiles(current(spark, data_dir))


def approx_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated ten cities with the most landed rows (frequent-items sketch)."""
    return A.approx_top_cities(feed(spark, data_dir))


def brewery_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict brewery type from name and website; holdout ids end in '0'.

    The fitted model is stored for later scoring and the holdout accuracy logged.
    """
    model_path = new_work_path(spark, "type-model")
    _, preds, acc = ML.train_type_classifier(current(spark, data_dir), read_table(spark, data_dir, "type_codes"),
                                             model_path)
    log.info("brewery type holdout accuracy %.3f; model stored at %s", acc or 0.0, model_path)
    return preds


def geo_kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """k geographic clusters of current breweries with centres and distances."""
    return ML.geo_kmeans_clusters(current(spark, data_dir), k)
