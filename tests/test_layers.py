"""The layered refresh: reruns, empty input, restarts and path checks."""

import pytest

from strata.plans import layers as L
from strata.schema import SILVER_SCHEMA, SOURCE_FIELDS
from strata.session import new_work_path
from strata.sources.files import read_parquet

SCHEMA = "fetch_id long, run_id long, page int, attempt int, status int, body string"


def _pages(spark):
    # Made-up API responses for the test, with odd values: blank type, padded state,
    # comma-decimal and swapped coordinates, a repeated record.
    rec = ('{"id":"%s","brewery_type":"%s","state":"%s","longitude":"%s","latitude":"%s","name":"n"}')
    body1 = "[" + ",".join([rec % ("a", "micro", "Calvessa", "-117.5", "26.5"),
                            rec % ("b", "", " Calvessa", "45,12", "n/a"),
                            rec % ("a", "micro", "Calvessa", "-117.5", "26.5")]) + "]"
    body2 = "[" + rec % ("c", "Micro", "", "26.5", "-117.5") + ', {"id":"d","name":null}]'
    return spark.createDataFrame([(1, 7, 1, 1, 200, body1), (2, 7, 2, 1, 200, body2), (3, 7, 3, 1, 200, "[]")],
                                 SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_refresh_counts_and_rerun_is_identical(spark):
    pages, root = _pages(spark), new_work_path(spark, "refresh")
    first = _rows(L.full_refresh(spark, pages, root, 7))
    assert first == sorted([("micro", "Calvessa", 2), (None, " Calvessa", 0), ("Micro", None, 1), (None, None, 0)],
                           key=str)
    assert _rows(L.full_refresh(spark, pages, root, 7)) == first
    silver = read_parquet(spark, L.LayerPaths(root).silver, SILVER_SCHEMA)
    got = {r.id: (r.longitude, r.latitude) for r in silver.collect()}
    assert got["a"] == (-117.5, 26.5) and got["b"] == (None, None) and got["c"] == (26.5, -117.5)
    assert silver.columns == SOURCE_FIELDS
    assert spark.sql("SELECT count(*) AS n FROM gold_dataframe").first().n == 4


@pytest.mark.parametrize("stage", L.STAGES)
def test_resume_from_any_stage_equals_full_refresh(spark, stage):
    pages = _pages(spark)
    full = _rows(L.full_refresh(spark, pages, new_work_path(spark, "full"), 7))
    root = new_work_path(spark, "resume")
    paths = L.LayerPaths(root)
    L.reset_progress(spark, paths, 7, "landing")
    L.run_stages(spark, pages, paths, 7, L.STAGES[: L.STAGES.index(stage)])
    assert _rows(L.resume_refresh(spark, pages, root, 7, stage)) == full
    assert L.resume_point(spark, root, 7) is None
    assert _rows(L.resume_refresh(spark, pages, root, 7, stage)) == full


def test_resume_refuses_unfinished_earlier_stage(spark):
    root = new_work_path(spark, "resume")
    L.reset_progress(spark, L.LayerPaths(root), 7, "landing")
    with pytest.raises(RuntimeError):
        L.resume_refresh(spark, _pages(spark), root, 7, "silver")
    assert L.resume_point(spark, root, 7) == "landing"


def test_empty_landing_gives_empty_layers(spark):
    paths = L.LayerPaths(new_work_path(spark, "empty"))
    empty = new_work_path(spark, "empty-landing")
    spark.createDataFrame([], "value string").write.text(empty)
    L.bronze_job(spark, empty, paths.bronze)
    L.silver_job(spark, paths.bronze, paths.silver)
    assert L.gold_job(spark, paths.silver, paths.gold).count() == 0


def test_overlapping_paths_are_refused(spark):
    root = new_work_path(spark, "overlap")
    with pytest.raises(ValueError):
        L.silver_job(spark, f"{root}/bronze", f"{root}/bronze/silver")
    with pytest.raises(ValueError):
        L.gold_job(spark, f"{root}/t", f"{root}/t")


def test_refresh_of_an_empty_listing_empties_every_layer(spark):
    end = spark.createDataFrame([(1, 7, 1, 1, 200, "[]")], SCHEMA)
    assert L.full_refresh(spark, end, new_work_path(spark, "first"), 7).count() == 0
    root = new_work_path(spark, "again")
    paths = L.LayerPaths(root)
    assert L.full_refresh(spark, _pages(spark), root, 7).count() > 0
    assert L.full_refresh(spark, end, root, 7).count() == 0
    assert L.read_landing(spark, paths.landing).count() == 0
    assert read_parquet(spark, paths.silver, SILVER_SCHEMA).count() == 0
