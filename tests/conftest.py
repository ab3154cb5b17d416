import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["brewery_feed", "api_pages", "extract_runs", "task_attempts", "type_codes", "geo_areas"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "4g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        elif v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    return v


def _split(row):
    exact = tuple(x for x in row if not isinstance(x, float))
    floats = tuple(x for x in row if isinstance(x, float))
    return exact, floats


def same_rows(a: Counter, b: Counter, rel: float = 1e-9) -> bool:
    """Multisets of rows equal, floats compared with a relative tolerance."""
    if sum(a.values()) != sum(b.values()):
        return False
    if a == b:
        return True
    ga, gb = {}, {}
    for bag_, groups in ((a, ga), (b, gb)):
        for row, n in bag_.items():
            exact, floats = _split(row)
            groups.setdefault(exact, []).extend([floats] * n)
    if ga.keys() != gb.keys():
        return False
    for k in ga:
        xs, ys = sorted(ga[k]), sorted(gb[k])
        if len(xs) != len(ys):
            return False
        for x, y in zip(xs, ys):
            if not all(math.isclose(p, q, rel_tol=rel, abs_tol=1e-9) for p, q in zip(x, y)):
                return False
    return True


def bag(pdf: pd.DataFrame, cols) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in pdf[list(cols)].itertuples(index=False, name=None))


def assert_same(sdf, sql: str, data_dir: str):
    got = sdf.toPandas()
    exp = duck(data_dir).execute(sql).df()
    assert list(exp.columns) == list(got.columns) or sorted(exp.columns) == sorted(got.columns)
    a, b = bag(got, sdf.columns), bag(exp, sdf.columns)
    assert same_rows(a, b), (f"rows spark={len(got)} sql={len(exp)} only_spark={list((a - b).elements())[:3]} "
                    f"only_sql={list((b - a).elements())[:3]}")
