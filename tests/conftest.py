import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]

TABLES = [
    "text_lines",
    "languages",
    "stopword_entries",
    "corpus_files",
    "line_arrivals",
    "documents",
]


def sf_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("wordloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wordloom-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return sf_dir("odd")


def duck(root: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """Comparable form of a Spark or DuckDB value."""
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return sorted((norm(r) for r in df.collect()), key=repr)


def assert_matches_sql(df, root, sql, rel=1e-9):
    cols, expected = duck(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_of(df)
    want = sorted((norm(r) for r in expected), key=repr)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        if a != b:
            assert len(a) == len(b), (a, b)
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float):
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (a, b)
                else:
                    assert x == y, (a, b)
