import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from seclog.session import build_session

REPO = Path(__file__).resolve().parents[1]
# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(REPO), os.environ.get("PYTHONPATH", "")])

TABLES = [
    "web_lines",
    "auth_lines",
    "web_requests",
    "auth_events",
    "directory_entries",
    "directory_requests",
    "ip_verdicts",
]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "seclog-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="seclog-test-ckpt-"))
    yield session
    session.stop()


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request) -> str:
    return str(data_root() / request.param)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
