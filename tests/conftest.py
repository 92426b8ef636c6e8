import os
import tempfile

import duckdb
import pytest

from opsbeam.session import build_session

TABLES = ("metric_points", "log_lines", "service_edges", "remediation_rules", "spans", "db_processes",
          "db_transactions", "db_lock_waits", "db_checks", "scaling_ticks", "work_items", "archive_files", "agent_points",
          "agent_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 8, "opsbeam-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="opsbeam-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
