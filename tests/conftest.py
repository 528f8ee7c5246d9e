import os
from pathlib import Path

import pytest

from churnwise.session import build_session

TABLES = [
    "account_raw", "account_db", "account_signups", "score_log", "score_requests",
    "scenario_overrides", "linear_scorer",
]


def data_root() -> Path:
    root = os.environ["TEST_DATA_DIR"]
    return Path(root)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("ckpt")
    s = build_session("local[4]", shuffle_partitions=4,
                      extra_conf={"spark.checkpoint.dir": str(ckpt),
                                  "spark.driver.memory": "4g"})
    s.sparkContext.setCheckpointDir(str(ckpt))
    yield s


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


def duck(base_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(base_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con
