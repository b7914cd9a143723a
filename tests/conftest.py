import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("rowtide-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Jobs write below spark.checkpoint.dir; name a scratch folder only where none is set.
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


EVENT_DDL = "event_id bigint, event_ts timestamp_ntz, payload string, updated_ts timestamp_ntz"


def t(hh, mm, ss=0, us=0):
    """A time on 2026-01-01, the day of the seed events."""
    return dt.datetime(2026, 1, 1, hh, mm, ss, us)


# The five seed events of the replication demo; events 3 and 4 share a watermark and event 4 was
# "updated" before it happened.
SEED_EVENTS = [
    (1, t(9, 0), '{"type":"signup"}', t(9, 5)),
    (2, t(9, 10), '{"type":"purchase"}', t(9, 15)),
    (3, t(9, 20), '{"type":"refund"}', t(9, 20)),
    (4, t(9, 25), '{"type":"purchase"}', t(9, 20)),
    (5, t(9, 30), '{"type":"support"}', t(9, 40)),
]

# The eight seed clients; 102 and 103 share a score.
SEED_CLIENTS = [
    (101, "99.50", "Europe/Moscow"),
    (102, "95.00", "Europe/Moscow"),
    (103, "95.00", "Asia/Yekaterinburg"),
    (104, "90.25", "Europe/Samara"),
    (105, "88.00", "Asia/Novosibirsk"),
    (106, "81.30", "Europe/Moscow"),
    (107, "75.00", "Asia/Yekaterinburg"),
    (108, "72.10", "Europe/Samara"),
]


@pytest.fixture()
def seed_events(spark):
    return spark.createDataFrame(SEED_EVENTS, EVENT_DDL)


@pytest.fixture()
def seed_clients(spark):
    from decimal import Decimal

    rows = [(i, Decimal(s), z) for i, s, z in SEED_CLIENTS]
    return spark.createDataFrame(rows, "client_id bigint, client_score decimal(10,2), time_zone string")
