import os

import pytest

from rarescore.operators import joins
from rarescore.session import session_builder
from tests.invented_tables import write_synthetic_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("rarescore-tests")
        .master("local[4]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def supplied_dir(data_root):
    """Directory of the supplied tables, at a scale factor large enough for training."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def invented_dir(tmp_path_factory):
    """Directory of small synthetic tables that cover many edge cases."""
    data_dir = tmp_path_factory.mktemp("invented")
    write_synthetic_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def output(tmp_path):
    """Path to an output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table query plans by disabling broadcast joins and partition coalescing."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)
