import pytest

from platbook.session import build_session
from platbook.settings import DENSE_CELL_POINTS, GRAPH_CHUNK_ROWS, HOT_KEY_ROWS
from tests.awkward_data import write_fuzzed_copy
from tests.support import get_sample_dir, write_input_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session with low thresholds so that small inputs exercise the large-scale code paths."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS.key, 12)
    session.conf.set(DENSE_CELL_POINTS.key, 6)
    session.conf.set(GRAPH_CHUNK_ROWS.key, 40)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tiny_data():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory, small_data):
    return write_fuzzed_copy(small_data, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, tiny_data):
    return write_input_tables(tmp_path_factory.mktemp("empty"), tiny_data)


@pytest.fixture
def inputs(tmp_path, tiny_data):
    """Return a factory that writes an input data directory from the rows given for each table."""
    return lambda folder="inputs", **tables: write_input_tables(
        tmp_path / folder, tiny_data, **tables
    )
