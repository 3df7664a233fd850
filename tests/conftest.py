import pytest

from clickweir.schemas import TABLE_SCHEMAS
from clickweir.session import build_session
from tests import made_up_tables
from tests.support import FolderTopic, ParallelPlanRunner, make_df, fixture_data_dir

# On a local disk, Spark's default checkpoint file manager spawns several shell processes per
# rename, and Hadoop already writes a checksum alongside each file.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **LOCAL_DISK_SETTINGS,
    }
    session = build_session("clickweir-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", params=["sf0.01", "odd", "empty"])
def runs(request, spark, tmp_path_factory):
    """Yield a runner that executes the selected tests' plans against one dataset."""
    dataset = request.param
    if dataset.startswith("sf"):
        data_dir = fixture_data_dir(dataset)
    else:
        data_dir = tmp_path_factory.mktemp(dataset)
        made_up_tables.write(data_dir, empty=dataset == "empty")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    plans = [
        params["plan"] for params in selected_params if params.get("runs") == dataset
    ]
    with ParallelPlanRunner(spark, data_dir, plans) as runner:
        yield runner


@pytest.fixture
def db(runs, plan):
    """Return a DuckDB connection with the input tables and the plan's output as `result`."""
    return runs.database_with_result(plan)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, tmp_path)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def products(spark):
    return make_df(spark, [(10, "Kettle")], TABLE_SCHEMAS["products"])
