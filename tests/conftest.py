import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.messy_tables import write_messy_tables

# The tests run many small queries, so fast JVM startup matters more than JIT optimisation.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Australia/Sydney")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        # Listing a few hundred local directories is faster on the driver than in a Spark job.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=7)


@pytest.fixture
def stop_once(monkeypatch):
    """Return a helper that makes a module's ``publish_table`` fail once, before writing a path with a given suffix."""

    def inject_failure(module, path_suffix):
        original_publish = module.publish_table
        pending_errors = [ConnectionError("stopped for the test")]

        def publish_or_fail(df, path, **options):
            if path.endswith(path_suffix) and pending_errors:
                raise pending_errors.pop()
            return original_publish(df, path, **options)

        monkeypatch.setattr(module, "publish_table", publish_or_fail)

    return inject_failure
