import os

import pytest
from pyspark.sql import SparkSession

from tripleframe.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    builder = (SparkSession.builder.master("local[4]").appName("tripleframe-tests")
               .config("spark.sql.shuffle.partitions", "4"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.config("spark.checkpoint.dir", checkpoints).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def triples_df(spark, rows):
    return spark.createDataFrame(rows, "s string, p string, o string")
