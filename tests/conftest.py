import os

import pytest

from climarc.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(4, shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def store(spark, tmp_path):
    from climarc.sources.tables import TableStore

    return TableStore(spark, str(tmp_path / "tables"))


def lines_df(spark, lines, file="XQM00000001.dly", batch_id=1, modified_at="2020-01-01 00:00:00"):
    """dly_lines rows from a list of strings (line numbers from 1)."""
    from pyspark.sql import functions as F

    rows = [(file, batch_id, i + 1, modified_at, text) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "file string, batch_id bigint, line_no int, modified_at string, line string")
    return df.withColumn("modified_at", F.to_timestamp("modified_at"))


def record(station, year, month, element, values, flags=None):
    """A fixed-width record line; ``values`` maps day -> reading, other days
    are -9999; ``flags`` maps day -> 3 flag characters."""
    flags = flags or {}
    slots = "".join(f"{values.get(d, -9999):>5}{flags.get(d, '   ')}" for d in range(1, 32))
    return f"{station:<11}{year:04d}{month:02d}{element:<4}{slots}"
