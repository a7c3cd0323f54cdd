import os
import tempfile

import duckdb
import pytest

from branchmart.session import checkpoint_root, local_session

TABLES = ["stock_payloads", "warehouses", "article_categories", "excluded_articles", "sales_lines",
          "export_files", "report_requests", "sales_branches", "export_calls"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app_name="branchmart-tests",
                            extra_conf={"spark.driver.memory": "8g"})
    checkpoint_root(session)  # a fresh local folder when the setting is absent
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def duck_views(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="branchmart-test-")
