import os
import tempfile

import pytest

from feedyard.session import build_session

TABLES = ["raw_posts", "topic_messages", "repo_listings", "profile_responses", "archive_lines",
          "export_lines", "cell_puts", "stop_words"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="feedyard-tests", shuffle_partitions=4, conf={
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="feedyard-tests-"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="feedyard-job-")
