import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from replaylake.session import build_session, temporary_settings
from replaylake.sources.snapshots import Draft
from tests.support.awkward_site import generate_edge_case_tables
from tests.support.rows import write_site
from tests.support.settings import CLUSTER_LIKE_SETTINGS, SMALL_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        **SMALL_DATA_SETTINGS,
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so the tests use one far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_site() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_site(tmp_path_factory) -> str:
    return write_site(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def make_site(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new directory, with all other tables empty."""
    return lambda **tables: write_site(tmp_path_factory.mktemp("site"), **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    configure(CLUSTER_LIKE_SETTINGS)


@pytest.fixture
def stop_at_publish(monkeypatch) -> Callable[..., None]:
    """Inject a failure into the n-th subsequent `Draft.publish` call, just before or just after it commits."""
    original_publish = Draft.publish

    def inject_failure(n: int, *, afterwards: bool = False) -> None:
        calls = []

        def failing_publish(draft: Draft) -> None:
            calls.append(draft)
            if afterwards or len(calls) != n:
                original_publish(draft)
            if len(calls) == n:
                raise InterruptedError("stopped on purpose")

        monkeypatch.setattr(Draft, "publish", failing_publish)

    return inject_failure
