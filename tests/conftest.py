import pytest
from hypothesis import HealthCheck, settings

from chronoloom.session import build_session
from chronoloom.sources.schemas import SOURCE_SCHEMAS
from tests.odd_tables import generate_edge_case_tables
from tests.support import force_skew_handling, write_tables

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "2",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a non-UTC zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(params=["whole", "sliced"])
def slicing(request, spark):
    """Run a test once with plain windows and once with skew handling, which splits hot keys into slices."""
    if request.param == "whole":
        yield False
    else:
        with force_skew_handling(spark):
            yield True


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SOURCE_SCHEMAS, [])
    )
