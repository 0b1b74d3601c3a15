import pytest
from hypothesis import settings

from tests.extracts import write_awkward_extract, write_extract
from tests.support import get_extract_path, create_local_session
from tillhouse.plans.lakehouse import Lakehouse

settings.register_profile(
    "spark", deadline=None, max_examples=8, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def lake(spark):
    return Lakehouse.scratch(spark)


@pytest.fixture(params=[False, True], ids=["by_path", "by_name"])
def any_lake(spark, request):
    return Lakehouse.scratch(spark, named=request.param)


@pytest.fixture(scope="session", params=["typical", "awkward", "empty"])
def any_extract(request, tmp_path_factory):
    if request.param == "typical":
        return get_extract_path("sf0.001")
    write = write_awkward_extract if request.param == "awkward" else write_extract
    return write(tmp_path_factory.mktemp(request.param))
