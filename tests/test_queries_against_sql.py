"""Compare every query that has reference SQL against DuckDB on sample, fuzzed and empty inputs."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.sources.schemas import SCHEMAS
from tests.builders import write_inputs
from tests.hostile import FuzzInputGenerator
from tests.support import assert_same_rows, connect_duckdb

MODULES = (
    "overview",
    "events",
    "users",
    "journey",
    "store",
    "ads",
    "video",
    "social",
    "streams",
)


def discover_sql_queries():
    for module_name in MODULES:
        module = importlib.import_module(f"tallyhouse.queries.{module_name}")
        sql_module = importlib.import_module(f"{module.__name__}_sql")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if (
                query.__module__ == module.__name__
                and name[0] != "_"
                and hasattr(sql_module, name.upper())
            ):
                yield name, (query, getattr(sql_module, name.upper()))


QUERIES = dict(discover_sql_queries())


@pytest.fixture(scope="module", params=["sample", "hostile", "empty"])
def comparisons(request, spark, data_root, tmp_path_factory):
    """Yield one comparison future per selected query. Small jobs leave most cores idle, so they run concurrently."""
    data_dir = data_root / "sf0.01"
    if request.param != "sample":
        data_dir, generator = tmp_path_factory.mktemp(
            request.param
        ), FuzzInputGenerator(1)
        use_fuzz_data = request.param == "hostile"
        write_inputs(
            data_dir,
            {
                name: getattr(generator, name)() if use_fuzz_data else []
                for name in SCHEMAS
            },
        )

    def compare(query, sql):
        assert_same_rows(query(spark, str(data_dir)), connect_duckdb(data_dir), sql)

    selected_ids = {
        getattr(item, "callspec", None) and item.callspec.id
        for item in request.session.items
    }
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(compare, *QUERIES[name])
        for name in QUERIES
        if f"{request.param}-{name}" in selected_ids
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
