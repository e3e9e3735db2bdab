"""Check each built-in query against its reference SQL, where one is defined."""

import importlib
import pkgutil

import pytest

import skerry.queries
from tests.helpers import assert_matches_sql


def find_queries_with_sql():
    for module_info in pkgutil.iter_modules(skerry.queries.__path__):
        module = importlib.import_module(f"skerry.queries.{module_info.name}")
        for attr_name, sql in vars(module).items():
            if attr_name.endswith("_SQL"):
                query_name = attr_name.removesuffix("_SQL").lower()
                yield pytest.param(getattr(module, query_name), sql, id=query_name)


@pytest.mark.parametrize("crawl", ["small_crawl", "odd_crawl"])
@pytest.mark.parametrize("query, sql", list(find_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, query, sql, crawl):
    data_dir = request.getfixturevalue(crawl)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
