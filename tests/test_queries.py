"""Check query results against brute-force references, plus schemas and plans, on clean and edge-case data."""

import re

import pytest

from fleetspark.queries import equivalents
from fleetspark.queries.catalogue import get_all_queries
from tests.bruteforce import forms, ledger, orders, reports, spares
from tests.support import assert_same_rows, load_schema_contracts

REFERENCE_IMPLEMENTATIONS = {
    name: impl
    for module in (forms, orders, spares, ledger, reports)
    for name, impl in vars(module).items()
}
QUERIES_WITH_REFERENCE = [
    pytest.param(query, id=name)
    for name, query in get_all_queries().items()
    if name in REFERENCE_IMPLEMENTATIONS
]
QUERIES_WITH_SQL_EQUIVALENT = [
    pytest.param(get_all_queries()[name], id=name) for name in equivalents.names()
]
QUERIES_WITH_SCHEMA_CONTRACT = [
    pytest.param(query, id=name)
    for name, query in get_all_queries().items()
    if name in load_schema_contracts()
]

# These IDs depend on imputed timestamps and are covered by the work-order job tests.
IGNORED_COLUMNS = {
    "work_orders_incremental": ["order_id"],
    "work_orders_backfill": ["order_id"],
}


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE)
def test_query_matches_reference(dataset, query):
    name = query.__name__
    assert_same_rows(
        dataset.answer(query),
        REFERENCE_IMPLEMENTATIONS[name](dataset.tables),
        IGNORED_COLUMNS.get(name, ()),
    )


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE)
def test_reference_returns_rows_for_edge_case_data(odd, query):
    assert list(REFERENCE_IMPLEMENTATIONS[query.__name__](odd.tables))


@pytest.mark.parametrize("query", QUERIES_WITH_SCHEMA_CONTRACT)
def test_query_matches_schema_contract(odd, query):
    odd.answer(query)
    assert odd.columns[query] == load_schema_contracts()[query.__name__]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL_EQUIVALENT)
def test_plan_has_no_cartesian_product_nested_loop_join_or_row_udf(dataset, query):
    dataset.answer(query)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", dataset.plans[query]
    )
