"""Compare each query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.catalog import discover_queries, has_sql
from tests.support import (
    assert_matches_sql,
    data_folder,
    run_sql_file,
    collect_sorted_rows,
)

# Queries that return generated IDs, mapped to the reference SQL for their remaining columns.
QUERIES_WITH_IDS = {
    "fact_songplays": "facts",
    "insert_select": "facts",
    "stream_songplays": "facts",
    "surrogate_key": "facts",
    "incremental_star_load": "facts_after_deliveries",
    "replay_rejected_plays": "recovered_facts",
    "compact_fact_loads": "compacted_facts",
    "trace_fact_sources": "fact_sources",
}
# The subset that returns multiple rows per fact, so IDs are not unique.
QUERIES_WITH_SHARED_IDS = {"trace_fact_sources"}
QUERIES_WITH_SQL = [
    name for name in discover_queries() if has_sql(name) or name in QUERIES_WITH_IDS
]
QUERIES_WITHOUT_SQL = [
    name for name in discover_queries() if name not in QUERIES_WITH_SQL
]


@pytest.fixture(scope="module")
def folders(odd_folder, empty_folder) -> dict[str, str]:
    return {"sample": data_folder("sf0.001"), "odd": odd_folder, "empty": empty_folder}


@pytest.fixture(scope="module")
def results(request, spark, unusual_spark, folders):
    """Yield futures for the selected queries, run concurrently because small jobs mostly wait."""

    def run_query(name: str, dataset: str):
        session = unusual_spark if dataset == "odd" else spark
        return discover_queries()[name](session, folders[dataset]).toArrow()

    selected = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, tables):
    result = results[name, tables].result()
    if name in QUERIES_WITH_IDS:
        ids = result["songplay_id"].to_pylist()
        assert len(set(ids)) == len(ids) or name in QUERIES_WITH_SHARED_IDS
        assert min(ids, default=1) >= 1
        if "id_before" in result.column_names:
            assert result["id_before"].to_pylist() == ids
        result = result.drop_columns(
            list({"songplay_id", "id_before"} & set(result.column_names))
        )
    assert_matches_sql(result, QUERIES_WITH_IDS.get(name, name), folders[tables])


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_edge_case_and_empty_tables(results, name, tables):
    fixed_row_counts = {"schema_report": 59, "forecast_hourly_plays": 168}
    row_count = results[name, tables].result().num_rows
    if name in fixed_row_counts:
        assert row_count == fixed_row_counts[name]
    else:
        assert (row_count > 0) == (tables == "odd")


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in discover_queries().values())


def test_sorted_queries_return_rows_in_order(unusual_spark, folders):
    def collect_column(query: str, column: str) -> list:
        return [
            row[column]
            for row in discover_queries()[query](
                unusual_spark, folders["sample"]
            ).collect()
        ]

    for names in (
        collect_column("sort_ascending", "title"),
        collect_column("schema_report", "table_name"),
    ):
        assert len(set(names)) > 1 and names == sorted(names)
    plays = dict(
        collect_sorted_rows(run_sql_file("plays_by_artist", folders["sample"]))
    )
    assert collect_column("sort_by_aggregate", "artist") == sorted(
        plays, key=lambda a: (-plays[a], a)
    )
