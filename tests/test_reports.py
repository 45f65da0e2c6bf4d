"""Check that reports on stored warehouse tables match their queries on the source data."""

from __future__ import annotations

import inspect

import pytest

from playmart.catalog import discover_queries
from playmart.jobs.staging import build_staging_warehouse
from playmart.jobs.star_tables import fill_facts
from playmart.model import FACT_SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from playmart.reports import REPORTS, run_report
from tests.support import assert_matches_sql

PARAMETER_BY_TABLE = {
    STAGING_EVENTS: "events",
    STAGING_SONGS: "songs",
    FACT_SONGPLAYS: "facts",
}


@pytest.fixture(scope="module")
def loaded(spark, odd_folder):
    warehouse = build_staging_warehouse(spark, odd_folder)
    fill_facts(warehouse, warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS))
    return warehouse


def test_report_signatures_match_registered_tables():
    assert REPORTS.keys() <= discover_queries().keys()
    for report, tables in REPORTS.values():
        bound = inspect.signature(report).bind(*tables)
        assert list(bound.arguments) == [PARAMETER_BY_TABLE[table] for table in tables]


@pytest.mark.parametrize(
    "name",
    [
        "artist_royalty_shares",
        "catalog_coverage",
        "fact_reconciliation",
        "song_skip_rates",
    ],
)
def test_report_on_stored_tables_matches_reference_sql(loaded, odd_folder, name):
    assert_matches_sql(run_report(loaded, name).toArrow(), name, odd_folder)
