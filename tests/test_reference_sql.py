"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from cabcarbon.plans import on_tables
from cabcarbon.plans.reference_sql import reference_queries
from cabcarbon.streaming import jobs as streaming_jobs
from tests.compare import assert_same_rows, duckdb_result

QUERIES = reference_queries()

# Queries that store tables or run streams; they take several seconds each, so
# they are compared on one scale.
STORING = {
    "load_trips",
    "clean_trips",
    "check_trip_rules",
    "enrich_trips",
    "enrich_trips_pattern",
    "write_report_files",
    "emissions_report",
    "files_to_reports",
    "rebuild_enriched_month",
    "resume_enrichment",
    "incremental_trip_load",
    "apply_new_month",
    "apply_new_factors",
    "best_stage_reports",
}
ODD = os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def query(name):
    """The query function of a name: a batch query over a data folder, or a streaming job."""
    return getattr(on_tables, name, None) or getattr(streaming_jobs, name)


def cases():
    """sf0.01 for every query; the small copy with NULLs and repeats for the others when present."""
    for name in sorted(QUERIES):
        yield pytest.param(name, "sf0.01", id=f"sf0.01-{name}")
        if ODD and name not in STORING and not name.startswith("stream_"):
            yield pytest.param(name, "odd", id=f"odd-{name}")


@pytest.mark.parametrize("name,scale", list(cases()))
def test_matches_reference_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    result = query(name)(spark, data_dir)
    columns, expected = duckdb_result(data_dir, QUERIES[name])
    assert columns == result.columns
    assert_same_rows([tuple(r) for r in result.collect()], expected)
