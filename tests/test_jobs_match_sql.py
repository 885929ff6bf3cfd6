"""Verify that each job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from eventweir.jobs import all_jobs
from eventweir.jobs.sql import has_sql, load_sql
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import assert_same_rows, run_sql

JOBS = {name: job for name, job in all_jobs().items() if has_sql(name)}
# DuckDB reserializes these jobs' payloads, so they are compared as parsed JSON. Other tests check the exact bytes.
JSON_RESERIALIZING_JOBS = {
    "parse_envelopes",
    "ingest_publish_events",
    "enrich_purchases",
}


@pytest.fixture(scope="module")
def datasets(spark, cramped_spark, data_root, tmp_path_factory):
    """Map each dataset to its Spark session and directory. The edge-case dataset uses the skew-handling plans."""
    return {
        "sample": (spark, str(data_root / "sf0.01")),
        "awkward": (
            cramped_spark,
            write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows()),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Yield futures for the selected jobs, run concurrently because a single small job leaves most cores idle."""
    ensure_callback_server_started(spark.sparkContext._gateway)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]

    def run_job(name, dataset):
        return JOBS[name](*datasets[dataset]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["dataset"]): pool.submit(run_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
def test_job_matches_its_sql(results, datasets, name, dataset):
    expected = run_sql(datasets[dataset][1], load_sql(name))
    assert expected.num_rows > 0 or dataset == "empty"
    assert_same_rows(
        results[name, dataset].result(),
        expected,
        ["payload"] if name in JSON_RESERIALIZING_JOBS else [],
    )
