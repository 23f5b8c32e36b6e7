"""Tests that corpus jobs match their reference SQL queries, where defined."""

from __future__ import annotations

import pytest

from ratechart.jobs import get_module_jobs
from ratechart.llm import jobs
from ratechart.llm.definitions import load_sql_definitions
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import write_corpus

JOBS = get_module_jobs(jobs)


@pytest.mark.parametrize("name", sorted(load_sql_definitions()))
def test_job_matches_reference_sql(spark, sample_dir, name):
    assert_same_rows(
        JOBS[name](spark, sample_dir), run_sql(load_sql_definitions()[name], sample_dir)
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, tmp_path, name):
    assert JOBS[name](spark, write_corpus(tmp_path)).collect() == []
