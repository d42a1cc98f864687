"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from postflow.plans import feed_jobs
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_fetch_delay_exact_columns(spark, data_dir, which):
    import os

    tables = f"{data_dir}/{which}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {which} tables")
    report = feed_jobs.fetch_delay_report(spark, tables)
    assert_same_rows(report.select("subreddit", "fetches", "late_fetches", "max_delay_s"), tables, feed_jobs.FETCH_DELAY_EXACT_SQL)
    assert report.where("median_delay_s > max_delay_s OR late_share < 0 OR late_share > 1").count() == 0
