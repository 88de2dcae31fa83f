"""Tables kept as numbered versions: unfinished writes, and loads that run twice."""

import os
import tempfile

import pytest

from siteledger.plans import markets
from siteledger.sources.merge import latest_version, write_version


def test_unfinished_version_is_ignored_and_its_number_not_reused(spark):
    base = tempfile.mkdtemp(prefix="versions-")
    write_version(spark.range(3), base)
    half = write_version(spark.range(5), base)
    os.rename(f"{half}/_SUCCESS", f"{half}/_started")  # as if the writer had stopped
    assert latest_version(spark, base).count() == 3
    write_version(spark.range(7), base)
    assert latest_version(spark, base).count() == 7


@pytest.mark.parametrize("table, job", [
    ("daily_rates", markets.daily_rate_load),
    ("inflation_features", markets.inflation_features),
    ("fx_quotes", markets.fx_quote_load),
    ("ooh_index", markets.ooh_index_load),
    ("ooh_global_index", markets.ooh_global_index_load),
])
def test_second_load_changes_nothing(spark, odd_dir, table, job):
    target = tempfile.mkdtemp(prefix="loads-")
    first = job(spark, odd_dir, target_dir=target)
    second = job(spark, odd_dir, target_dir=target)
    assert first.count() > 0 and first.exceptAll(second).count() == second.exceptAll(first).count() == 0
    assert {r._action for r in latest_version(spark, f"{target}/{table}").select("_action").distinct().collect()} == {"unchanged"}
