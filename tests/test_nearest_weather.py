"""The nearest weather report of every counted hour, against all reports."""

from __future__ import annotations

import pytest

from roadstat.jobs import nearest_weather as N
from tests.compare import assert_same_rows
from tests.conftest import duck_views, table_folder


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_reports_equal_a_search_of_all(spark, name):
    folder = table_folder(name)
    found = N.nearest_weather_report(spark, folder)
    assert_same_rows(found, duck_views(folder), N.NEAREST_WEATHER_REPORT_SQL, name)
    other = found.where("reporting_code != local_authority_ons_code").count()
    assert 0 < other < found.count()


def test_many_reports_make_one_offer_for_each_hour(spark):
    # 600 reports of one place between 12:00 and 12:10.
    reports = spark.range(600).selectExpr("1 AS other_id", "12 * 3600 + id AS second")
    offers = {r["hour"]: r["apart"] for r in N.best_by_hour(reports).collect()}
    assert offers == {9: 21601, 10: 14401, 11: 7201, 12: 0, 13: 6002, 14: 13202, 15: 20402}
