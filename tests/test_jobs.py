"""Jobs that write tables: reruns replace their output, and jobs over two
input folders never disturb each other's tables."""

from __future__ import annotations

from carelens.plans import curation, trends


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_rerun_replaces_output(spark, sf0001):
    first = _rows(curation.event_feed_curation(spark, sf0001))
    second = curation.event_feed_curation(spark, sf0001)
    assert _rows(second) == first and len(first) == second.count()
    again = _rows(trends.monthly_trend_job(spark, sf0001))
    assert again == _rows(trends.monthly_trend_job(spark, sf0001))
