"""Row order of the queries whose result is a ranked or time-ordered list."""

from __future__ import annotations

import pytest

from bazaar.operators import demo_sql as DS
from bazaar.operators import health_sql as HS
from bazaar.operators import metrics_sql as XS
from bazaar.plans import queries as Q
from tests.duck import _text, duck_frame

ORDERED = [
    (Q.revenue_trend, XS.REVENUE_TREND_SQL), (Q.segment_breakdown, XS.SEGMENT_BREAKDOWN_SQL),
    (Q.top_states, XS.TOP_STATES_SQL), (Q.delivery_breakdown, XS.DELIVERY_BREAKDOWN_SQL),
    (Q.payment_breakdown, XS.PAYMENT_BREAKDOWN_SQL), (Q.top_categories, XS.TOP_CATEGORIES_SQL),
    (Q.orders_by_weekday, XS.ORDERS_BY_WEEKDAY_SQL), (Q.status_counts, XS.STATUS_COUNTS_SQL),
    (Q.delivered_tier_counts, XS.DELIVERED_TIER_COUNTS_SQL), (Q.segment_counts, XS.SEGMENT_COUNTS_SQL),
    (Q.payment_counts, XS.PAYMENT_COUNTS_SQL), (Q.segment_revenue, XS.SEGMENT_REVENUE_SQL),
    (Q.fastest_states, XS.FASTEST_STATES_SQL), (Q.slowest_states, XS.SLOWEST_STATES_SQL),
    (Q.busiest_weekdays, XS.BUSIEST_WEEKDAYS_SQL), (Q.payment_revenue, XS.PAYMENT_REVENUE_SQL),
    (Q.run_history, HS.RUN_HISTORY_SQL), (Q.recent_activity, HS.RECENT_ACTIVITY_SQL),
    (Q.demo_daily_revenue, DS.DEMO_DAILY_REVENUE_SQL),
]


@pytest.mark.parametrize("query,sql", ORDERED, ids=[q.__name__ for q, _ in ORDERED])
def test_rows_come_in_the_stated_order(spark, data_dir, query, sql):
    folder = f"{data_dir}/odd"
    got = [tuple(_text(v) for v in row) for row in query(spark, folder).toPandas().itertuples(index=False)]
    want = [tuple(_text(v) for v in row) for row in duck_frame(sql, folder).itertuples(index=False)]
    assert got == want
