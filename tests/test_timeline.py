"""Tests for which window frames are aggregated over a customer's timeline."""

import pytest

from spendcast.operators.feature_tables import rolling_training_table
from spendcast.settings import Settings
from tests.samples import day
from tests.support import assert_rows


@pytest.mark.parametrize("trigger", [None, "signup"])
def test_lookback_is_aggregated_only_on_window_dates(frame, configure, trigger):
    configure("spark.sql.ansi.enabled", "true")
    # Summing the last two days' points would overflow, but no window date requires that sum.
    points_by_day = {"01-01": 1, "01-02": 2, "01-03": 2**62, "01-04": 2**62}
    rows = [
        ("a", day(month_day), 1.0, points, day("01-02"))
        for month_day, points in points_by_day.items()
    ]
    transactions_df = frame(
        rows, "customer_id string, date date, value double, points long, signup date"
    )
    settings = Settings(
        days_lookback=1,
        days_lookahead=2,
        numeric_transforms=("sum",),
        trigger_date_column=trigger,
        wait_days=0,
    )
    features_df = rolling_training_table(transactions_df, settings)
    assert_rows(
        features_df.select("window_date", "sum_points", "future_value"),
        [(day("01-02"), 3, 2.0)],
    )
