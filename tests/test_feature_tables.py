"""Tests for windows, labels and features against worked examples and a brute-force reference implementation."""

import random
import statistics
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from spendcast.columns import (
    FUTURE_CLASS,
    FUTURE_VALUE,
    RECENCY_FREQUENCY_COLUMNS,
    SPLIT,
    WINDOW_KEY,
)
from spendcast.functions.transforms import MAX_BITMASK_VALUES
from spendcast.operators import windows
from spendcast.operators.feature_tables import LABEL_COLUMNS, feature_table, label_table
from spendcast.operators.features import (
    FeatureSet,
    detect_column_roles,
    find_vocabularies,
)
from spendcast.operators.transactions import CUSTOMER, DAY, get_valid_purchases
from spendcast.queries.features import sample_monthly_windows
from spendcast.settings import Settings
from tests.samples import LOG_SCHEMA, TEN_DAY_SETTINGS, make_boundary_log, day
from tests.support import assert_rows, assert_same_rows, run_sql, to_pandas

CHECKED_FEATURES = (
    *RECENCY_FREQUENCY_COLUMNS,
    "sum_value",
    "avg_value",
    "sum_promo",
    "n_distinct_channel",
    "unique_list_channel",
)
SIGNUP_TRIGGER_SETTINGS = replace(
    TEN_DAY_SETTINGS, trigger_date_column="signup", wait_days=3
)


@pytest.fixture(scope="module")
def log(spark):
    return make_boundary_log(spark)


def test_first_purchase_rows(log):
    table = feature_table(log, TEN_DAY_SETTINGS, "train_first_purchase")
    assert_rows(
        table.select(*WINDOW_KEY, *LABEL_COLUMNS, *CHECKED_FEATURES),
        [
            (
                "B",
                day("02-11"),
                10.0,
                1,
                "VALIDATE",
                0,
                0,
                2,
                60.0,
                30.0,
                1,
                2,
                "app web",
            ),
            ("C", day("03-01"), 1.0, 0, "TEST", 0, 0, 1, 8.0, 8.0, None, 0, None),
            ("D", day("03-08"), -20.0, 0, "TEST", 0, 0, 1, 50.0, 50.0, 1, 1, "app"),
        ],
    )


def test_require_full_lookahead_only_affects_training(log):
    settings = replace(TEN_DAY_SETTINGS, require_full_lookahead=True)
    assert_rows(
        feature_table(log, settings, "train_first_purchase").select("customer_id"),
        ["B", "C"],
    )
    assert_rows(
        feature_table(log, settings, "score_first_purchase").select("customer_id"),
        ["B", "C", "D"],
    )


def test_latest_rows(log):
    assert_rows(
        feature_table(log, TEN_DAY_SETTINGS, "score_latest").select(
            *WINDOW_KEY, *CHECKED_FEATURES
        ),
        [
            ("A", day("03-11"), 0, 0, 1, 5.0, 5.0, 0, 1, "web"),
            ("C", day("03-11"), 6, 10, 2, 9.0, 4.5, 0, 1, "web"),
            ("D", day("03-11"), 1, 3, 3, 30.0, 15.0, 1, 2, "app web"),
        ],
    )


def test_triggered_rows(log):
    training_df = feature_table(log, SIGNUP_TRIGGER_SETTINGS, "train_rolling").select(
        *WINDOW_KEY, *LABEL_COLUMNS, *CHECKED_FEATURES
    )
    assert_rows(
        training_df,
        [("B", day("02-14"), 106.0, 1, "TEST", 2, 3, 3, 64.0, 64 / 3, 1, 2, "app web")],
    )
    scoring_df = feature_table(log, SIGNUP_TRIGGER_SETTINGS, "score_latest").select(
        *WINDOW_KEY, *CHECKED_FEATURES
    )
    assert_rows(scoring_df, [("D", day("03-11"), 1, 3, 3, 30.0, 15.0, 1, 2, "app web")])


def test_rolling_totals(log):
    table = to_pandas(feature_table(log, TEN_DAY_SETTINGS, "train_rolling"))
    row_counts = table.groupby(["customer_id", SPLIT]).size().to_dict()
    assert row_counts == {("A", "VALIDATE"): 11, ("B", "TEST"): 20, ("C", "TRAIN"): 1}
    assert (table.future_value.sum(), table.count_transactions.sum()) == (1065, 65)


def random_rows(seed):
    rng = random.Random(seed)

    def random_date():
        return day("01-01") + timedelta(days=rng.randrange(40))

    return [
        (
            rng.choice(["hot"] * 8 + list("abcdefghijklmno") + [None]),
            random_date() if rng.random() < 0.95 else None,
            rng.choice([None, 0.0, 1.0, -2.5, 0.5, 7.25, 100.0]),
            rng.choice([None, True, False]),
            rng.choice([None, "", "web", " web", "app"]),
            random_date() if rng.random() < 0.3 else None,
        )
        for _ in range(120)
    ]


def brute_force_rows(rows, settings):
    """Yield the expected row for each window, computed independently from the raw rows."""
    lookback = timedelta(settings.days_lookback)
    lookahead = timedelta(settings.days_lookahead)
    dated_rows = [row for row in rows if row[1]]
    min_date = min(row[1] for row in dated_rows)
    max_date = max(row[1] for row in dated_rows)
    triggers = {
        (row[0], row[5] + timedelta(settings.wait_days)) for row in rows if row[5]
    }
    for customer in {row[0] for row in rows} - {None}:
        for offset in range((max_date - lookahead - min_date - lookback).days + 1):
            window_date = min_date + lookback + timedelta(offset)
            lookback_rows = [
                row
                for row in dated_rows
                if row[0] == customer
                and window_date - lookback <= row[1] <= window_date
            ]
            if not lookback_rows or (
                settings.trigger_date_column and (customer, window_date) not in triggers
            ):
                continue
            future_value = sum(
                row[2] or 0
                for row in dated_rows
                if row[0] == customer
                and window_date < row[1] <= window_date + lookahead
            )
            days_since = [(window_date - row[1]).days for row in lookback_rows]
            values = [row[2] for row in lookback_rows if row[2] is not None]
            agg_funcs = (statistics.mean, max, statistics.median, statistics.pvariance)
            channels = sorted({row[4] for row in lookback_rows} - {None})
            yield (
                *(
                    customer,
                    window_date,
                    future_value,
                    int(future_value > 1),
                    min(days_since),
                    max(days_since),
                    len(lookback_rows),
                ),
                *(agg_func(values) if values else None for agg_func in agg_funcs),
                *(len(channels), " ".join(channels).strip() if channels else None),
            )


@pytest.mark.parametrize(
    ("lookback", "lookahead", "trigger"),
    [(0, 1, None), (3, 9, None), (12, 2, None), (6, 6, "signup"), (30, 30, None)],
)
def test_rolling_rows_match_brute_force(frame, lookback, lookahead, trigger):
    rows = random_rows(lookback)
    settings = Settings(
        days_lookback=lookback,
        days_lookahead=lookahead,
        ignore_columns=("promo",),
        numeric_transforms=("AVG", "max", "median", "var_pop"),
        exclude_columns=("lookback_start", "lookahead_start", "lookahead_stop", SPLIT),
        trigger_date_column=trigger,
        wait_days=2,
    )
    table = feature_table(frame(rows, LOG_SCHEMA), settings, "train_rolling")
    assert_rows(table, brute_force_rows(rows, settings))


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(
    ("block_rows", "trigger"), [(1, None), (7, None), (7, "signup")]
)
def test_blockwise_medians_match_brute_force(frame, monkeypatch, block_rows, trigger):
    monkeypatch.setattr("spendcast.operators.medians.BLOCK_ROWS", block_rows)
    rows = (
        random_rows(block_rows)
        + [("blank", day("01-20"), None, None, None, day("01-20"))] * 9
    )
    settings = Settings(
        days_lookback=9,
        days_lookahead=3,
        ignore_columns=("promo",),
        numeric_transforms=("avg", "max", "median", "var_pop"),
        exclude_columns=("lookback_start", "lookahead_start", "lookahead_stop", SPLIT),
        trigger_date_column=trigger,
        wait_days=2,
    )
    table = feature_table(frame(rows, LOG_SCHEMA), settings, "train_rolling")
    assert_rows(table, brute_force_rows(rows, settings))


def test_median_can_be_combined_with_another_named_aggregate(log):
    def build_table(*transforms):
        return feature_table(
            log,
            replace(TEN_DAY_SETTINGS, numeric_transforms=transforms),
            "train_rolling",
        )

    expected = build_table("median", "avg")
    assert_same_rows(build_table("median", "mean").toDF(*expected.columns), expected)


def test_no_leakage_between_features_and_labels(log):
    cutoff_date = lit(day("02-15"))

    def get_cutoff_window(df):
        return feature_table(df, TEN_DAY_SETTINGS, "train_rolling").where(
            col("window_date") == cutoff_date
        )

    def inflate_values(condition):
        return log.withColumn("value", when(condition, 999.0).otherwise(col("value")))

    baseline_df = get_cutoff_window(log)
    assert_same_rows(
        get_cutoff_window(inflate_values(col("date") > cutoff_date)).drop(
            *LABEL_COLUMNS
        ),
        baseline_df.drop(*LABEL_COLUMNS),
    )
    key_and_label_columns = (*WINDOW_KEY, *LABEL_COLUMNS)
    assert_same_rows(
        get_cutoff_window(inflate_values(col("date") <= cutoff_date)).select(
            *key_and_label_columns
        ),
        baseline_df.select(*key_and_label_columns),
    )


def test_scoring_features_match_training_features(log):
    cutoff_date = lit(day("02-21"))
    training_df = feature_table(log, TEN_DAY_SETTINGS, "train_rolling").where(
        col("window_date") == cutoff_date
    )
    scoring_df = feature_table(
        log.where(col("date") <= cutoff_date), TEN_DAY_SETTINGS, "score_latest"
    )
    assert_same_rows(training_df.drop(*LABEL_COLUMNS), scoring_df)


def test_labels_sum_decimals_exactly_and_include_customers_with_null_dates(frame):
    amounts = {"01-01": "5.00", "01-02": "4.40", "01-03": "-3.40"}
    rows = [
        (1, day(month_day), Decimal(amount)) for month_day, amount in amounts.items()
    ] + [(2, None, Decimal(9))]
    log = frame(rows, "customer_id int, date date, value decimal(12, 2)")
    labels = label_table(log, Settings(days_lookback=0, days_lookahead=2))
    actual = labels.select("customer_id", FUTURE_VALUE, FUTURE_CLASS)
    assert_rows(actual, [("1", 1.0, 0), ("2", 0.0, 0)], tolerance=0)


def test_stddev_is_numerically_stable_for_large_values(frame):
    values = {
        "wide": [1e9 + 0.25, 1e9 + 0.5, 1e9 + 1.5],
        "flat": [0.1] * 3,
        "single": [None, None, 2.0],
    }
    rows = [
        (customer, day(f"01-0{n}"), x)
        for customer, amounts in values.items()
        for n, x in enumerate([*amounts, 0.0], start=1)
    ]
    settings = Settings(
        days_lookback=2, days_lookahead=1, numeric_transforms=("stddev",)
    )
    table = feature_table(
        frame(rows, "customer_id string, date date, value double"),
        settings,
        "train_rolling",
    )
    expected = [
        ("wide", statistics.stdev(values["wide"])),
        ("flat", 0.0),
        ("single", None),
    ]
    assert_rows(table.select("customer_id", "stddev_value"), expected, tolerance=1e-14)


def test_stddev_collects_partial_moments_only_for_multi_value_days(frame):
    values = [
        ("01-01", 1e9 + 0.25),
        ("01-02", 1e9 + 0.5),
        ("01-02", 1e9 + 1.5),
        ("01-03", 1e9 + 2.75),
    ]
    log = frame(
        [("a", day(month_day), value) for month_day, value in values],
        "customer_id string, date date, value double",
    )
    settings = Settings(numeric_transforms=("stddev",))
    features = FeatureSet(log.schema, settings, for_merging=True)
    daily_df = (
        get_valid_purchases(log, settings, features.inputs)
        .groupBy(CUSTOMER, DAY)
        .agg(*features.of_rows())
    )
    assert (
        len(daily_df.agg(features.of_parts()["_input0_moments"]).first()[0].larger) == 1
    )
    stddev_df = features.finish(features.merge(daily_df, CUSTOMER)).select(
        "stddev_value"
    )
    assert_rows(
        stddev_df, [(statistics.stdev(value for _, value in values),)], tolerance=1e-14
    )


@pytest.mark.parametrize("count", [0, MAX_BITMASK_VALUES, MAX_BITMASK_VALUES + 1])
def test_text_features_are_complete_below_and_above_vocabulary_limit(frame, count):
    texts = [f"t{i:02}" for i in range(count)]
    rows = [
        ("a", day(f"01-0{1 + i % 2}"), 1.0, text)
        for i, text in enumerate([None, *texts, *texts])
    ]
    log = frame(
        [*rows, ("a", day("01-03"), 1.0, None)],
        "customer_id string, date date, value double, tag string",
    )
    settings = Settings(days_lookback=1, days_lookahead=1)
    assert ("tag" in find_vocabularies(log, settings)) == (count <= MAX_BITMASK_VALUES)
    table = feature_table(log, settings, "train_rolling")
    assert_rows(
        table.select("n_distinct_tag", "unique_list_tag"),
        [(count, " ".join(texts) or None)],
    )


def test_column_roles_are_inferred_from_types_with_arbitrary_column_names(frame):
    schema = "who int, `paid on` string, `net.amount` float, customer_id boolean, tags array<int>, note string"
    log = frame([(1, "2024-01-01", 2.5, True, [1], "x")], schema)
    settings = Settings(
        "who", "paid on", "net.amount", 0, 5, numeric_transforms=("sum",)
    )
    expected_roles = {
        "numeric": ["net.amount"],
        "boolean": ["customer_id"],
        "text": ["note"],
    }
    assert detect_column_roles(log.schema, settings) == expected_roles
    row = feature_table(log, settings, "score_first_purchase").first()
    assert (row["customer_id"], row["sum_net.amount"], row["sum_customer_id"]) == (
        "1",
        2.5,
        1,
    )


@pytest.mark.parametrize(
    ("changes", "kind", "message"),
    [
        ({}, "train_weekly", "Unknown kind"),
        (
            {"ignore_columns": ("value", "promo", "channel")},
            "score_latest",
            "No features",
        ),
        ({"text_transforms": ("mode",)}, "score_latest", "Unknown text transform"),
        (
            {"column_roles": {"dates": ["signup"]}},
            "score_latest",
            "Unknown column roles",
        ),
    ],
)
def test_invalid_table_config_raises(log, changes, kind, message):
    with pytest.raises(ValueError, match=message):
        feature_table(log, replace(TEN_DAY_SETTINGS, **changes), kind)


def test_weekly_windows_fall_on_mondays(log):
    dates = windows.calendar_windows(
        log, replace(TEN_DAY_SETTINGS, window_stride="week")
    ).select("window_date")
    assert_rows(dates.distinct(), [(day("02-12"),), (day("02-19"),), (day("02-26"),)])


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_monthly_windows_are_sampled_uniformly_from_eligible_windows(
    spark, folders, tables
):
    eligible = run_sql(
        folders[tables],
        """
        WITH tx AS (SELECT *, CAST(tx_time AS DATE) AS day FROM transaction_log),
        days AS (SELECT CAST(unnest(range(min(day) + 180, max(day) - 89, INTERVAL 1 DAY)) AS DATE) AS w FROM tx)
        SELECT CAST(customer_id AS VARCHAR) AS customer_id, w AS window_date,
            count(*) OVER (PARTITION BY customer_id) AS eligible_windows,
            count(*) FILTER (day <= w) AS count_transactions,
            CAST(sum(value) FILTER (day <= w) AS DOUBLE) AS sum_value,
            CAST(coalesce(sum(value) FILTER (day > w), 0) AS DOUBLE) AS future_value,
            percent_rank() OVER (PARTITION BY customer_id ORDER BY w) AS place
        FROM tx JOIN days ON day BETWEEN w - 180 AND w + 90
        WHERE dayofmonth(w) = 1 AND customer_id IS NOT NULL
        GROUP BY tx.customer_id, w HAVING count_transactions > 0
        """,
    ).to_pandas()
    sample = to_pandas(sample_monthly_windows(spark, folders[tables])).sort_values(
        list(WINDOW_KEY)
    )
    matched = sample.merge(eligible)
    assert (
        len(matched)
        == len(sample)
        == eligible.groupby("customer_id").size().clip(upper=10).sum()
    )
    assert (sample.window_no == sample.groupby("customer_id").window_date.rank()).all()
    assert matched[matched.eligible_windows > 10].place.mean() == pytest.approx(
        0.5, abs=0.03
    )
