"""Tests for column expressions and settings."""

import hashlib
import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from spendcast.functions import dates, numbers, splits, text
from spendcast.operators.transactions import DayRange
from spendcast.settings import Settings
from tests.samples import day


@pytest.fixture
def apply(frame):
    def apply_to_values(func, data_type, values):
        result_df = frame([(value,) for value in values], f"x {data_type}").select(
            func(col("x"))
        )
        return [row[0] for row in result_df.collect()]

    return apply_to_values


def test_date_parsing_returns_null_for_malformed_or_invalid_dates(apply):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29\n",
        "0000-01-01",
        "",
        None,
    ]
    assert (
        apply(dates.iso_date, "string", ["2024-02-29", *invalid_dates])
        == [day("02-29")] + [None] * 7
    )
    invalid_dates = ["20230229", "2024029", "2024-02-29", "00000000", "202402290", None]
    assert (
        apply(dates.compact_date, "string", ["20240229", *invalid_dates])
        == [day("02-29")] + [None] * 6
    )


@pytest.mark.parametrize(
    ("stride", "expected"),
    [
        ("day", ["02-28", "02-29", "03-01", "03-02", "03-03", "03-04"]),
        ("week", ["03-04"]),
        ("month", ["03-01"]),
    ],
)
def test_date_sequence_follows_stride_and_is_null_for_reversed_range(
    apply, stride, expected
):
    def sequence_to_march_4th(start_date):
        return dates.date_sequence(start_date, lit(day("03-04")), stride)

    assert apply(sequence_to_march_4th, "date", [day("02-28"), day("03-05")]) == [
        list(map(day, expected)),
        None,
    ]


def test_rounding_matches_scaled_half_even(apply):
    rounded = apply(
        lambda x: numbers.round_half_even(x, 2),
        "double",
        [0.125, 0.135, 1.015, -2.675, None],
    )
    assert rounded == [0.12, 0.14, 1.01, -2.68, None]


def test_null_and_non_finite_handling(apply):
    values = [-1.0, math.nan, math.inf, None]
    assert apply(numbers.zero_if_missing, "double", values) == [
        -1.0,
        0.0,
        math.inf,
        0.0,
    ]
    assert apply(numbers.finite_or_null, "double", values) == [-1.0, None, None, None]
    assert apply(numbers.clip_negative, "double", [-1.0, 2.0, None]) == [0.0, 2.0, None]


def test_exceeds_threshold_tolerates_floating_point_error(apply):
    assert 4.4 - 3.4 > 1
    assert apply(
        lambda x: numbers.exceeds_threshold(x, 1), "double", [4.4 - 3.4, 1.0, 1.01]
    ) == [False, False, True]


def test_strings_are_joined_in_code_point_order_and_trimmed(apply):
    arrays = [["\U0001f4f1", "ｗ", "a", "B"], [" x　", "\t"], ["", "a"], [""], []]
    assert apply(text.joined_in_order, "array<string>", arrays) == [
        "B a ｗ \U0001f4f1",
        "x",
        "a",
        "",
        None,
    ]


def test_hash_buckets_are_reproducible_without_spark(apply):
    ids = [0, -5, 5_000_000_000]
    expected = [
        int(hashlib.md5(str(customer_id).encode()).hexdigest()[:8], 16) % 100
        for customer_id in ids
    ]
    assert apply(splits.hash_bucket, "bigint", ids) == expected


def test_split_proportions(spark):
    counts = dict(
        spark.range(50_000)
        .groupBy(splits.split_by_customer(col("id")))
        .count()
        .collect()
    )
    proportions = {name: count / 50_000 for name, count in counts.items()}
    assert proportions == pytest.approx(
        {"TEST": 0.16, "VALIDATE": 0.15, "TRAIN": 0.69}, abs=0.005
    )


def test_day_range_arithmetic():
    days = DayRange.between(date(1970, 1, 11), date(1970, 1, 21))
    assert (days, len(days), len(days.trimmed(6, 6))) == (DayRange(10, 20), 11, 0)
    assert days.outside(DayRange(12, 18)) == [DayRange(10, 11), DayRange(19, 20)]
    assert days.outside(DayRange(0, 30)) == []
    assert days.outside(DayRange(0, -1)) == [days]


@pytest.mark.parametrize(
    "wrong",
    [
        {"days_lookback": -1},
        {"days_lookahead": 0},
        {"window_stride": "hour"},
        {"holdout_month": "2024-13"},
        {"max_windows_per_customer": 0},
        {"days_lookbak": 3},
    ],
)
def test_invalid_settings_raise(wrong):
    with pytest.raises(ValueError):
        Settings.from_mapping(wrong)


def test_settings_round_trip_json_and_load_from_yaml(spark, tmp_path):
    settings = Settings(
        days_lookback=0, ignore_columns=("note", "é"), trigger_date_column="signup"
    )
    settings.save(spark, str(tmp_path / "new" / "settings.json"))
    assert Settings.load(spark, str(tmp_path / "new" / "settings.json")) == settings
    (tmp_path / "settings.yaml").write_text(
        "days_lookback: 0\nignore_columns: [note, é]\ntrigger_date_column: signup\n"
    )
    pytest.importorskip("yaml")
    assert Settings.load(spark, str(tmp_path / "settings.yaml")) == settings
