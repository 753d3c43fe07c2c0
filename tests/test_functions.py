"""Tests for column expressions against hand-computed expected values."""

from calendar import month_abbr
from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridtide.functions import cells, csv_text, frames, names, periods
from gridtide.functions.arithmetic import (
    finite_or_null,
    percent_change,
    row_mean,
    row_sum,
)
from gridtide.functions.draws import uniform
from gridtide.functions.movement import ensemble_vote, movement_label
from tests.support import table, values


def evaluate_over_window(spark, numbers, build_expression):
    df = table(
        spark, "key INT, n INT, x DOUBLE", *[(0, n, x) for n, x in enumerate(numbers)]
    )
    return values(df, build_expression(Window.partitionBy("key").orderBy("n")))


def assert_cell_results(spark, expression, cases):
    assert (
        dict(zip(cases, values(table(spark, "cell STRING", *cases), expression)))
        == cases
    )


def test_parse_number(spark):
    valid = {
        "1,234.50": 1234.5,
        " -5.5 ": -5.5,
        "+7": 7.0,
        "007": 7.0,
        "1" + "0" * 308: 1e308,
    }
    # Synthetic malformed values.
    invalid = [
        None,
        "",
        "-",
        "NaN",
        "inf",
        "1d",
        "1e3",
        "12,5",
        "1234,567",
        ".5",
        "5.",
        "5\n",
    ]
    invalid += ["\t5", "\N{MINUS SIGN}5", "\N{ARABIC-INDIC DIGIT FIVE}", "9" * 400]
    invalid += ["1" + ",000" * 20_000]
    assert_cell_results(
        spark, cells.parse_number("cell"), valid | dict.fromkeys(invalid)
    )


def test_safe_time_pattern_matches_only_parseable_timestamps(spark):
    # Synthetic values: every month and day, valid or not, with boundary and out-of-range times.
    days = list(
        product(["0000", "1582", "1900", "2023", "2024", "2999"], range(14), range(33))
    )
    months = ["jan", *month_abbr[1:], "Foo"]
    times = [
        "",
        " 0:30 AM",
        " 01:00 AM",
        " 12:59 PM",
        " 13:00 PM",
        " 1:60 AM",
        " 1:00",
        "\n",
    ]
    texts = [
        f"{months[m]} {d:0{width}}, {y}{time}"
        for (y, m, d), time, width in product(days, times, (1, 2))
    ]
    times = [
        "",
        " 00:00:00",
        " 23:59:59",
        " 24:00:00",
        " 02:60:00",
        " 02:30:60",
        " 02:30",
        "\n",
    ]
    texts += [f"{y}-{m:02}-{d:02}{time}" for (y, m, d), time in product(days, times)]
    is_safe = cells.matches_safe_time_pattern(F.col("cell"))
    safe_df = table(spark, "cell STRING", *texts).filter(is_safe)
    assert not values(safe_df.filter(cells.parse_time("cell").isNull()))
    typical = [
        "Feb 3, 2024 1:15 PM",
        "Feb 3, 2024",
        "2024-02-03 13:15:00",
        "2024-02-03",
    ]
    assert_cell_results(
        spark,
        is_safe,
        dict.fromkeys(typical, True) | dict.fromkeys([None, "", "-"], False),
    )


def test_parse_number_with_custom_formats(spark):
    decimal_comma = {"12,5": 12.5, "-1,250": -1.25, "3": 3.0, "12.5": None, "1,": None}
    assert_cell_results(
        spark, cells.parse_number("cell", cells.NumberFormat(",", None)), decimal_comma
    )
    ungrouped = {"1,234.50": None, "440.00": 440.0}
    assert_cell_results(
        spark, cells.parse_number("cell", cells.NumberFormat(".", None)), ungrouped
    )
    german = {"1.234,5": 1234.5, "1.5": None}
    assert_cell_results(
        spark, cells.parse_number("cell", cells.NumberFormat(",", ".")), german
    )


def test_parse_time(spark):
    valid = {
        "Feb 3, 2021": datetime(2021, 2, 3),
        " FEB 03, 2021 01:15 pm ": datetime(2021, 2, 3, 13, 15),
        "Feb 3, 2021 12:00 AM": datetime(2021, 2, 3),
        "Mar 26, 2023 2:30 AM": datetime(2023, 3, 26, 2, 30),
        "2023-03-26 02:30:59": datetime(2023, 3, 26, 2, 30, 59),
        " 2024-02-29 ": datetime(2024, 2, 29),
    }
    # Synthetic malformed values.
    invalid = [
        None,
        "",
        "junk",
        "Feb 29, 2023",
        "Foo 3, 2021",
        "February 3, 2021",
        "Feb 3, 21",
    ]
    invalid += [
        "Feb 3, 2021 0:15 AM",
        "Feb 3, 2021 13:15 PM",
        "Feb 0, 2021",
        "0000-01-01",
    ]
    invalid += ["2023-02-29", "2023-2-3", "2023-02-03T04:05:06", "2023-02-03 24:00:00"]
    invalid += ["2023-02-03 23:59:60", "2023-02-03\n"]
    assert_cell_results(spark, cells.parse_time("cell"), valid | dict.fromkeys(invalid))


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.datetimes(min_value=datetime(1000, 1, 1)), min_size=40, max_size=40))
def test_formatted_timestamps_round_trip(spark, times):
    times = [time.replace(second=0, microsecond=0, fold=0) for time in times]
    texts = [f"{time:%b %d, %Y %I:%M %p}" for time in times] + [
        str(time) for time in times
    ]
    assert (
        values(table(spark, "cell STRING", *texts), cells.parse_time("cell"))
        == times * 2
    )


def test_parse_time_strict_allows_nulls_and_raises_on_invalid_input(spark):
    parsed = cells.parse_time_strict("cell")
    assert_cell_results(spark, parsed, {None: None, "2021-02-03": datetime(2021, 2, 3)})
    with pytest.raises(Exception, match="Unreadable time in cell: junk"):
        values(table(spark, "cell STRING", "junk"), parsed)


def test_missing_to_null_replaces_only_a_standalone_dash(spark):
    assert_cell_results(
        spark,
        cells.missing_to_null(F.col("cell")),
        {" - ": None, "-5": "-5", "--": "--"},
    )


def test_header_rules_match_in_python_and_spark(spark):
    cleaned = {" Zone A [€/MWh] ": "Zone A [/MWh]", "€ x": " x", "\tx": "\tx"}
    assert {header: names.clean_name(header) for header in cleaned} == cleaned
    assert_cell_results(spark, names.clean_header(F.col("cell")), cleaned)
    time_cases = {
        "Start date": True,
        "TIMESTAMP": True,
        "Last update": True,
        "From": False,
    }
    assert {header: names.is_time_name(header) for header in time_cases} == time_cases
    assert_cell_results(spark, names.is_time_header(F.col("cell")), time_cases)
    assert_cell_results(
        spark,
        names.header_unit(F.col("cell")),
        {"a [€] [b]": "€", "a []": "", "] a [": None},
    )


def test_measure_names():
    assert (
        names.measure_name("Germany/Luxembourg [€/MWh] Original resolutions")
        == "germany"
    )
    assert names.measure_name(" France (export) [MWh] ") == "france_export"
    assert names.measure_name("Start date") == "start_date"


def test_split_and_join_quoted_csv_fields(spark):
    lines = {
        'a,"b,c",,"say ""hi""",""': ["a", "b,c", "", 'say "hi"', ""],
        "a,": ["a", ""],
        'a,"b': None,
    }
    assert_cell_results(spark, csv_text.split_quoted(F.col("cell"), ","), lines)
    rejoined = csv_text.join_cells(csv_text.split_quoted(F.col("cell"), ","))
    assert_cell_results(spark, rejoined, {'"a","b,c",,"x""y"': 'a,"b,c",,"x""y"'})


def test_formatted_numbers_round_trip_exactly(spark):
    numbers = [5 / 6, 1e-7, -71578546.31, 0.0, 1e22, None]
    formatted_df = table(spark, "x DOUBLE", *numbers).select(
        csv_text.format_number(F.col("x")).alias("cell")
    )
    assert values(formatted_df, cells.parse_number("cell")) == numbers


def test_periods(spark):
    times = [
        datetime(2023, 1, 1, 23, 59),
        datetime(2023, 1, 2),
        datetime(2023, 3, 26, 2, 30),
    ]
    df = table(spark, "x TIMESTAMP_NTZ", *times)
    assert values(df, periods.hour_start(F.col("x"))) == [
        time.replace(minute=0) for time in times
    ]
    assert values(df, periods.week_end(F.col("x"))) == [
        date(2023, 1, 1),
        date(2023, 1, 8),
        date(2023, 3, 26),
    ]
    assert values(df, periods.from_seconds(periods.to_seconds(F.col("x")))) == times
    with pytest.raises(ValueError, match="Unknown grain"):
        periods.period_label(F.col("x"), "fortnight")


def test_row_arithmetic_skips_nulls(spark):
    df = table(spark, "a DOUBLE, b DOUBLE, c DOUBLE", (2, None, 4), (None, None, None))
    assert values(df, row_mean("abc")) == [3, None]
    assert values(df, row_sum("abc")) == [6, 0]
    edge_cases_df = table(
        spark, "x DOUBLE", float("inf"), float("-inf"), float("nan"), 1.0
    )
    assert values(edge_cases_df, finite_or_null(F.col("x"))) == [None, None, None, 1]


def test_rolling_aggregates(spark):
    numbers = [1, 3, None, 7]
    assert evaluate_over_window(
        spark, numbers, lambda w: frames.rolling_mean(F.col("x"), w, 2)
    ) == [1, 2, 3, 7]
    assert evaluate_over_window(
        spark, numbers, lambda w: frames.full_rolling_mean(F.col("x"), w, 2)
    ) == [
        None,
        2,
        None,
        None,
    ]
    stddevs = evaluate_over_window(
        spark, numbers, lambda w: frames.rolling_stddev(F.col("x"), w, 2)
    )
    assert stddevs == [None, pytest.approx(2**0.5), None, None]


def test_percent_change_after_forward_fill(spark):
    def compute_change(window):
        filled = frames.forward_fill(F.col("x"), window)
        return percent_change(filled, F.lag(filled).over(window))

    assert evaluate_over_window(spark, [10, None, 20, 0, 5], compute_change) == [
        None,
        0,
        100,
        -100,
        None,
    ]


def test_movement_labels(spark):
    def compute_label(window):
        return movement_label(F.col("x"), F.lag(F.col("x")).over(window))

    prices = [10, 20, 20, 0, 1e-12, 5, 0, -10, -5]
    assert evaluate_over_window(spark, prices, compute_label) == [
        0,
        1,
        0,
        2,
        0,
        1,
        2,
        2,
        2,
    ]
    # In double precision, 105 / 100 - 1 is just above the threshold.
    assert evaluate_over_window(spark, [100, 105], compute_label) == [0, 1]


def test_ensemble_rounds_half_to_even(spark):
    votes_df = table(
        spark, "a INT, b INT", (0, 1), (1, 2), (0, 2), (2, 2), (None, None)
    )
    assert values(votes_df, ensemble_vote([F.col("a"), F.col("b")])) == [
        0,
        2,
        1,
        2,
        None,
    ]


def test_uniform_samples_have_expected_moments(spark):
    sample_a = uniform(1, "a", "id")
    sample_b = uniform(1, "b", "id")
    moments_df = spark.range(200_000).agg(
        F.avg(sample_a), F.var_pop(sample_a), F.corr(sample_a, sample_b)
    )
    assert list(moments_df.first()) == pytest.approx([0.5, 1 / 12, 0], abs=0.015)
