"""Tests for scalar helpers and column transformations."""

import datetime
import math

import pytest

from funnelfit.functions import sql
from funnelfit.functions.parsing import parse_number, parse_utc_time
from funnelfit.functions.tails import chi_square_p_value, normal_p_value
from funnelfit.operators.frames import map_columns, rename_by_pattern
from tests.support import assert_same_rows, collect_rows


def evaluate(spark, expressions):
    return collect_rows(
        spark.range(1).selectExpr(
            *(f"{expr} AS c{i}" for i, expr in enumerate(expressions))
        )
    )[0]


def test_sql_literals_round_trip(spark):
    values = [
        "",
        "it's",
        "a\\b",
        "${env:HOME}",
        "メール\n",
        -(2**63),
        True,
        0.1,
        -math.inf,
        math.nan,
    ]
    values += [
        datetime.date(2017, 1, 2),
        datetime.datetime(2017, 3, 12, 2, 30, 0, 5),
        b"\0",
    ]
    assert_same_rows([evaluate(spark, map(sql.literal, values))], [values])


def test_is_in_is_null_safe(spark):
    cases = [
        ("1", [1]),
        ("2", [1, None]),
        ("NULL", [1]),
        ("NULL", [1, None]),
        ("1", []),
    ]
    assert evaluate(spark, (sql.is_in(*case) for case in cases)) == (
        True,
        False,
        False,
        True,
        False,
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    expected_by_input = {" 2 ": 2, "+.5": 0.5, "5.": 5, "-1E-2": -0.01}
    expected_by_input |= dict.fromkeys(
        ["", ".", "2d", "NaN", "Inf", "1e999", "0x10", "２", "2\n"]
    )
    assert evaluate(
        spark, (parse_number(sql.literal(text)) for text in expected_by_input)
    ) == (*expected_by_input.values(),)


def test_parse_utc_time_ignores_session_time_zone(spark):
    expected_by_input = {
        "0": datetime.datetime(1970, 1, 1),
        "1489285800": datetime.datetime(2017, 3, 12, 2, 30),
        " 2017-03-12 02:30:00 UTC ": datetime.datetime(2017, 3, 12, 2, 30),
    }
    expected_by_input |= dict.fromkeys(
        ["1489285800000", "2017-02-29 00:00:00", "2017-03-12", "now"]
    )
    assert evaluate(
        spark, (parse_utc_time(sql.literal(text)) for text in expected_by_input)
    ) == (*expected_by_input.values(),)


@pytest.mark.parametrize(
    ("df", "critical"),
    [(1, 3.841459), (2, 5.991465), (3, 7.814728), (8, 15.507313), (99, 123.225221)],
)
def test_chi_square_p_value_at_five_percent_critical_values(df, critical):
    assert chi_square_p_value(critical, df) == pytest.approx(0.05, rel=1e-6)
    assert (chi_square_p_value(-1e-9, df), chi_square_p_value(1e9, df)) == (1, 1e-16)


def test_normal_p_value():
    assert normal_p_value(-1.959964) == pytest.approx(0.05, rel=1e-6)
    assert normal_p_value(50) == 1e-16


def test_rename_by_pattern_keeps_column_names_unique(spark):
    source_df = spark.sql("SELECT 1 AS ic_gc, 2 AS district, 3 AS OC_gc")
    renamed_df = rename_by_pattern(source_df, {"^ic_": "install.", "^OC_": "run."})
    assert renamed_df.columns == ["install.gc", "district", "run.gc"]
    assert_same_rows(
        map_columns(renamed_df, lambda value: -value, keys=["district"]), [(-1, 2, -3)]
    )
    with pytest.raises(ValueError, match="oc_gc"):
        rename_by_pattern(source_df, {"^ic_": "oc_"})
