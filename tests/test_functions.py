from datetime import date
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystar.functions import dates, money, names, parsing
from tests import by_hand
from tests.support import assert_same_rows, make_dataframe

# Synthetic inputs, most of them deliberately malformed.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "+",
        "-0",
        " 007 ",
        "+5",
        "1 2",
        "12.7",
        "1,200",
        "1e3",
        "0x1F",
        "NaN",
        "5d",
    ),
    *("\t5", "5\n", "５", "2147483647", "2147483648", "-2147483648", "0" * 60 + "1"),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808"),
    *("5.", ".5", "$2.50", "0.0000005", "-0.0000005", "0.0000004" + "9" * 50),
    *("999999999999.9999994", "999999999999.9999995", "1" * 50),
    *(
        "1/5/2022",
        " 01/05/2022 ",
        "2/29/2023",
        "2/29/2024",
        "13/1/2022",
        "0/1/2022",
        "1/5/24",
    ),
    *(
        "1/5/2022\n",
        "1/5/2022 10:00",
        "2022-01-05",
        "1/1/0000",
        "10/10/1582",
        "1/1/0001",
    ),
    *(
        "Feb 03 2019",
        " fEB 3 2019 ",
        "Feb 30 2019",
        "February 3 2019",
        "Feb  3 2019",
        "Foo 1 2020",
    ),
]
NEAR_VALID_TEXTS = st.one_of(
    st.from_regex(r" ?[+-]?[0-9]{0,21}\.?[0-9]{0,9} ?", fullmatch=True),
    st.from_regex(r" ?[01]?[0-9]/[0-3]?[0-9]/[0-9]{3,5}", fullmatch=True),
    st.from_regex(r"(Jan|FEB|sep|Dez) [0-3]?[0-9] [0-9]{4}", fullmatch=True),
)


@pytest.mark.parametrize("ansi", ["true", "false"])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(NEAR_VALID_TEXTS, min_size=50, max_size=100))
@example(texts=EDGE_CASE_TEXTS)
def test_parsers_accept_only_their_expected_format(spark, ansi, texts):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    reference_by_parser = {
        parsing.parse_int: lambda text: by_hand.integer(text, 32),
        parsing.parse_bigint: by_hand.integer,
        parsing.parse_decimal: by_hand.decimal,
        parsing.parse_us_date: by_hand.us_date,
        parsing.parse_month_name_date: by_hand.month_name_date,
    }
    df = make_dataframe(session, {"text": "string"}, zip(texts))
    parsed_df = df.select("text", *(parse(df.text) for parse in reference_by_parser))
    assert_same_rows(
        parsed_df,
        [
            (text, *(reference(text) for reference in reference_by_parser.values()))
            for text in texts
        ],
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            parsing.parse_rep_code,
            {"r42": 42, "42": 42, " r0042 ": 42, "R42": None, "rr42": None},
        ),
        (
            parsing.parse_percent,
            {"7%": 0.07, "115": 1.15, "2.5 %": 0.025, "7%%": None, "%": None},
        ),
        (
            names.normalized_name,
            {"  CAFÉ   du  Nord ": "café du nord", "a\t\tb": "a\t\tb"},
        ),
    ],
    ids=["rep_code", "percent", "normalized_name"],
)
def test_text_functions(spark, function, cases):
    cases = {**cases, None: None}
    df = make_dataframe(spark, {"text": "string"}, zip(cases))
    assert_same_rows(df.select("text", function(df.text)), cases.items())


def test_full_name_is_null_if_either_part_is_null(spark):
    people = [("Ana", "Okoro"), (None, "Lind"), ("Cy", None), ("", "")]
    df = make_dataframe(spark, {"first_name": "string", "surname": "string"}, people)
    assert_same_rows(df.select(names.full_name()), zip(["Ana Okoro", None, None, " "]))


def test_mean_avoids_double_rounding(spark):
    totals = ["0.014999", "-0.014999", "0.015", "-0.015", "0.15", "9999999999999999.99"]
    cases = [(Decimal(total), count) for total in totals for count in (1, 2, 3, 7)]
    df = make_dataframe(
        spark, {"total": "decimal(38,6)", "n": "bigint"}, [*cases, (None, 0), (1, 0)]
    )
    expected = [by_hand.mean_cents(*case) for case in cases] + [None, None]
    assert_same_rows(
        df.select(money.mean_rounded_to_cents(df.total, df.n)), zip(expected)
    )


def test_date_key_encodes_calendar_fields(spark):
    days = [date(2022, 1, 5), date(2020, 3, 31), date(999, 4, 1), date(9999, 12, 31)]
    date_key = dates.date_key("day")
    month_index = dates.month_index(F.year("day"), dates.month_from_key(date_key))
    actual_df = make_dataframe(spark, {"day": "date"}, zip(days)).select(
        date_key,
        dates.quarter_from_key(date_key),
        dates.month_start(month_index),
        dates.iso_date(F.col("day")),
    )
    assert_same_rows(
        actual_df,
        [
            (20220105, 1, date(2022, 1, 1), "2022-01-05"),
            (20200331, 1, date(2020, 3, 1), "2020-03-31"),
            (9990401, 2, date(999, 4, 1), "0999-04-01"),
            (99991231, 4, date(9999, 12, 1), "9999-12-31"),
        ],
    )
