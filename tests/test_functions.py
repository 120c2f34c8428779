"""Tests for column expressions against hand-computed values and Python's arithmetic and parsers."""

import json
import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from staywise.functions import json_values, utc
from staywise.functions.arithmetic import finite, percent_change
from staywise.functions.parsing import event_time, whole_number
from staywise.functions.statistics import chi_square_p_value
from staywise.functions.text import core_name, email_domain, folded
from staywise.operators.rows import literal_table
from tests.support import at, collect_rows


def evaluate(spark, column_fn, values, data_type="string") -> dict:
    input_df = literal_table(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(
        collect_rows(
            input_df.repartition(2).select(
                "value", column_fn(F.col("value")).alias("result")
            )
        )
    )


def test_event_time_parses_supported_formats_in_any_session_timezone(strained):
    cases = {
        "2024-03-10": at("2024-03-10"),
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        "2024-03-10T02:30:00.5Z": at("2024-03-10 02:30:00.5"),
        "2024-03-10T02:30:00.000001": at("2024-03-10 02:30:00.000001"),
        "2024-03-10T02:30:00+05:30": at("2024-03-09 21:00"),
        "2024-12-31 23:00:00-08:00": at("2025-01-01 07:00"),
        "2024-02-29": at("2024-02-29"),
        "0": at("1970-01-01"),
        "2024": at("1970-01-01 00:00:02.024"),
        "1735689600001": at("2025-01-01 00:00:00.001"),
    }
    assert evaluate(strained, event_time, cases) == cases


def test_event_time_returns_null_for_invalid_input(spark):
    values = [
        None,
        "",
        "2023-02-29",
        "2024-13-01",
        "2024-01-01T24:00:00",
        "2024-01-01T10:00:60",
        "2024-01-01T10:00",
    ]
    values += [
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01Z",
        "2024-01-01T10:00:00+0100",
        "01/02/2024",
        "-1",
        "1" * 14,
    ]
    assert evaluate(spark, event_time, values) == dict.fromkeys(values)


def test_integer_parsing(spark):
    cases = {
        "7": 7,
        "007": 7,
        "7.0": 7,
        "7.99": 7,
        "-7.5": -7,
        "0" * 30 + "7": 7,
        str(-(2**63)): -(2**63),
    }
    cases |= dict.fromkeys(
        [None, "", " 7", "7 ", "+7", "7.", ".7", "7e0", "cus_7", "٧", str(2**63)]
    )
    assert evaluate(spark, whole_number, cases) == cases


def test_email_domain_extraction_and_text_normalization(spark):
    domains = {
        "a@B.example": "B.example",
        "a@b@c": "b",
        "a@": "",
        "nobody": "",
        None: None,
    }
    assert evaluate(spark, email_domain, domains) == domains
    names = {" BÜRO ": "büro", "\tA": "\ta", "  ": None, None: None}
    assert evaluate(spark, folded, names) == names


def test_company_name_normalization(spark):
    # The company names are synthetic test data.
    names = dict.fromkeys(
        ['Acme "Q" Labs, Inc.', " ACME q-labs & Co GmbH  (new)"], "acme q labs"
    )
    names |= {"Büro 工房 Ltd": "büro 工房", "Zinc": "zinc"} | dict.fromkeys(
        ["N/A", "Test Ltd", "(old)", "", None]
    )
    assert evaluate(spark, core_name, names) == names


def test_finite_returns_null_for_nan_and_infinity(spark):
    actual = evaluate(
        spark, finite, [-1.5, 1e308, math.inf, -math.inf, math.nan, None], "double"
    )
    assert {value for value in actual.values() if value is not None} == {-1.5, 1e308}


def test_date_parts_use_utc_in_any_session_timezone(strained):
    def extract_date_parts(timestamp):
        day = utc.utc_day(timestamp)
        month = utc.month_start(utc.utc_month_index(timestamp))
        return F.struct(
            day, utc.hour_of_day(timestamp), month, *utc.iso_year_and_week(day)
        )

    cases = {
        at("2024-12-30 00:00"): (date(2024, 12, 30), 0, date(2024, 12, 1), 2025, 1),
        at("2021-01-01 01:00"): (date(2021, 1, 1), 1, date(2021, 1, 1), 2020, 53),
        at("1969-12-31 23:59:59.999999"): (
            date(1969, 12, 31),
            23,
            date(1969, 12, 1),
            1970,
            1,
        ),
    }
    actual = evaluate(strained, extract_date_parts, cases, "timestamp")
    assert {
        timestamp: tuple(fields.values()) for timestamp, fields in actual.items()
    } == cases


def test_percent_change_rounds_half_away_from_zero_without_double_rounding(spark):
    def compute_expected_percent(value, base):
        hundredths = Fraction(value - base) / Fraction(base) * 10_000
        return (
            Decimal(
                math.floor(abs(hundredths) + Fraction(1, 2))
                * (1 if hundredths > 0 else -1)
            )
            / 100
        )

    rng = random.Random(1)
    cents = [
        (20_001, 20_000),
        (19_999, 20_000),
        (-20_001, -20_000),
        (10**14 + 4_999_999_999, 10**14),
        (5, 0),
    ]
    cents += [
        (rng.randint(-999, 999), rng.choice([-800, -3, 7, 160, 8_000]))
        for _ in range(200)
    ]
    pairs = [(Decimal(value) / 100, Decimal(base) / 100) for value, base in cents]
    input_df = literal_table(spark, pairs, "value decimal(28,2), base decimal(28,2)")
    for value, base, percent in collect_rows(
        input_df.select("*", percent_change("value", "base"))
    ):
        assert percent == (compute_expected_percent(value, base) if base else None)


def test_chi_square_p_value_is_upper_tail_probability(spark):
    actual = evaluate(
        spark,
        chi_square_p_value,
        [0.0, 0.01, 3.841458820694124, 5.4, 1300.0, 1400.0, None],
        "double",
    )
    assert (actual.pop(None), actual.pop(1400.0)) == (None, 0)
    assert actual == pytest.approx(
        {statistic: math.erfc(math.sqrt(statistic / 2)) for statistic in actual},
        1e-10,
        0,
    )


def test_is_document_matches_strict_parser_on_malformed_json(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_json_object(line):
        try:
            return isinstance(json.loads(line, parse_constant=reject_constant), dict)
        except ValueError:
            return False

    # These lines are synthetic and deliberately corrupted for the test.
    valid_json = '{"_id": {"$oid": "a1"}, "n": -1.5e3, "tags": ["x", null, true], "text": "q\\"\\u00e9"}'
    rng = random.Random(1)
    lines = {valid_json[:length] for length in range(len(valid_json) + 1)}
    for _ in range(3_000):
        pos = rng.randrange(len(valid_json) + 1)
        lines.add(
            valid_json[:pos]
            + rng.choice(["", *"{}[],:\"'\\ \t0a"])
            + valid_json[pos + rng.randrange(2) :]
        )
    lines |= {"null", "[{}]", "{}{}", "{},{}", "{}]", " {} "}
    lines |= {'{"a":NaN}', "{'a':1}", '{"a":1,"a":2}', '{"line_hash":[]}'}
    assert evaluate(spark, json_values.is_document, lines) == {
        line: is_json_object(line) for line in lines
    }


@pytest.mark.parametrize(
    ("reader", "accepted"),
    [
        (json_values.as_string, {'"7"': "7", '"7.0"': "7.0", '"x"': "x"}),
        (json_values.as_integer, {'"7"': 7, "7": 7, "7.0": 7, "7e0": 7}),
        (
            json_values.as_number,
            {
                '"7"': 7,
                '"7.0"': 7,
                "7": 7,
                "7.0": 7,
                "7e0": 7,
                "-7.5": -7.5,
                str(2**63): 2.0**63,
            },
        ),
        (
            json_values.as_identifier,
            {
                '"7"': "7",
                '"7.0"': "7.0",
                '"x"': "x",
                "7": "7",
                "7.0": "7",
                "7e0": "7",
                str(2**63): str(2**63),
            },
        ),
        (json_values.as_object_id, {'{"$oid":"a1"}': "a1"}),
    ],
)
def test_field_readers_accept_only_supported_types(spark, reader, accepted):
    def read_field(value):
        return reader(
            json_values.parse_declared_fields(
                F.concat(F.lit('{"F":1,"f":'), value, F.lit("}")), ["f"]
            )["f"]
        )

    values = [
        '"7"',
        '"7.0"',
        '"x"',
        "7",
        "7.0",
        "7e0",
        "-7.5",
        str(2**63),
        "true",
        "null",
        "[7]",
        '{"$oid":"a1"}',
    ]
    assert evaluate(spark, read_field, values) == dict.fromkeys(values) | accepted
