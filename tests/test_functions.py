"""Tests for column expressions against hand-picked cases and Python reference implementations."""

import csv
import io
import math
import re
from datetime import datetime, timedelta
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.credit import rules, spellings
from riskloom.functions import csv_text
from riskloom.functions.dates import elapsed_days, parse_date
from riskloom.functions.numbers import (
    clamp,
    finite,
    floor_double,
    deterministic_uniform,
)
from riskloom.functions.text import WHITE_SPACE, fold, strip
from riskloom.operators.columns import parse_dates, create_local_df
from riskloom.session import spark_settings

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def reference_parse_date(text):
    text = text.strip(WHITE_SPACE)
    if re.fullmatch("[0-9]{9,}", text):
        return (
            datetime(1970, 1, 1) + timedelta(seconds=int(text))
            if int(text) < 253_402_300_800
            else None
        )
    for date_format in ("%Y-%m-%d", "%d/%m/%Y", "%d-%m-%Y", "%Y/%m/%d", "%Y/%d/%m"):
        try:
            return datetime.strptime(text, date_format)
        except ValueError:
            pass
    return None


def test_parse_date_accepts_supported_formats(spark):
    texts = [
        "2024-03-05",
        "05/03/2024",
        "5/3/2024",
        "05-03-2024",
        "2024/03/05",
        "1709596800",
        "\xa02024-3-5\t",
    ]
    assert set(evaluate(spark, parse_date, texts)) == {datetime(2024, 3, 5)}


def test_parse_date_uses_year_day_month_only_as_fallback(spark):
    assert evaluate(spark, parse_date, ["2024/25/03", "2024/12/03"]) == [
        datetime(2024, 3, 25),
        datetime(2024, 12, 3),
    ]


def test_parse_date_returns_null_for_invalid_input(spark):
    texts = [
        "03/25/2024",
        "31/02/2024",
        "20240305",
        "05/03/24",
        "1709596800.0",
        "2024-03-05T",
        "2024-03-5\0",
        "",
        None,
    ]
    texts += [
        "2024-03-05 10:00:00",
        "٢٠٢٤-03-05",
        "12024-03-05",
        "-1709596800",
        "05/03-2024",
        "253402300800",
    ]
    assert set(evaluate(spark, parse_date, texts)) == {None}


def test_parse_date_matches_strptime_on_boundary_values(spark):
    parts = [
        "0",
        "00",
        "1",
        "02",
        "12",
        "13",
        "28",
        "29",
        "30",
        "31",
        "32",
        "001",
        "0000",
        "0999",
        "1900",
        "2024",
    ]
    texts = [
        separator.join(date_parts)
        for date_parts in product(parts, repeat=3)
        for separator in "-/"
    ]
    texts += [f" {text}" for text in texts] + [
        "99999999",
        "100000000",
        "253402300799",
        "000000000",
    ]
    assert evaluate(spark, parse_date, texts) == [
        reference_parse_date(text) for text in texts
    ]


def test_parse_dates_is_idempotent(spark):
    parsed_df = parse_dates(
        create_local_df(spark, [("1709600400",)], "day string"), "day"
    )
    assert parse_dates(parsed_df, "day").first().day == datetime(2024, 3, 5, 1)


def test_elapsed_days_ignores_date_boundaries_and_dst(spark):
    start = F.lit("2024-03-30 02:30:00").cast("timestamp_ntz")
    ends = [
        datetime(2024, 3, 31, 1),
        datetime(2024, 3, 31, 2, 29, 59),
        datetime(2024, 3, 31, 2, 30),
    ]
    with spark_settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        assert evaluate(
            spark, lambda end: elapsed_days(start, end), ends, "timestamp_ntz"
        ) == [0, 0, 1]


@pytest.mark.parametrize(
    ("spelling", "cases"),
    [
        (
            spellings.SECTOR,
            {
                "\tAGRI\t": "Agriculture",
                "services": "Service",
                "ÉLEVAGE": "Élevage",
                " ": None,
            },
        ),
        (
            spellings.OPERATOR,
            {
                "MTN MoMo": "MTN",
                "MTNMoMo": "MTNMOMO",
                "mixte": "MIXTE",
                "multi-operateur": "Mixte",
            },
        ),
        (
            spellings.ZONE,
            {
                "periurbain": "Peri-urbain",
                "peri urbain": "Peri urbain",
                "URBAN": "Urbain",
                None: None,
            },
        ),
        (spellings.COUNTRY, {"Guinee Eq.": "GNQ", "cmr": "CMR", "RCA": "RCA"}),
        (
            spellings.STATUS,
            {"en cours": "En_cours", "en_cours": "En_cours", "cloture": "Rembourse"},
        ),
        (spellings.MODEL_NORMALIZERS["pays_x"], {"Rca": "CAF", "gabon": "GAB"}),
        (
            spellings.MODEL_NORMALIZERS["operateur"],
            {"MTNMoMo": "MTN", "MIXTE": "Mixte"},
        ),
    ],
)
def test_normalizes_category_spellings(spark, spelling, cases):
    assert evaluate(
        spark, lambda text: spelling.standard_form(fold(text)), cases
    ) == list(cases.values())


@few_examples
@given(
    st.lists(
        st.text(WHITE_SPACE + "a~!é\x1f\x7f\N{ZERO WIDTH SPACE}", max_size=5),
        min_size=100,
        max_size=100,
    )
)
def test_strip_removes_only_whitespace(spark, texts):
    assert evaluate(spark, strip, texts) == [text.strip(WHITE_SPACE) for text in texts]


@few_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=4), min_size=2, max_size=5),
        min_size=50,
        max_size=50,
    )
)
def test_split_fields_round_trips_csv_quoting(spark, records):
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(records)
        assert (
            evaluate(spark, csv_text.split_fields, buffer.getvalue().splitlines())
            == records
        )


def test_split_fields_handles_very_long_quoted_field(spark):
    field = 'a "b", ' * 50_000
    line = '1,"' + field.replace('"', '""') + '",2'
    assert evaluate(spark, csv_text.split_fields, [line]) == [["1", field, "2"]]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite, values, "double") == [
        1.5,
        -1e308,
        None,
        None,
        None,
        None,
    ]


def test_clamp_bounds_values_and_preserves_nulls(spark):
    assert evaluate(
        spark, lambda age: clamp(age, 18, 75), [14, 40, 80, None], "long"
    ) == [18, 40, 75, None]


def test_floor_double_handles_values_beyond_long_range(spark):
    assert evaluate(spark, floor_double, [-0.5, 2.5, 1e19, 2e19], "double") == [
        -1.0,
        2.0,
        1e19,
        2e19,
    ]


def test_random_values_are_uniform_and_uncorrelated_across_seeds(spark):
    df = spark.range(20_000).select(
        deterministic_uniform(1, "id").alias("a"),
        deterministic_uniform(2, "id").alias("b"),
        "id",
    )
    samples = df.toArrow().to_pandas()
    assert samples.a.between(0, 1, inclusive="left").all()
    assert samples.a.quantile([0.1, 0.5, 0.9]).tolist() == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.02
    )
    assert (
        abs(samples.a.corr(samples.b)) < 0.03 and abs(samples.a.corr(samples.id)) < 0.03
    )


def test_points_decrease_monotonically_with_default_probability(spark):
    points = evaluate(
        spark, rules.points, [step / 1000 for step in range(1001)], "double"
    )
    assert (points[0], points[-1]) == (850, 300)
    assert points == sorted(points, reverse=True)
