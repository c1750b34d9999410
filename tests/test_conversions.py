import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerstar.functions.conversions import (
    AMOUNT_TYPE,
    cell_text,
    in_billions,
    panel_date,
    period_end,
    period_number,
    quarter_label_date,
    sheet_date,
    to_number,
)
from ledgerstar.layout import MONTH, QUARTER, RELEASE


def convert(spark, values, conversion, data_type="string"):
    df = spark.tvf.explode(F.lit(list(values)).cast(f"array<{data_type}>")).select(
        "col", conversion("col")
    )
    return dict(df.collect())


def test_cell_text_trims_only_spaces_and_non_breaking_spaces(spark):
    expected = {
        " 01 ": "01",
        "  ": None,
        "": None,
        "\t1\n": "\t1\n",
        "a b": "a b",
        "à": "à",
        None: None,
    }
    assert convert(spark, expected, cell_text) == expected


def test_numbers_round_half_away_from_zero(spark):
    expected = {
        "7": "7",
        "-.5": "-0.5",
        "+5.": "5",
        " 1.2E+03 ": "1200",
        "1.3180000000000001": "1.318",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.000049999": "0",
        "9999999999999999.99994": "9999999999999999.9999",
        "0" * 60 + "1": "1",
        "0e50": "0",
        "1e-999999999999": "0",
    }
    assert convert(spark, expected, lambda cell: to_number(cell, AMOUNT_TYPE)) == {
        text: Decimal(value) for text, value in expected.items()
    }


def test_invalid_numbers_return_null_instead_of_raising(spark):
    texts = [
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "1,204.5",
        "1_000",
        "\t5",
        "5\n",
        "１２",
        "1.2.3",
        "1-",
        "-",
        ".",
        "e5",
    ]
    texts += ["1e30", "1e999999999999", "9999999999999999.99995", "5d", "0x10"]
    assert convert(
        spark, texts, lambda cell: to_number(cell, AMOUNT_TYPE)
    ) == dict.fromkeys(texts)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.text("0123456789..--+eE  \t", max_size=7), min_size=200, max_size=200)
)
def test_number_parsing_matches_python_decimal(spark, texts):
    def parse_decimal(text):
        text = text.strip("  ")
        if (
            not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
            or abs(Decimal(text)) >= 10**12
        ):
            return None
        return Decimal(text).quantize(
            Decimal("0.000001"), context=Context(rounding=ROUND_HALF_UP)
        )

    assert convert(spark, texts, to_number) == {
        text: parse_decimal(text) for text in texts
    }


def test_panel_date_accepts_any_numeric_format_but_sheet_date_requires_digits(spark):
    common_cases = {
        "46234": date(2026, 7, 31),
        " 25384 ": date(1969, 6, 30),
        "0": date(1899, 12, 30),
        "000000046265": date(2026, 8, 31),
        "2958465": date(9999, 12, 31),
        **dict.fromkeys(
            ["2958466", "99999999999", "-1", "-0.5", "46234\n", "Jun-20", "", None]
        ),
    }
    panel_only_cases = {
        "46233.5": date(2026, 7, 31),
        "4.6234e4": date(2026, 7, 31),
        "-0.4": date(1899, 12, 30),
    }
    assert (
        convert(spark, common_cases | panel_only_cases, panel_date)
        == common_cases | panel_only_cases
    )
    assert convert(
        spark, common_cases | panel_only_cases, sheet_date
    ) == common_cases | dict.fromkeys(panel_only_cases)


def test_date_maps_to_period_ends_and_quarter_label(spark):
    def get_period_dates(day):
        return F.struct(
            period_end(day, MONTH), period_end(day, QUARTER), quarter_label_date(day)
        )

    assert convert(
        spark, [date(2020, 2, 1), date(1948, 12, 31)], get_period_dates, "date"
    ) == {
        date(2020, 2, 1): (date(2020, 2, 29), date(2020, 3, 31), date(2020, 3, 1)),
        date(1948, 12, 31): (date(1948, 12, 31), date(1948, 12, 31), date(1948, 12, 1)),
    }


def test_period_numbers_count_boundaries_not_elapsed_time(spark):
    days = [
        date(2025, 12, 31),
        date(2026, 1, 1),
        date(2026, 1, 31),
        date(2026, 2, 28),
        date(2026, 4, 1),
    ]
    for grain, expected_offsets in [
        (MONTH, [0, 1, 1, 2, 4]),
        (QUARTER, [0, 1, 1, 1, 2]),
    ]:
        period_numbers = convert(
            spark, days, lambda day, grain=grain: period_number(day, grain), "date"
        )
        assert [
            period_numbers[day] - period_numbers[days[0]] for day in days
        ] == expected_offsets


def test_in_billions_preserves_precision_for_widest_decimal(spark):
    millions = Decimal("12345678901234567890.1234")
    assert convert(spark, [millions], in_billions, "decimal(38,4)") == {
        millions: millions / 1000
    }


def test_release_ranges_have_expected_period_counts():
    period_ranges = [
        RELEASE.bank_months,
        RELEASE.bank_quarters,
        RELEASE.rate_months,
        RELEASE.cpi_months,
        RELEASE.cpi_quarters,
    ]
    assert [period_range.periods for period_range in period_ranges] == [
        89,
        53,
        687,
        28,
        312,
    ]
