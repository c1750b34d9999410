"""Convert spreadsheet text to numbers and dates, dates to reporting periods, and millions to billions.

Unparseable text returns null instead of raising, so that jobs can count or quarantine it. Results are independent of
the session time zone and ANSI mode.
"""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerstar.layout import MONTH

AMOUNT_TYPE = "decimal(20,4)"
AMOUNT_TOTAL_TYPE = "decimal(30,4)"
RATIO_TYPE = "decimal(18,6)"

# Spreadsheet date serials count days from this epoch, up to 9999-12-31. A table with one row per month end therefore
# always has fewer than 100,000 rows. Jobs rely on this bound when broadcasting such tables.
SERIAL_EPOCH = date(1899, 12, 30)
MAX_DATE_SERIAL = 2_958_465

# Only spaces and no-break spaces are trimmed as padding; tabs and line breaks count as content.
PADDING_CHARS = " \N{NO-BREAK SPACE}"

_START = rf"\A[{PADDING_CHARS}]*+"
_END = rf"[{PADDING_CHARS}]*+\z"
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
DIGITS_PATTERN = rf"{_START}[0-9]++{_END}"
NUMBER_PATTERN = rf"{_START}{_MANTISSA}(?:[eE][+-]?[0-9]++)?{_END}"
# The decimal cast rejects 0e50 and hangs on 1e-999999999, so extreme exponents are handled by regex.
_ZERO_OR_UNDERFLOW_PATTERN = rf"{_START}(?:[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?[0-9]++|{_MANTISSA}[eE]-0*+[0-9]{{6,}}){_END}"
_CASTABLE_PATTERN = rf"{_START}{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,5}})?{_END}"


def cell_text(cell: Column | str) -> Column:
    """Trim padding from a cell, returning null if the result is empty."""
    return F.nullif(F.btrim(cell, F.lit(PADDING_CHARS)), F.lit(""))


def to_number(cell: Column | str, decimal_type: str = RATIO_TYPE) -> Column:
    """Parse a cell as ``decimal_type``, rounding half away from zero. Return null if blank, malformed or out of range.

    The text is cast directly to decimal, so floating-point noise such as 1.3180000000000001 rounds exactly. A plain
    cast would also accept tabs and non-ASCII digits. The first branch is a fast path that covers nearly all cells.
    """
    cell = F.col(cell) if isinstance(cell, str) else cell
    numeric_text = (
        F.when(cell.rlike(r"\A[0-9.-]++\z"), cell)
        .when(cell.rlike(_ZERO_OR_UNDERFLOW_PATTERN), "0")
        .when(cell.rlike(_CASTABLE_PATTERN), F.btrim(cell, F.lit(PADDING_CHARS)))
    )
    return numeric_text.try_cast(decimal_type)


def panel_date(cell: Column | str) -> Column:
    """Parse a bank panel cell as a date, accepting any number that rounds to a valid date serial."""
    cell = F.col(cell) if isinstance(cell, str) else cell
    rounded = to_number(cell, "decimal(7,0)").cast("int")
    serial = F.when(cell.rlike(r"\A[0-9]{1,6}+\z"), cell.try_cast("int")).when(
        rounded.between(0, MAX_DATE_SERIAL), rounded
    )
    return F.date_add(F.lit(SERIAL_EPOCH), serial)


def sheet_date(cell: Column | str) -> Column:
    """Parse a rate or price sheet cell as a date, requiring a valid digits-only date serial."""
    cell = F.col(cell) if isinstance(cell, str) else cell
    serial = F.when(
        cell.rlike(DIGITS_PATTERN), F.btrim(cell, F.lit(PADDING_CHARS))
    ).try_cast("int")
    return F.when(serial <= MAX_DATE_SERIAL, F.date_add(F.lit(SERIAL_EPOCH), serial))


def pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap named expressions in a generator so that a ``select`` evaluates them once per row.

    Predicate pushdown inlines projected expressions into filters, so every downstream filter on a parsed value would
    parse the text again. Spark does not push these filters through a generator.
    """
    return F.inline(
        F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    )


def quarter_label_date(date_col: Column | str) -> Column:
    """Return the first day of the last month in the quarter of ``date_col``, which price sheets use as its label."""
    return F.add_months(F.trunc(date_col, "quarter"), 2)


def period_end(date_col: Column | str, grain: int) -> Column:
    """Return the last day of the month or calendar quarter containing ``date_col``."""
    return F.last_day(date_col if grain == MONTH else quarter_label_date(date_col))


def period_number(date_col: Column | str, grain: int) -> Column:
    """Return a sequential month or quarter index, where consecutive periods differ by one."""
    return F.floor((F.year(date_col) * 12 + F.month(date_col) - 1) / grain)


def in_billions(millions: Column | str) -> Column:
    """Convert an amount from millions to billions using exact decimal arithmetic."""
    millions = F.col(millions) if isinstance(millions, str) else millions
    # Downcast first to keep the product within 38 digits of precision, beyond which Spark reduces the scale.
    return (millions.cast(AMOUNT_TOTAL_TYPE) * F.lit(Decimal("0.001"))).cast(
        "decimal(30,7)"
    )
