"""Schemas and column mappings for the raw tables and the model, and the expected date coverage of a data release."""

from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import NamedTuple

# String columns of the two bank panels, mapped to their workbook headers.
MONTHLY_HEADERS = {
    "period": "Period",
    "abn": "ABN",
    "institution_name": "Institution Name",
    "assets": "Total residents assets",
    "loans": "Total residents loans and finance leases",
    "deposits": "Total residents deposits",
    "business_loans": "Loans to non-financial businesses",
    "owner_occupied_loans": "Loans to households: Housing: Owner-occupied",
    "investment_loans": "Loans to households: Housing: Investment",
    "household_deposits": "Deposits by households",
    "cash_held": "Cash held",
    "securities_held": "Securities held",
    "footnote": "Footnote",
}
QUARTERLY_HEADERS = {
    "period": "Period",
    "entity_quarter_end": "Entity quarter end",
    "abn": "ABN",
    "institution_name": "Institution Name",
    "sector": "Sector",
    "cet1_capital": "Total Common Equity Tier 1 capital",
    "tier1_capital": "Total Tier 1 capital",
    "total_capital": "Total capital base",
    "rwa": "Total risk-weighted assets",
    "cet1_ratio": "Common Equity Tier 1 capital ratio",
    "tier1_ratio": "Tier 1 capital ratio",
    "total_capital_ratio": "Total capital ratio",
    "lcr_ratio": "Mean Liquidity coverage ratio (LCR)",
    "nsfr_ratio": "Net stable funding ratio (NSFR)",
    "mlh_ratio": "Average Minimum liquidity holdings ratio (MLH)",
}

# Published ids of the national series used by the model. Each id is also the series' workbook header.
NATIONAL_SERIES_IDS = {
    "rates": {
        "mm_target": "FIRMMCRT",
        "mm_interbank": "FIRMMCRI",
        "mm_bill_3m": "FIRMMBAB90",
    },
    "cpi_monthly": {
        "index_all": "A130393720C",
        "yoy_all": "A130393721F",
        "mom_all": "A130393722J",
    },
    "cpi_quarterly": {"index_all": "A2325846C", "qoq_all": "A2325850V"},
}

# Series shown on the report pages when the model is built directly from the downloads.
REPORT_SERIES_IDS = {
    "rates": {
        "mm_target": "Z680012345B",
        "mm_interbank": "Z680060616C",
        "mm_bill_3m": "Z680108887D",
    },
    "cpi_monthly": {
        "index_all": "Z737937545F",
        "yoy_all": "Z738371984Q",
        "mom_all": "Z738806423C",
    },
    "cpi_quarterly": {"index_all": "Z776554345H", "qoq_all": "Z776699158L"},
}

# Typed model columns, mapped to their raw source columns.
MONTHLY_AMOUNTS = {
    "assets_million": "assets",
    "loans_million": "loans",
    "deposits_million": "deposits",
    "business_loans_million": "business_loans",
    "owner_occupied_loans_million": "owner_occupied_loans",
    "investment_loans_million": "investment_loans",
    "household_deposits_million": "household_deposits",
}
QUARTERLY_DATES = {"report_date": "period", "entity_quarter_end": "entity_quarter_end"}
CAPITAL_AMOUNTS = {
    "cet1_capital_million": "cet1_capital",
    "tier1_capital_million": "tier1_capital",
    "total_capital_million": "total_capital",
    "rwa_million": "rwa",
}
RATE_SERIES = {
    "cash_rate_target_pct": "mm_target",
    "interbank_cash_rate_pct": "mm_interbank",
    "bank_bill_3m_pct": "mm_bill_3m",
}
CPI_MONTHLY_SERIES = {
    "cpi_index": "index_all",
    "cpi_yoy_pct": "yoy_all",
    "cpi_mom_pct": "mom_all",
}
CPI_QUARTERLY_SERIES = {"cpi_index": "index_all", "cpi_qoq_pct": "qoq_all"}

# Ratios are published as fractions and keep their raw column names.
CAPITAL_RATIOS = ["cet1_ratio", "tier1_ratio", "total_capital_ratio"]
LIQUIDITY_RATIOS = ["lcr_ratio", "nsfr_ratio", "mlh_ratio"]
REPORTED_RATIOS = ["cet1_ratio", "lcr_ratio", "nsfr_ratio"]

# Quarterly mean columns, mapped to the monthly rates they average.
RATE_MEANS = {rate.replace("_pct", "_qtr_mean_pct"): rate for rate in RATE_SERIES}
# Reports show these as fractions; the monthly macro fact table stores them as percentages with a _pct suffix.
MACRO_MEASURES = ["cash_rate_target", "interbank_cash_rate", "bank_bill_3m", "cpi_yoy"]

BANK_KEY = ["bank_code", "report_date"]
MONTHLY_FACT_COLUMNS = [*BANK_KEY, *MONTHLY_AMOUNTS]
QUARTERLY_REQUIRED = ["bank_code", *QUARTERLY_DATES, *CAPITAL_AMOUNTS, *CAPITAL_RATIOS]
QUARTERLY_FACT_COLUMNS = [*QUARTERLY_REQUIRED, *LIQUIDITY_RATIOS, "capital_framework"]
# Deduplication order: for each bank and date, the record that sorts last by these columns is the current one.
LOAD_ORDER = ["loaded_at", "row_id"]
LOAD_STAMPS = ["source_file", *LOAD_ORDER]

# Star schema definition: the columns of each fact table and the primary key of each table.
FACT_COLUMNS = {
    "fact_bank_monthly": MONTHLY_FACT_COLUMNS,
    "fact_bank_quarterly": QUARTERLY_FACT_COLUMNS,
    "fact_macro_monthly": ["report_date", *RATE_SERIES, *CPI_MONTHLY_SERIES],
    "fact_macro_quarterly": ["report_date", *RATE_MEANS, *CPI_QUARTERLY_SERIES],
}
MODEL_KEYS = {
    "dim_bank": ["bank_code"],
    "dim_date": ["calendar_date"],
    "fact_bank_monthly": BANK_KEY,
    "fact_bank_quarterly": BANK_KEY,
    "fact_macro_monthly": ["report_date"],
    "fact_macro_quarterly": ["report_date"],
}

# Read schemas for the raw tables. The national sheet schemas omit series that no job uses.
_LOAD_STAMPS = "row_id bigint, source_file string, loaded_at timestamp"
BANK_MAPPING = "bank_code string, bank_abn string, bank_name string"
RAW_BANK_MONTHLY = ", ".join(
    [_LOAD_STAMPS, *(f"{column} string" for column in MONTHLY_HEADERS)]
)
RAW_BANK_QUARTERLY = ", ".join(
    [_LOAD_STAMPS, *(f"{column} string" for column in QUARTERLY_HEADERS)]
)
RAW_RATES = (
    "period_raw string, mm_target string, mm_interbank string, mm_bill_3m string"
)
RAW_CPI_MONTHLY = "period_raw string, index_all string, yoy_all string, mom_all string"
RAW_CPI_QUARTERLY = "period_raw string, index_all string, qoq_all string"
RAW_CPI_DETAIL = "workbook string, sheet string, row_no int, cells array<string>"
SERIES_REGISTER = (
    "workbook string, sheet string, metric string, expected_start date, expected_end date, expected_count int, "
    "series_ids array<string>"
)
SHEET_BLOCKS = (
    "workbook string, sheet string, first_col int, last_col int, metric string"
)
WORKBOOK_FILES = "file_name string, content binary"
SOURCE_MANIFEST = (
    "file_name string, kind string, sheet string, cell_range string, sha256 string"
)
REPORT_SELECTIONS = "selection_id bigint, bank_codes array<string>, calendar_year int, year_quarter string, year_month string"

# All expected columns of the three national sheets, including unused series.
_PLACES = ["all", *(f"c{city}" for city in range(1, 9))]
SHEET_COLUMNS = {
    "raw_rates": [
        *(
            "period_raw",
            "mm_target",
            "mm_interbank",
            "mm_interbank_high",
            "mm_interbank_low",
            "mm_volume",
            "mm_trades",
        ),
        *(
            f"mm_{instrument}_{months}m"
            for instrument in ("bill", "swap", "note")
            for months in (1, 3, 6)
        ),
    ],
    "raw_cpi_monthly": [
        "period_raw",
        *(
            f"{metric}_{region}"
            for metric in ("index", "yoy", "mom")
            for region in _PLACES
        ),
    ],
    "raw_cpi_quarterly": [
        "period_raw",
        *(f"{metric}_{region}" for metric in ("index", "qoq") for region in _PLACES),
    ],
}

# A grain is the length of a reporting period in months.
MONTH = 1
QUARTER = 3

# Rows loaded before this timestamp make up the last published snapshot.
SNAPSHOT_CUTOFF = datetime(2026, 1, 1, tzinfo=UTC)


class Span(NamedTuple):
    """A range of month or quarter ends from ``first`` to ``last``, inclusive."""

    first: date
    last: date
    grain: int

    @property
    def periods(self) -> int:
        months = (
            (self.last.year - self.first.year) * 12 + self.last.month - self.first.month
        )
        return months // self.grain + 1


@dataclass(frozen=True)
class Release:
    """Expected date coverage of a source data release. Audits derive their expected counts from it."""

    calendar_start: date = date(2013, 1, 1)
    calendar_end: date = date(2026, 12, 31)
    bank_months: Span = Span(date(2019, 3, 31), date(2026, 7, 31), MONTH)
    bank_quarters: Span = Span(date(2013, 3, 31), date(2026, 3, 31), QUARTER)
    rate_months: Span = Span(date(1969, 6, 30), date(2026, 8, 31), MONTH)
    cpi_months: Span = Span(date(2024, 4, 30), date(2026, 7, 31), MONTH)
    cpi_quarters: Span = Span(date(1948, 9, 30), date(2026, 6, 30), QUARTER)
    # MoM and YoY changes need a prior index value, so they start later than the index series.
    cpi_mom_start: date = date(2024, 5, 31)
    cpi_yoy_start: date = date(2025, 4, 30)
    liquidity_start: date = date(2018, 1, 1)


RELEASE = Release()
