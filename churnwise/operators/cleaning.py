"""Cleaning the raw customer export into a typed, labelled account table.

The steps run in a fixed order, because it matters: rows are compared
for duplicates before any trimming, and the fill median for totals includes
rows that the label step later drops.

1. drop rows equal in every column but the export row number;
2. parse totals leniently and fill the missing ones with the median;
3. strip outer whitespace (Unicode spaces included) from every text;
4. normalise flag spellings;
5. drop rows without a label and derive the 0/1 churn flag.

Everything is a column expression or a single aggregate, so the whole chain
is two shuffles: the duplicate removal and the median.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import schema
from churnwise.functions.text import normalize_flag, parse_double, parse_int, senior_flag, strip_ws

MISSING_LABELS = ("", "nan", "none")

CLEAN_COLUMNS = [
    "customer_id", "gender", "senior_citizen", "partner", "dependents", "tenure",
    "phone_service", "multiple_lines", "internet_service", *schema.ADDON_COLUMNS,
    "contract", "paperless_billing", "payment_method", "monthly_charges",
    "total_charges", "churn", "churn_flag",
]


class LabelError(ValueError):
    """A present churn label is neither yes nor no."""


@dataclass
class CleaningResult:
    """The cleaned table plus the counts the cleaning reports."""

    cleaned: DataFrame
    deduplicated: DataFrame
    labelled_before_drop: DataFrame

    def duplicates_removed(self, raw: DataFrame) -> int:
        # The typed table has one row per distinct raw row.
        return raw.count() - self.labelled_before_drop.count()

    def negative_counts(self) -> dict[str, int]:
        """Values below 0 per numeric column; nothing is removed."""
        row = self.labelled_before_drop.agg(
            *[F.count_if(F.col(c) < 0).alias(c) for c in
              ("senior_citizen", "tenure", "monthly_charges", "total_charges")]).first()
        return row.asDict()

    def missing_label_rows(self) -> int:
        return self.labelled_before_drop.filter(_missing_label(F.col("churn"))).count()

    def invalid_labels(self) -> list[str]:
        """Distinct present labels that are neither yes nor no."""
        bad = (self.labelled_before_drop
               .filter(~_missing_label(F.col("churn")))
               .filter(~F.lower("churn").isin("yes", "no"))
               .select("churn").distinct())
        return [r[0] for r in bad.collect()]

    def validate(self) -> None:
        bad = self.invalid_labels()
        if bad:
            raise LabelError(f"Unable to derive churn target from raw labels: {bad}")


def _missing_label(c):
    return c.isNull() | c.isin(*MISSING_LABELS)


def drop_exact_duplicates(raw: DataFrame) -> DataFrame:
    """Drop rows equal in every column except the export row number (NULL
    equals NULL).  An aggregate: copies collapse in map-side partial
    aggregation before anything is shuffled."""
    return raw.select(*schema.RAW_COLUMNS).dropDuplicates()


def clean_accounts(raw: DataFrame) -> CleaningResult:
    """Run the cleaning chain on a raw export (CSV headers, all text)."""
    dedup = drop_exact_duplicates(raw)

    total_parsed = parse_double("TotalCharges")
    median_total = dedup.agg(F.median(total_parsed)).scalar()

    text_cols = [c for c in schema.RAW_COLUMNS if c not in ("tenure", "MonthlyCharges", "TotalCharges")]
    stripped = {c: strip_ws(c) for c in text_cols}
    out = {}
    for raw_name in schema.RAW_COLUMNS:
        name = schema.RAW_TO_SNAKE[raw_name]
        if raw_name == "tenure":
            out[name] = parse_int(raw_name)
        elif raw_name == "MonthlyCharges":
            out[name] = parse_double(raw_name)
        elif raw_name == "TotalCharges":
            out[name] = F.coalesce(total_parsed, median_total)
        elif raw_name == "SeniorCitizen":
            out[name] = senior_flag(stripped[raw_name])
        elif name in schema.FLAG_COLUMNS or name == "churn":
            out[name] = normalize_flag(stripped[raw_name])
        else:
            out[name] = stripped[raw_name]
    typed = dedup.select(*[expr.alias(name) for name, expr in out.items()])

    lowered = F.lower(F.col("churn"))
    cleaned = (typed.filter(~_missing_label(F.col("churn")))
               .withColumn("churn_flag",
                           F.when(lowered == "yes", F.lit(1)).when(lowered == "no", F.lit(0)).cast("int"))
               .select(*CLEAN_COLUMNS))
    return CleaningResult(cleaned=cleaned, deduplicated=dedup, labelled_before_drop=typed)


def filter_labelled(cleaned_text: DataFrame, flag_col: str = "churn_flag") -> DataFrame:
    """Keep rows whose existing flag text parses as a number, as an int label."""
    parsed = parse_double(flag_col)
    return (cleaned_text.filter(parsed.isNotNull())
            .withColumn(flag_col, parsed.cast("int")))


FILL_NO_COLUMNS = ["phone_service", "multiple_lines", *schema.ADDON_COLUMNS]


def fill_constant(accounts: DataFrame, value: str = "No", columns=None) -> DataFrame:
    """Fill NULLs in the service columns with a constant (blank text stays)."""
    return accounts.fillna(value, subset=list(columns or FILL_NO_COLUMNS))


def apply_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Give each absent column its default; present columns (and their NULLs)
    are left alone so that an explicit NULL reaches the imputer."""
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def select_features(df: DataFrame, columns: list[str], fill=0.0) -> DataFrame:
    """Align a table to a saved column list: drop extras, add absent columns
    filled with ``fill``."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(fill).alias(c) for c in columns])
