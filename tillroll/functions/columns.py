"""Column expressions shared by every job.

Each function returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation on the executors. The one
exception is :func:`pounds_text`, an Arrow-batched pandas function meant for
report-sized results.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money is carried as a decimal so sums do not depend on partition order.
PRICE_TYPE = "decimal(18,4)"
QUANTITY_TYPE = "decimal(20,0)"
SUM_TYPE = "decimal(38,4)"

# Date text as the sheets store it: local time, no zone.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# White space as Python's str.strip() sees it: Unicode white space plus the
# four ASCII information separators.
_WS = r"[\s\x{1c}-\x{1f}]"
_EDGE_WS = r"(?U)^" + _WS + r"+|" + _WS + r"+$"
_WS_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Decimal text with an optional exponent; no type suffixes, no infinity.
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

_PY_WS_RUN = re.compile(r"\s+")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_name(name: object) -> str:
    """Normalise one header text: strip, lower-case, white-space runs to '_'."""
    return _PY_WS_RUN.sub("_", str(name).strip().lower())


def normalize_name_col(col: Column | str) -> Column:
    """Column form of :func:`normalize_name`, for header cells held as data."""
    stripped = F.regexp_replace(_c(col), _EDGE_WS, "")
    return F.regexp_replace(F.lower(stripped), r"(?U)" + _WS + "+", "_")


def null_if_nan(col: Column | str) -> Column:
    """Floating NaN becomes NULL, so it fails comparisons as a missing value."""
    c = _c(col)
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def is_missing(col: Column | str) -> Column:
    """True for NULL and NaN."""
    c = _c(col)
    return c.isNull() | F.isnan(c)


def starts_with(col: Column | str, prefix: str) -> Column:
    """Case-sensitive, untrimmed prefix test; NULL text counts as no match."""
    return F.coalesce(_c(col).startswith(prefix), F.lit(False))


def price_decimal(col: Column | str) -> Column:
    """Unit price as an exact decimal; NaN and out-of-range values become NULL."""
    return null_if_nan(col).try_cast(PRICE_TYPE)


def line_revenue(quantity: Column | str, price: Column | str) -> Column:
    """Exact quantity x price as a decimal."""
    return _c(quantity).try_cast(QUANTITY_TYPE) * price_decimal(price)


def money(col: Column | str) -> Column:
    """A double amount as an exact decimal for summing."""
    return null_if_nan(col).try_cast(SUM_TYPE)


def exact_sum(col: Column | str) -> Column:
    """Exact sum of a double amount column, returned as double."""
    return F.sum(money(col)).cast("double")


def parse_local_time(col: Column | str, pattern: str = DATE_PATTERN) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' text as a zone-less timestamp.

    Text of another shape, impossible dates such as 30 February and empty
    text give NULL; parsing never fails the job.
    """
    c = _c(col)
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def canonical_id(col: Column | str) -> Column:
    """Customer number stored as a float to its text id: 13085.0 -> '13085'.

    The value is truncated toward zero; NULL and NaN give NULL.
    """
    number = null_if_nan(col)
    # Floats beyond the range of bigint are whole numbers already.
    return F.coalesce(number.try_cast("bigint").cast("string"), number.try_cast("decimal(38,0)").cast("string"))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from start to end, rounded down."""
    return F.timestamp_diff("DAY", _c(start), _c(end))


def quintile(rank: Column | str, n: Column | str) -> Column:
    """Quintile bucket 1..5 of rank r among n, cut as equal-width rank bins.

    Matches cutting ranks 1..n at interpolated quantiles into right-closed
    bins; n = 1 gives bucket 1.
    """
    r, total = _c(rank), _c(n)
    bucket = F.floor((F.lit(5) * (r - 1) + total - 2) / (total - 1))
    return F.when(total <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), bucket)).cast("int")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, 0 when den is 0 or either side is NULL."""
    return F.coalesce(F.try_divide(_c(num), _c(den)), F.lit(0.0)).cast("double")


@F.pandas_udf(T.StringType())
def _pounds_text(values: pd.Series) -> pd.Series:
    # Python's format rounds the exact binary value half to even, which
    # Spark's decimal casts (built from the shortest decimal text) do not.
    return values.map(lambda v: None if pd.isna(v) else f"£{float(v):,.2f}")


def pounds_text(col: Column | str) -> Column:
    """'£' plus the amount with comma thousands and two decimals.

    Rounds the exact binary value of the double half to even, so 2.675
    (stored just below) gives '£2.67'. Meant for report-sized results.
    """
    return _pounds_text(_c(col).cast("double"))


def count_text(col: Column | str) -> Column:
    """Integer with comma thousands separators: 1234 -> '1,234'."""
    return F.format_number(_c(col).cast("bigint"), 0)


def itemset_text(col: Column | str) -> Column:
    """Item array to text joined by ', ' in code-point order; NULL gives ''."""
    return F.coalesce(F.array_join(F.array_sort(_c(col)), ", "), F.lit(""))


def strip_text(col: Column | str) -> Column:
    """Remove surrounding white space, Unicode included."""
    return F.btrim(_c(col), F.lit(_WS_CHARACTERS))


def parse_itemset(col: Column | str) -> Column:
    """Item-list text to an array: split at every comma, strip, drop blanks.

    NULL or blank text gives an empty array. Lossy by design: a name that
    contains a comma becomes two items.
    """
    parts = F.transform(F.split(_c(col), ","), strip_text)
    kept = F.filter(parts, lambda x: x != F.lit(""))
    return F.coalesce(kept, F.array().cast("array<string>"))


def to_number(col: Column | str) -> Column:
    """Lenient number from text: non-numeric text, NaN and NULL give NULL."""
    text = strip_text(_c(col).cast("string"))
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def lift_weight(col: Column | str, factor: float = 3.0) -> Column:
    """Chart marker weight: lift with NULL as 0, floored at 0, times factor."""
    return F.greatest(F.coalesce(_c(col), F.lit(0.0)), F.lit(0.0)) * F.lit(factor)


def rule_label(antecedents: Column | str, consequents: Column | str) -> Column:
    """'A -> C' from the two item-list texts; a NULL side reads 'nan'."""
    return F.concat(
        F.coalesce(_c(antecedents), F.lit("nan")),
        F.lit(" -> "),
        F.coalesce(_c(consequents), F.lit("nan")),
    )
