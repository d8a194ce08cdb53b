"""Column expressions with the semantics the reports need.

Spark's defaults differ from the estimate conventions in a few places:
``sum`` skips NULLs (ours is strict), ``/`` fails on a zero divisor under
ANSI mode (ours gives IEEE infinities), and ``round`` rounds ties away from
zero (ours rounds half to even).  Everything here is a native Catalyst
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels used across the reports: the four core counties, the region label
# and the two station-area classes.
CORE_COUNTIES = ("King", "Kitsap", "Pierce", "Snohomish")
REGION = "Region"
GEOGRAPHY_ORDER = CORE_COUNTIES + (REGION,)
IN_STATION_AREA = "in station area"
OUT_STATION_AREA = "not in station area"

# Default report years and the default class column of the parcel dimension.
DEFAULT_YEARS = tuple(range(2010, 2024))
DEFAULT_CLASS_COLUMN = "hct_station_area_vision_2050"

# Release rules: years before 2020 come from the 2020 vintage, 2020-2022 from
# the 2022 vintage and later years from the vintage of the year itself.  The
# parcel snapshot is the 2014 base year before 2018 and the 2018 base after.
SPLIT_VINTAGE = 2020
POST_CENSAL_VINTAGE = 2022
FIRST_OWN_VINTAGE_YEAR = 2023
BASE_YEAR_EARLY = 2014
BASE_YEAR_LATE = 2018

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def chosen_vintage_value(year: int) -> int:
    """Vintage used for one estimate year (plain Python, for literals)."""
    if year < SPLIT_VINTAGE:
        return SPLIT_VINTAGE
    if year < FIRST_OWN_VINTAGE_YEAR:
        return POST_CENSAL_VINTAGE
    return year


def chosen_vintage(year: Column | str) -> Column:
    """Vintage used for each estimate year, as a column."""
    y = _col(year)
    return (
        F.when(y < SPLIT_VINTAGE, F.lit(SPLIT_VINTAGE))
        .when(y < FIRST_OWN_VINTAGE_YEAR, F.lit(POST_CENSAL_VINTAGE))
        .otherwise(y)
    )


def base_year(year: Column | str) -> Column:
    """Parcel snapshot base year for each estimate year."""
    y = _col(year)
    return F.when(y >= BASE_YEAR_LATE, F.lit(BASE_YEAR_LATE)).otherwise(F.lit(BASE_YEAR_EARLY))


def vintage_year_predicate(
    years: Iterable[int],
    vintage_col: str = "ofm_vintage",
    year_col: str = "estimate_year",
) -> Column:
    """OR of ``(vintage = v AND year IN (...))`` literal terms.

    Written with literals only so that Parquet row-group statistics, file
    partition pruning and JDBC sources can all use it.
    """
    by_vintage: dict[int, list[int]] = {}
    for y in sorted(set(int(y) for y in years)):
        by_vintage.setdefault(chosen_vintage_value(y), []).append(y)
    if not by_vintage:
        return F.lit(False)
    terms = [
        (F.col(vintage_col) == F.lit(v)) & F.col(year_col).isin(ys)
        for v, ys in sorted(by_vintage.items())
    ]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def previous_in(years: Sequence[int], year: Column | str) -> Column:
    """The previous value of a sorted year list, NULL for the first one."""
    ys = sorted(set(int(y) for y in years))
    y = _col(year)
    expr = F.lit(None).cast("int")
    for prev, cur in zip(ys, ys[1:]):
        expr = F.when(y == cur, F.lit(prev)).otherwise(expr)
    return expr


def strict_sum(x: Column | str, where: Column | None = None) -> Column:
    """Sum that is NULL when any summed value is NULL, or when no row qualifies."""
    x = _col(x)
    if where is None:
        return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x))
    v = F.when(where, x)
    n = F.count(F.when(where, F.lit(1)))
    return F.when((n > 0) & (F.count(v) == n), F.sum(v))


def strict_sum_of_partials(
    total: Column | str,
    non_null: Column | str,
    rows: Column | str,
    where: Column | None = None,
) -> Column:
    """Strict sum over pre-aggregated partial sums.

    ``total`` is a partial ``sum``, ``non_null`` the partial count of non-NULL
    values and ``rows`` the partial row count.  The result is NULL when any
    underlying value was NULL or no row qualifies, as with :func:`strict_sum`.
    """
    total, non_null, rows = _col(total), _col(non_null), _col(rows)
    if where is None:
        return F.when(F.sum(non_null) == F.sum(rows), F.sum(total))
    r = F.sum(F.when(where, rows))
    return F.when((r > 0) & (F.sum(F.when(where, non_null)) == r), F.sum(F.when(where, total)))


def round_half_even(x: Column | str, dec: int = 0) -> Column:
    """Round to ``dec`` digits with ties to even; negative ``dec`` rounds to tens, hundreds..."""
    return F.bround(_col(x), dec)


def ieee_divide(a: Column | str, b: Column | str) -> Column:
    """``a / b`` with IEEE results for a zero divisor: +-Infinity, or NaN for 0/0."""
    a, b = _col(a), _col(b)
    return F.when(b == 0, a * F.lit(_INF)).otherwise(a / b)


# Text that is a plain decimal number: optional sign, digits with at most one dot.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def plain_number(text: Column | str) -> Column:
    """The number written in ``text`` when, after trimming spaces, it is a plain decimal."""
    t = F.trim(_col(text))
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("double"))


def cell_number(number: Column | str, text: Column | str) -> Column:
    """A workbook cell read as a number: numeric cells, or text that is a plain decimal."""
    return F.coalesce(_col(number), plain_number(text))


def whole_or_zero(value: Column | str) -> Column:
    """A housing cell's whole-number value; blanks, placeholders and fractions count 0."""
    v = _col(value)
    return F.when(v.isNotNull() & (v == F.floor(v)), v).otherwise(F.lit(0.0))


def geography_label(g: Column | str, levels: Sequence[str] = GEOGRAPHY_ORDER) -> Column:
    """The geography when it is one of ``levels``, else NULL."""
    g = _col(g)
    return F.when(g.isin(list(levels)), g)


def geography_rank(g: Column | str, levels: Sequence[str] = GEOGRAPHY_ORDER) -> Column:
    """1-based rank of a geography label in ``levels``; NULL for other labels."""
    g = _col(g)
    r = F.array_position(F.array(*[F.lit(x) for x in levels]), g)
    return F.when(r > 0, r)


def first_match_removed(text: Column | str, pattern: str) -> Column:
    """Remove only the first match of a regular expression."""
    return F.regexp_replace(_col(text), r"(?s)^(.*?)(?:" + pattern + ")", "$1")


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL against a value differing and NULL against NULL equal."""
    return ~a.eqNullSafe(b)


def fail_when(condition: Column, message: str) -> Column:
    """A filter condition that is always true, but fails the query where ``condition`` holds."""
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(F.lit(True))


def utc_day(ts: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
