"""Scalar column expressions: dates, signed volumes, text fields of the ledger and worklist.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  NaN and infinities do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Text that reads as a whole number.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

BYTE_ORDER_MARK = "\ufeff"

SECONDS_PER_DAY = 86400


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_bucket(day) -> Column:
    """First day of the month of a DATE (a DATE, not a timestamp)."""
    return F.trunc(col(day), "month")


def parse_period(text) -> Column:
    """`yyyyMM` from the first six characters of a period text, day set to 1; NULL if it does not parse."""
    return F.try_to_date(F.substring(col(text), 1, 6), "yyyyMM")


def parse_iso_date(text) -> Column:
    """Date from the first ten characters (`yyyy-MM-dd`); NULL if they do not form one."""
    head = F.regexp_extract(col(text), r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(head != "", F.try_to_date(head, "yyyy-MM-dd"))


def decimal_value(text) -> Column:
    """The text as a DOUBLE when, trimmed, it reads as a decimal number; otherwise NULL."""
    t = F.trim(col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def integer_value(text) -> Column:
    """The text as a BIGINT when, trimmed, it reads as a whole number; otherwise NULL."""
    t = F.trim(col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def strip_bom(text) -> Column:
    """Remove one leading byte-order mark."""
    c = col(text)
    return F.when(c.startswith(BYTE_ORDER_MARK), F.substring(c, 2, 1 << 30)).otherwise(c)


def total_volume(scheduled="scheduled", no_notice="no_notice") -> Column:
    """Scheduled plus no-notice volume; NULL when either is NULL (no coalescing)."""
    return col(scheduled) + col(no_notice)


def signed(volume, sign="sign") -> Column:
    """Receipts count negative, deliveries positive: -volume * sign, NULL if either is NULL."""
    return -col(volume) * col(sign)


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / SECONDS_PER_DAY).cast("int"))


def posted_on_or_after(ts, day) -> Column:
    """True when timestamp `ts` is at or after 00:00 UTC of DATE `day`."""
    return F.unix_seconds(col(ts)) >= F.unix_date(col(day)).cast("long") * SECONDS_PER_DAY


def let(value: Column, then) -> Column:
    """`then(value)`, with the value computed once however often `then` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def format_score(r2) -> Column:
    """A score from 0 up with exactly four decimals, correctly rounded from the double; 'undefined' if NULL or NaN.

    Spark's format_number rounds the shortest decimal form of a double, not its stored binary value (5e-05 becomes
    0.0000 although the double is slightly above the tie). So the double is cut into two whole numbers of 35
    bits, which hold it exactly, and 20,000 times the score is computed from them. Its last bit tells whether the rest is half or
    more; a tie goes to the even digit.
    """
    half, score = 1 << 35, col(r2).cast("double")

    def parts(v: Column) -> Column:
        scaled = v * F.lit(float(half))
        low = F.floor((scaled - F.floor(scaled).cast("double")) * F.lit(float(half))) * 20_000
        return F.struct(F.floor(scaled).alias("high"), low.alias("low"))

    def total(p: Column) -> Column:
        return F.struct((p["high"] * 20_000 + F.shiftright(p["low"], 35)).alias("n"), (p["low"].bitwiseAND(F.lit(half - 1)) == 0).alias("exact"))

    def rounded(t: Column) -> Column:
        down = F.shiftright(t["n"], 36)
        tie = t["exact"] & (t["n"].bitwiseAND(F.lit(half - 1)) == 0)
        up = (F.shiftright(t["n"], 35) % 2 == 1) & (~tie | (down % 2 == 1))
        return down + up.cast("long")

    text = lambda n: F.concat_ws(".", F.floor(n / 10_000), F.lpad((n % 10_000).cast("string"), 4, "0"))
    written = let(let(let(let(score, parts), total), rounded), text)
    return F.when(score.isNull() | F.isnan(score), F.lit("undefined")).otherwise(written)


def ledger_line(location_ids, plant_code, r2, run_date) -> Column:
    """One ledger log line: labelled fields separated by ' | ', no trailing newline."""
    return F.concat(
        F.lit("loc_id : "),
        col(location_ids),
        F.lit(" | plant_code : "),
        col(plant_code).cast("string"),
        F.lit(" | R2 : "),
        format_score(r2),
        F.lit(" | date_att: "),
        F.date_format(col(run_date), "yyyy-MM-dd"),
    )


def primary_location(location_ids_text) -> Column:
    """First id of a ';'-joined location list, as BIGINT (NULL if it is not a number)."""
    return integer_value(F.get(F.split(F.trim(col(location_ids_text)), ";"), 0))


def clean_location_name(name) -> Column:
    """Location name with each comma replaced by a blank, so it cannot split a CSV field."""
    return F.translate(col(name), ",", " ")


def join_ids(ids) -> Column:
    """Distinct ids, ascending as numbers, joined by ';' (so 9 precedes 100)."""
    return F.array_join(F.array_sort(F.array_distinct(col(ids))), ";")


def array_length(arr) -> Column:
    """Number of elements of an array, 0 when the array is NULL (whatever the ANSI setting)."""
    a = col(arr)
    return F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))


def text_or_na(c) -> Column:
    """A value as text for the worklist, with NULL written as 'NA'."""
    return F.coalesce(col(c).cast("string"), F.lit("NA"))
