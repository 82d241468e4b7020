"""Transaction date keys.

The feed delivers YEAR, MONTH and DAY as separate integers. The curated table keeps the
text key TIMEID (`yyyyMMdd`, no calendar check, so `20180230` survives), a real date
twin that is null unless the key is a calendar date, and YEAR_MONTH, the partition
column, taken from the key so a row with a null day has no month either.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(year: Column, month: Column, day: Column) -> Column:
    """`yyyyMMdd` text: the year as text, month and day left-padded to two digits.
    Null when any part is null. Padding cuts longer text, as lpad does."""
    return F.concat(
        year.cast("string"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lpad(day.cast("string"), 2, "0"),
    )


def calendar_date(timeid: Column) -> Column:
    """The date a `yyyyMMdd` key names, null unless it is a real calendar date."""
    return F.try_to_date(timeid, "yyyyMMdd")


def year_month_of(timeid: Column) -> Column:
    """The first six characters of a `yyyyMMdd` key as an int (`201803`)."""
    return F.substring(timeid, 1, 6).try_cast("int")


def check_year_month(year, month) -> tuple[int, int]:
    """Validate a requested year and month given as ints or digit strings.

    Returns them as ints; raises ValueError unless the year has four digits and the
    month is 1 to 12."""
    try:
        y = int(str(year).strip())
        m = int(str(month).strip())
    except (TypeError, ValueError):
        raise ValueError(f"year and month must be whole numbers, got {year!r}, {month!r}") from None
    if not 1000 <= y <= 9999:
        raise ValueError(f"year must have four digits, got {year!r}")
    if not 1 <= m <= 12:
        raise ValueError(f"month must be 1 to 12, got {month!r}")
    return y, m


def month_key(year, month) -> int:
    """The YEAR_MONTH partition value of a requested month (`2018, 3` gives 201803)."""
    y, m = check_year_month(year, month)
    return y * 100 + m
