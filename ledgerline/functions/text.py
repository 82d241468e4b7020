"""Text expressions: name casing, collated matching, addresses, phones and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation under which people's names and types are matched: ignores letter case and
# accents, but not white space.
FOLDED = "UNICODE_CI_AI"

# Placeholder area codes for customer phones, which arrive without one.
AREA_CODES = ("123", "456", "789")


def folded(value: Column) -> Column:
    """The text under the case- and accent-insensitive collation, for matching only."""
    return F.collate(value, FOLDED)


def name_case(name: Column) -> Column:
    """First letter of each space-separated word upper-cased, the rest lower-cased.
    Hyphens and apostrophes do not start a word: `JEAN-LUC` gives `Jean-luc`."""
    return F.initcap(name)


def whole_number(text: Column, dtype: str = "int") -> Column:
    """Text read as a whole number of the given type; null when it is not one."""
    return text.try_cast(dtype)


def street_address(apt: Column, street: Column) -> Column:
    """`<apt>, <street>`, null when either part is null."""
    return F.concat(apt, F.lit(", "), street)


def branch_phone(digits: Column) -> Column:
    """`(XXX)XXX-XXXX` from characters 1-3, 4-6 and 7-10, with no length check."""
    return F.concat(
        F.lit("("),
        F.substring(digits, 1, 3),
        F.lit(")"),
        F.substring(digits, 4, 3),
        F.lit("-"),
        F.substring(digits, 7, 4),
    )


def customer_phone(area: Column, digits: Column) -> Column:
    """`(<area>)XXX-XXXX` from a seven-character local number."""
    return F.concat(
        F.lit("("),
        area,
        F.lit(")"),
        F.substring(digits, 1, 3),
        F.lit("-"),
        F.substring(digits, 4, 4),
    )


def area_code(key: Column, codes=AREA_CODES, seed: int = 42) -> Column:
    """A placeholder area code chosen by hashing the key, so a key always gets the same
    code, on every run and under any partitioning.

    The code is picked by the first 32 bits of md5('<seed>:<key>') modulo the number of
    codes; a null key hashes as empty text."""
    codes = tuple(codes)
    if not codes:
        raise ValueError("at least one area code is needed")
    if len(codes) == 1:
        return F.lit(codes[0])
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % len(codes)
    return F.element_at(F.array(*[F.lit(c) for c in codes]), (bucket + 1).cast("int"))
