"""Shared Column expressions. All are built-in Spark expressions, so they stay inside
whole-stage code generation and never start a Python worker."""

from ledgerline.functions.dates import (
    calendar_date,
    check_year_month,
    date_key,
    month_key,
    year_month_of,
)
from ledgerline.functions.money import money_total, money_total_or_zero, to_money
from ledgerline.functions.text import (
    area_code,
    branch_phone,
    customer_phone,
    folded,
    name_case,
    street_address,
    whole_number,
)

__all__ = [
    "area_code",
    "branch_phone",
    "calendar_date",
    "check_year_month",
    "customer_phone",
    "date_key",
    "folded",
    "money_total",
    "money_total_or_zero",
    "month_key",
    "name_case",
    "street_address",
    "to_money",
    "whole_number",
    "year_month_of",
]
