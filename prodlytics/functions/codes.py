"""Code tables of the subscription and shop systems, as Column decoders.

Codes compare as text, so ``' 1'`` or ``'null'`` never match a code and a
decoded column falls back to ``other`` (NULL included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Member tier (vip_type) and ordered tier (sub_orders.type) in the renewal reports.
TIER = {"2": "premium", "3": "vip", "4": "enterprise"}
# Ordered tier as worded by the order mart.
ORDER_MART_TIER = {"2": "premium", "3": "supreme vip", "4": "enterprise"}
# Subscription term (pay_mode, open_type).
TERM = {"month": "monthly", "year": "yearly"}
# Product line from pay_origin.
PRODUCT_LINE = {"1": "desktop", "2": "desktop", "3": "mobile", "4": "mobile"}
# Operating system from pay_origin.
OS_PLATFORM = {"1": "windows", "2": "windows", "3": "ios", "4": "android"}
# Payment method (pay_method).
PAYMENT_METHOD = {"1": "wallet_a", "2": "wallet_b", "3": "no_payment",
                  "4": "mini_program", "5": "app_store"}

# Shop sites in code order: web log cid 10701..10707, order from_site 24..30
# (new checkout) and 1..7 (old checkout flows).
SITES = ("www", "de", "fr", "jp", "es", "it", "pt")

# Web order status groups of the purchase funnel.
SUCCEEDED = ("10", "20")
FAILED = ("40",)
UNPAID = ("1", "50")


def decode(column: str | Column, mapping: dict[str, str], default: str | None = "other") -> Column:
    """Map text codes to labels with a first-match ``CASE``; unmatched and NULL give ``default``."""
    c = F.col(column) if isinstance(column, str) else column
    expr = None
    for code, label in mapping.items():
        cond, value = c == F.lit(code), F.lit(label)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(default))


def site_from_code(code: Column, first_code: int, default: str | None = None) -> Column:
    """Site name for consecutive integer codes starting at ``first_code``."""
    expr = None
    for i, site in enumerate(SITES):
        cond = code == F.lit(first_code + i)
        expr = F.when(cond, F.lit(site)) if expr is None else expr.when(cond, F.lit(site))
    return expr.otherwise(F.lit(default))
