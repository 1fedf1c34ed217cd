"""Exact money arithmetic for the gross-to-net waterfall, and percentage helpers.

The waterfall is kept in decimals end to end.  Spark's ``round`` on a decimal
rounds halves away from zero, and each step is cast to a type wide enough to
hold its exact value, so Spark never rounds silently before our own ``round``:

    gross_total_price       = round(gross_price * sold_quantity, 2)            decimal(18,2)
    net_invoice_sales       = (1 - pre_invoice_discount_pct) * gross_total     decimal(30,6), exact
    post_invoice_deductions = discounts_pct + other_deductions_pct             decimal(7,4)
    net_sales               = round((1 - post_invoice_deductions) * net_invoice, 2)  decimal(18,2)
    net_sales_in_millions   = round(sum(net_sales) / 1,000,000, 2)             decimal(18,2)

Ratios reported as doubles (shares, errors, accuracy) divide exact sums only
at the end, as double arithmetic in a fixed order: ``n * 100 / d``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _one() -> Column:
    return F.lit(Decimal(1))


def _millionth() -> Column:
    return F.lit(Decimal("0.000001"))


LINE_MONEY = "decimal(18,2)"
NET_INVOICE = "decimal(30,6)"
# Exact width of (1 - decimal(6,4) rate) * decimal(18,2) line total.
_NET_INVOICE_EXACT = "decimal(26,6)"
RATE_SUM = "decimal(7,4)"
MONEY_SUM = "decimal(28,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(price: Column | str, quantity: Column | str) -> Column:
    """round(price * quantity, 2), halves away from zero; null when either is null."""
    return F.round(_col(price) * _col(quantity), 2).cast(LINE_MONEY)


def net_invoice(pre_discount_pct: Column | str, gross_total: Column | str) -> Column:
    """(1 - pre-invoice discount) * gross line total, exact and unrounded."""
    return (_one() - _col(pre_discount_pct)) * _col(gross_total).cast(LINE_MONEY)


def post_deductions(discounts_pct: Column | str, other_pct: Column | str) -> Column:
    """discounts + other deductions, as one rate."""
    return (_col(discounts_pct) + _col(other_pct)).cast(RATE_SUM)


def net_amount(post_deduction_pct: Column | str, net_invoice_sales: Column | str) -> Column:
    """round((1 - post-invoice deductions) * net invoice sales, 2); never clamped."""
    exact = (_one() - _col(post_deduction_pct).cast(RATE_SUM)) * _col(net_invoice_sales).cast(_NET_INVOICE_EXACT)
    return F.round(exact, 2).cast(LINE_MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of line money, nulls skipped."""
    return F.sum(_col(c).cast(LINE_MONEY)).cast(MONEY_SUM)


def in_millions(total: Column | str) -> Column:
    """round(total / 1,000,000, 2), halves away from zero, exact."""
    return F.round(_col(total).cast(MONEY_SUM) * _millionth(), 2).cast(LINE_MONEY)


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator * 100 / denominator as a double; null when the denominator is 0 or null."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d != 0, n.cast("double") * F.lit(100.0) / d.cast("double"))


def accuracy(abs_err_pct: Column | str) -> Column:
    """Forecast accuracy: 0 above 100 % absolute error, else 100 minus it; null for null."""
    p = _col(abs_err_pct)
    return F.when(p > 100, F.lit(0.0)).when(p.isNotNull(), F.lit(100.0) - p)
