"""Shared SQL text: fiscal-year expression and the exact money steps, for DuckDB checks.

Each query module keeps its own reference SQL beside its code; these fragments
keep the fiscal calendar and rounding identical across them.
"""

# Fiscal year of a date column (September-to-August, named by its end year).
FY_DUCK = "CAST(year({d} + INTERVAL 4 MONTH) AS INTEGER)"


def fy(d: str) -> str:
    return FY_DUCK.format(d=d)


def line_total(price: str, qty: str) -> str:
    return f"CAST(round({price} * {qty}, 2) AS DECIMAL(18,2))"


def net_invoice(pre: str, gross: str) -> str:
    return f"CAST((1 - {pre}) * CAST({gross} AS DECIMAL(18,2)) AS DECIMAL(30,6))"


def post_deductions(d: str, o: str) -> str:
    return f"CAST({d} + {o} AS DECIMAL(7,4))"


def net_amount(post: str, ni: str) -> str:
    return f"CAST(round((1 - {post}) * CAST({ni} AS DECIMAL(26,6)), 2) AS DECIMAL(18,2))"


def millions(total: str) -> str:
    return f"CAST(round(CAST({total} AS DECIMAL(28,2)) * 0.000001, 2) AS DECIMAL(18,2))"


def pct(n: str, d: str) -> str:
    return f"CASE WHEN {d} <> 0 THEN CAST({n} AS DOUBLE) * 100.0 / CAST({d} AS DOUBLE) END"


def accuracy(p: str) -> str:
    return f"CASE WHEN {p} > 100 THEN 0.0 WHEN {p} IS NOT NULL THEN 100.0 - {p} END"
