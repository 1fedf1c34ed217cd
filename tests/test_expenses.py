"""The expense ledger: what merges, what stays apart, and what is rejected."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from grossnet.plans import storage
from grossnet.plans.expenses import EXPENSE_QUARANTINE_SCHEMA, load_expenses
from grossnet.sources.tables import SCHEMAS, SchemaMismatch, Tables, conform

DAY = dt.date(2021, 5, 3)


def test_entries_merge_whatever_their_spelling(spark, scratch):
    rows = [  # made-up entries
        (5, DAY, " Café\t ", Decimal("9.50"), "Team  Lunch"), (3, DAY, "CAFE", Decimal("9.50"), "team lunch "), (4, DAY, "café", Decimal("9.50"), "TÉAM lunch"),
        (6, DAY, "cafe", Decimal("-9.50"), "team lunch"), (7, DAY, "cafe", Decimal("0.00"), None), (8, DAY, "café", Decimal("0.00"), None),
        (9, DAY, "cafe", Decimal("0.00"), ""), (10, DAY, "cafe", Decimal("0.00"), " \n"), (11, DAY, None, None, "x"), (12, DAY, None, Decimal("1.00"), "x")]
    t = Tables(spark, scratch).replace(expenses=spark.createDataFrame(rows, SCHEMAS["expenses"]))
    found = {r.expense_id: (r.category, r.amount, r.note, r.entries) for r in load_expenses(t, f"{scratch}/ledger", f"{scratch}/quarantine").collect()}
    assert found == {
        3: ("cafe", Decimal("9.50"), "team lunch ", 3), 6: ("cafe", Decimal("-9.50"), "team lunch", 1), 7: ("cafe", Decimal("0.00"), None, 2),
        9: ("cafe", Decimal("0.00"), "", 2), 12: (None, Decimal("1.00"), "x", 1)}
    assert [(r.expense_id, r.reason) for r in storage.read_table(spark, f"{scratch}/quarantine", EXPENSE_QUARANTINE_SCHEMA).collect()] == [(11, "null_amount")]


def test_a_table_of_another_schema_is_refused(spark):
    with pytest.raises(SchemaMismatch):
        conform(spark.createDataFrame([(1, "x")], "expense_id long, amount string"), "expenses")
