"""Load raw office expenses into a clean ledger, with expenses that were keyed several times merged.

Two entries are one expense when date, amount, category and note agree, whatever the case, accents and spacing
of the two texts.  Amounts are compared as they are, so a refund never cancels another entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.plans import storage
from grossnet.session import work_dir
from grossnet.sources.tables import SCHEMAS, Tables

LEDGER_SCHEMA = "expense_id bigint, date date, category string, amount decimal(12,2), note string, entries bigint"
EXPENSE_QUARANTINE_SCHEMA = f"{SCHEMAS['expenses']}, reason string"


def plain_text(name: str) -> Column:
    """The column in lower case and decomposed form, without combining marks, outer white space and runs of white space.

    Null stays null.  Only texts with characters beyond ASCII go to Python, as Spark has no Unicode normaliser.
    """
    def plain_batch(values):
        import unicodedata as ud
        return values.map(lambda v: " ".join("".join(c for c in ud.normalize("NFD", v.lower()) if ud.category(c) != "Mn").split()), na_action="ignore")

    text, space = F.col(name), r"[\t-\r\x1c-\x20]+"
    ascii_only = text.rlike(r"\A[\x00-\x7f]*\z")
    simple = F.regexp_replace(F.regexp_replace(F.lower(text), space, " "), r"\A | \z", "")
    return F.when(ascii_only, simple).otherwise(F.pandas_udf(plain_batch, "string")(F.when(~ascii_only, text)))


def expense_ledger(expenses: DataFrame) -> DataFrame:
    """One row per expense: its smallest id, that entry's note as stored, the plain category and the number of entries merged.

    Entries without an amount are left out.  Nulls equal each other, but not an empty text.
    """
    plain = expenses.where("amount is not null").select("expense_id", "date", "amount", "note", plain_text("category").alias("category"), plain_text("note").alias("_note"))
    merged = plain.groupBy("date", "amount", "category", "_note").agg(F.min(F.struct("expense_id", "note")).alias("_first"), F.count("*").alias("entries"))
    return merged.select("_first.expense_id", "date", "category", "amount", "_first.note", "entries")


def load_expenses(t: Tables, ledger_path: str, quarantine_path: str) -> DataFrame:
    """Write the ledger, and the entries without an amount to the quarantine table; return the ledger.

    A table that lacks a declared column, or holds another type in it, raises ``SchemaMismatch``.
    """
    expenses = t["expenses"]
    storage.write_table(expense_ledger(expenses), ledger_path)
    storage.write_table(expenses.where("amount is null").withColumn("reason", F.lit("null_amount")), quarantine_path)
    return storage.read_table(t.spark, ledger_path, LEDGER_SCHEMA)


def load_expenses_at(spark: SparkSession, base_dir: str) -> DataFrame:
    base = work_dir(spark, "load_expenses")
    return load_expenses(Tables(spark, base_dir), f"{base}/ledger", f"{base}/quarantine")


# Reference SQL (DuckDB): the entry with the smallest id stands for all that equal it.
_PLAIN_SQL = "trim(regexp_replace(strip_accents(lower({c})), '\\s+', ' ', 'g'))"
LOAD_EXPENSES_SQL = f"""
WITH entries AS (
    SELECT *, {_PLAIN_SQL.format(c='category')} AS plain_category, {_PLAIN_SQL.format(c='note')} AS plain_note
    FROM expenses WHERE amount IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER same AS place, count(*) OVER (PARTITION BY date, amount, plain_category, plain_note) AS entries
    FROM entries WINDOW same AS (PARTITION BY date, amount, plain_category, plain_note ORDER BY expense_id)
)
SELECT expense_id, date, plain_category AS category, amount, note, entries FROM numbered WHERE place = 1
"""
