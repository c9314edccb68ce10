"""Jobs over the feed stock ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.operators import inventory as op
from careops.session import output_root
from careops.sources.requests import field, kg, parsed_requests
from careops.sources.sinks import write_snapshot
from careops.sources.tables import read_table


def inventory_report(spark: SparkSession, root: str) -> DataFrame:
    """Current stock of every feed, lowest first."""
    return op.inventory_report(read_table(spark, root, "feeds"), read_table(spark, root, "feeding_inventory"))


def low_stock(spark: SparkSession, root: str, threshold: float = 50) -> DataFrame:
    """Feeds flagged when their stock is below the reorder threshold."""
    return op.low_stock(inventory_report(spark, root), threshold)


def feeding_requests(spark: SparkSession, root: str) -> DataFrame:
    """Distinct add_feeding requests whose amount is a number: request_id, received_at, a_id, f_id, amount, user_id."""
    req = parsed_requests(read_table(spark, root, "action_requests"), "add_feeding")
    return (req.where(F.col("is_object"))
            .select("request_id", "received_at", field("a_id").alias("a_id"), field("f_id").alias("f_id"),
                    kg("amount").alias("amount"), field("user_id").alias("user_id"))
            .where(F.col("amount").isNotNull()))


def stock_sufficiency(spark: SparkSession, root: str) -> DataFrame:
    """Each feeding request alone against its feed's current stock."""
    return op.stock_sufficiency(feeding_requests(spark, root), read_table(spark, root, "feeding_inventory"))


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: stock debited for feedings against food recorded as fed."""
    return op.ledger_reconciliation(read_table(spark, root, "feeding_records"),
                                    read_table(spark, root, "feeding_inventory"))


def ledger_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Feedings and debits that do not pair one to one."""
    return op.ledger_orphans(read_table(spark, root, "feeding_records"),
                             read_table(spark, root, "feeding_inventory"))


def validate_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check every distinct ledger entry; write a clean ledger and a quarantine table.

    The checked entries are written once to ``<out>/checked``; the clean ledger
    (``<out>/clean``, one row per entry, ledger columns) and the quarantine
    (``<out>/quarantine``, with the problem) are cut from that copy, so the raw
    ledger is scanned once. Returns stock_entry_id, copies, problem.
    """
    out = out or f"{output_root(spark)}/validate_ledger"
    checked = op.ledger_problems(read_table(spark, root, "feeding_inventory"), read_table(spark, root, "feeds"))
    write_snapshot(checked, f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    ledger_cols = ["stock_entry_id", "f_id", "quantity_delta_kg", "datetime", "reason", "feeding_id"]
    write_snapshot(stored.where(F.col("problem").isNull()).select(*ledger_cols), f"{out}/clean")
    write_snapshot(stored.where(F.col("problem").isNotNull()).select(*ledger_cols, "problem"),
                   f"{out}/quarantine")
    return stored.select("stock_entry_id", "copies", "problem")


def repair_stock_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the ledger so that debits equal recorded feedings and no stock was ever negative; writes the next ledger."""
    path = f"{out or f'{output_root(spark)}/repair_stock_ledger'}/feeding_inventory"
    write_snapshot(op.repair_ledger(read_table(spark, root, "feeding_inventory"), read_table(spark, root, "feeding_records")), path)
    return spark.read.parquet(path)


def daily_stock_balance(spark: SparkSession, root: str, end_day: str | date = "2025-11-30",
                        threshold: float = 50) -> DataFrame:
    """Each feed's closing stock for every day of history with a low-stock flag."""
    return op.daily_stock_balance(read_table(spark, root, "feeding_inventory"), end_day, threshold)


def feed_usage_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Food fed per feed and month."""
    return op.feed_usage_monthly(read_table(spark, root, "feeding_records"), read_table(spark, root, "feeds"))


# Reference SQL (DuckDB).
_STOCK = "SELECT f_id, sum(quantity_delta_kg)::DECIMAL(28,3) AS stock FROM (SELECT DISTINCT * FROM feeding_inventory) GROUP BY f_id"

INVENTORY_REPORT_SQL = f"""
SELECT f.f_id, f.feed_name AS f_name, 'kg' AS unit, coalesce(s.stock, 0)::DECIMAL(28,3) AS current_stock
FROM feeds f LEFT JOIN ({_STOCK}) s ON s.f_id = f.f_id ORDER BY current_stock, f.f_id
"""
LOW_STOCK_SQL = f"""
SELECT f_id, f_name, current_stock, current_stock < 50 AS is_low FROM ({INVENTORY_REPORT_SQL})
"""
STOCK_SUFFICIENCY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM action_requests WHERE action = 'add_feeding'
           AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
p AS (SELECT request_id, payload ->> '$.f_id' AS f_id,
             TRY_CAST(round(TRY_CAST(trim(payload ->> '$.amount') AS DECIMAL(38,10)), 3) AS DECIMAL(18,3)) AS amount,
             trim(payload ->> '$.amount') AS amount_text FROM r)
SELECT p.request_id, p.f_id, p.amount, coalesce(s.stock, 0)::DECIMAL(28,3) AS current_stock,
       coalesce(s.stock, 0) >= p.amount AS sufficient
FROM p LEFT JOIN ({_STOCK}) s ON s.f_id = p.f_id
WHERE p.amount IS NOT NULL AND regexp_matches(p.amount_text, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
"""
LEDGER_RECONCILIATION_SQL = """
WITH fr AS (SELECT f_id, sum(feeding_amount_kg) AS fed FROM (SELECT DISTINCT * FROM feeding_records) GROUP BY f_id),
le AS (SELECT f_id, -sum(CASE WHEN reason = 'feeding' THEN quantity_delta_kg END) AS deb
       FROM (SELECT DISTINCT * FROM feeding_inventory) GROUP BY f_id),
k AS (SELECT f_id FROM fr UNION SELECT f_id FROM le)
SELECT k.f_id, coalesce(fr.fed, 0)::DECIMAL(28,3) AS fed, coalesce(le.deb, 0)::DECIMAL(28,3) AS debited,
       (coalesce(le.deb, 0) - coalesce(fr.fed, 0))::DECIMAL(28,3) AS gap,
       abs(coalesce(le.deb, 0) - coalesce(fr.fed, 0)) <= 0.01 AS balanced
FROM k LEFT JOIN fr ON fr.f_id IS NOT DISTINCT FROM k.f_id LEFT JOIN le ON le.f_id IS NOT DISTINCT FROM k.f_id
"""
LEDGER_ORPHANS_SQL = """
WITH f AS (SELECT DISTINCT feeding_id, f_id, feeding_amount_kg AS fed FROM feeding_records),
d AS (SELECT DISTINCT stock_entry_id, feeding_id, f_id, (-quantity_delta_kg)::DECIMAL(18,3) AS debited
      FROM feeding_inventory WHERE reason = 'feeding'),
j AS (SELECT d.*, f.fed, f.f_id AS fed_f_id, f.feeding_id IS NOT NULL AS matched
      FROM d LEFT JOIN f ON f.feeding_id = d.feeding_id)
SELECT 'orphan_debit' AS issue, feeding_id, stock_entry_id, f_id, NULL::DECIMAL(18,3) AS fed, debited FROM j WHERE NOT matched
UNION ALL SELECT 'amount_mismatch', feeding_id, stock_entry_id, f_id, fed, debited FROM j
  WHERE matched AND (fed IS NULL OR fed <> debited)
UNION ALL SELECT 'feed_mismatch', feeding_id, stock_entry_id, f_id, fed, debited FROM j
  WHERE matched AND fed_f_id <> f_id
UNION ALL SELECT 'missing_debit', feeding_id, NULL, f_id, fed, NULL FROM f
  WHERE fed IS NOT NULL AND feeding_id NOT IN (SELECT feeding_id FROM d WHERE feeding_id IS NOT NULL)
"""
VALIDATE_LEDGER_SQL = """
WITH e AS (SELECT stock_entry_id, count(*) AS copies, any_value(f_id) AS f_id,
                  any_value(quantity_delta_kg) AS q, any_value(reason) AS reason, any_value(feeding_id) AS fid
           FROM feeding_inventory GROUP BY stock_entry_id)
SELECT stock_entry_id, copies,
       CASE WHEN f_id NOT IN (SELECT f_id FROM feeds) OR f_id IS NULL THEN 'unknown_feed'
            WHEN reason IS NULL THEN 'missing_reason'
            WHEN reason = 'purchase' THEN CASE WHEN q <= 0 OR fid IS NOT NULL THEN 'bad_purchase' END
            WHEN reason = 'feeding' THEN CASE WHEN q >= 0 OR fid IS NULL THEN 'bad_debit' END
            ELSE 'unknown_reason' END AS problem
FROM e
"""
DAILY_STOCK_BALANCE_SQL = """
WITH e AS (SELECT DISTINCT * FROM feeding_inventory),
d AS (SELECT f_id, datetime::DATE AS day, sum(quantity_delta_kg) AS delta FROM e GROUP BY 1, 2),
c AS (SELECT f_id, unnest(generate_series(min(day), DATE '2025-11-30', INTERVAL 1 DAY))::DATE AS day
      FROM d GROUP BY f_id HAVING min(day) <= DATE '2025-11-30'),
b AS (SELECT c.f_id, c.day, (sum(coalesce(d.delta, 0)) OVER (PARTITION BY c.f_id ORDER BY c.day
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(28,3) AS closing_balance
      FROM c LEFT JOIN d ON d.f_id = c.f_id AND d.day = c.day)
SELECT f_id, day, closing_balance, closing_balance < 50 AS is_low FROM b
"""
FEED_USAGE_MONTHLY_SQL = """
WITH f AS (SELECT DISTINCT * FROM feeding_records)
SELECT f.f_id, any_value(feeds.category) AS category, date_trunc('month', f.feed_date)::DATE AS month,
       coalesce(sum(f.feeding_amount_kg), 0)::DECIMAL(28,3) AS fed_kg, count(*) AS feedings,
       count(DISTINCT f.a_id) AS animals
FROM f LEFT JOIN feeds ON feeds.f_id = f.f_id GROUP BY f.f_id, month
"""

# Without stock_entry_id, as new entries may have any unused number.
REPAIR_STOCK_LEDGER_SQL = """
WITH kept AS (SELECT DISTINCT * FROM feeding_inventory
              WHERE NOT coalesce(reason = 'feeding' OR (reason IS NULL AND feeding_id IS NOT NULL), false)),
moves AS (SELECT f_id, quantity_delta_kg, datetime, reason, feeding_id FROM kept
          UNION ALL SELECT f_id, -feeding_amount_kg, feed_date, 'feeding', feeding_id
          FROM (SELECT DISTINCT * FROM feeding_records) WHERE feeding_amount_kg IS NOT NULL),
balances AS (SELECT f_id, datetime, sum(quantity_delta_kg) OVER (PARTITION BY f_id ORDER BY datetime) AS balance FROM moves)
SELECT * FROM moves
UNION ALL SELECT f_id, -min(balance), min(datetime), 'purchase', NULL FROM balances GROUP BY f_id HAVING min(balance) < 0
"""
