"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from careops.plans import catalog, inventory
from careops.operators.inventory import repair_ledger
from careops.sources.tables import read_table
from tests.compare import assert_same, rows_of


def test_validate_ledger_splits_every_entry_once(spark, odd, tmp_path):
    out = str(tmp_path / "ledger")
    checked = inventory.validate_ledger(spark, odd, out)
    clean = spark.read.parquet(f"{out}/clean")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert clean.count() + quarantine.count() == checked.count()
    assert clean.select("stock_entry_id").distinct().count() == clean.count()
    assert quarantine.where("problem IS NULL").count() == 0


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_repaired_ledger_agrees_with_feedings_and_stays_repaired(spark, request, tables, tmp_path):
    root = request.getfixturevalue(tables)
    columns = ["f_id", "quantity_delta_kg", "datetime", "reason", "feeding_id"]
    fixed = inventory.repair_stock_ledger(spark, root, str(tmp_path / "once"))
    assert_same(fixed, root, inventory.REPAIR_STOCK_LEDGER_SQL, columns)
    assert fixed.select("stock_entry_id").distinct().count() == fixed.count()
    again = repair_ledger(fixed, read_table(spark, root, "feeding_records"))
    assert rows_of(again, columns) == rows_of(fixed, columns)
    others = "reason IS DISTINCT FROM 'feeding'"
    assert rows_of(again.where(others)) == rows_of(fixed.where(others))


@pytest.mark.parametrize("name", ["task", "status"])
def test_code_lists_with_names(spark, small, name):
    rows = catalog.reference_lookup(spark, small, name).collect()
    assert [r.code for r in rows] == sorted(r.code for r in rows) and all(r.label and r.label != r.code for r in rows)
