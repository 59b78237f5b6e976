"""Catalog registration of the layer tables."""

from __future__ import annotations

from rollcall.sources.catalog import create_layer_tables, layer_tables
from rollcall.session import work_path


def test_create_layer_tables_is_idempotent(spark):
    root = work_path(spark, "catalog_tables")
    names = create_layer_tables(spark, "rollcall_layers", root)
    again = create_layer_tables(spark, "rollcall_layers", root)
    assert names == again and len(names) == len(layer_tables())
    listed = {t.name for t in spark.catalog.listTables("rollcall_layers")}
    assert listed == set(layer_tables())
    cols = spark.table("rollcall_layers.schedule_changelog").columns
    assert cols[-4:] == ["op", "cdc_ts", "source_table", "seq"]
    assert spark.table("rollcall_layers.weekly_report").count() == 0
