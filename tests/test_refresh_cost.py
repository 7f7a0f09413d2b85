"""Test that a mart refresh applies silver patches once, however many steps read the result."""

from __future__ import annotations

from pyspark.sql.functions import col, lit, udf

from oddsmill import tables
from oddsmill.gold import marts, publish
from oddsmill.sources.warehouse import Version
from tests.support import assert_same_rows

STORED_ROW_COUNT = 200


def test_quality_gate_and_marts_share_one_scan_of_patched_events(
    spark, warehouse, monkeypatch
):
    def create_df(table, count, title):
        ids = {name: col("id") for name in table.types if name.endswith("_id")}
        values = dict(title=lit(title), is_primary=lit(True), volume=lit(count))
        columns = dict.fromkeys(table.types, lit(None)) | ids | values
        return spark.range(count).withColumns(columns)

    with warehouse.transaction() as txn:
        for table in tables.SILVER_TABLES:
            txn.replace(table, create_df(table, STORED_ROW_COUNT, "first"))
            txn.patch(table, create_df(table, STORED_ROW_COUNT // 2, "second"))

    original_read = Version.read
    events_read = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda _: events_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def counting_read(version, table, *args, **kwargs):
        df = original_read(version, table, *args, **kwargs)
        return (
            df.filter(count_row_udf("event_id"))
            if table is tables.SILVER_EVENTS
            else df
        )

    with monkeypatch.context() as patcher:
        patcher.setattr(Version, "read", counting_read)
        publish.refresh(warehouse)
    assert events_read.value == STORED_ROW_COUNT
    for mart, build_mart in marts.MART_BUILDERS.items():
        assert_same_rows(warehouse.read(mart), build_mart(warehouse.read))
