"""Tests for job output layout and reruns into the same output directory."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from fleetledger.plans.polling.payloads import payload_quarantine
from fleetledger.plans.refresh.stages import parquet_snapshot_sink, union_chunk_results
from fleetledger.session import with_settings
from fleetledger.sources.published import PublishedTable
from tests.messy import generate_messy_tables
from tests.shop import SHOP_TABLES
from tests.tables import at, collect_sorted_rows, write_tables


@pytest.mark.parametrize("export", [parquet_snapshot_sink, union_chunk_results])
def test_export_rerun_returns_new_data_and_preserves_previous_output(
    spark, tmp_path, export
):
    first_df = export(
        spark, write_tables(tmp_path / "in", **SHOP_TABLES), f"{tmp_path}/out"
    )
    single_service_tables = SHOP_TABLES | {"services": SHOP_TABLES["services"][1:2]}
    second_df = export(
        spark, write_tables(tmp_path / "in", **single_service_tables), f"{tmp_path}/out"
    )
    assert first_df.count() > second_df.count() == 1


def test_every_response_is_passed_or_quarantined_once(spark, messy_dir, tmp_path):
    payload_quarantine(spark, messy_dir, str(tmp_path))
    passed, quarantined = (
        collect_sorted_rows(
            PublishedTable.open(spark, f"{tmp_path}/{status}_responses").read(),
            "source",
            "response_id",
        )
        for status in ("passed", "quarantined")
    )
    tables = generate_messy_tables(seed=1)
    responses = {
        "languages": tables["language_responses"],
        "health": tables["health_responses"],
    }
    assert passed and quarantined
    assert sorted(passed + quarantined) == sorted(
        {(source, row[0]) for source in responses for row in responses[source]}
    )


def test_response_write_plans_contain_no_sort(spark, messy_dir, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, partitionBy=None):
        df = writer._df
        table_name = f"explained_write_{len(plans)}"
        df.limit(0).write.saveAsTable(table_name, "parquet", partitionBy=partitionBy)
        plans.append(
            df.sparkSession.sql(
                f"EXPLAIN INSERT INTO {table_name} SELECT * FROM {{rows}}", rows=df
            ).first()[0]
        )
        original_write(writer, path, partitionBy=partitionBy)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    assert payload_quarantine(spark, messy_dir, str(tmp_path)).sparkSession is spark
    assert plans and all(
        "WriteFiles" in plan and "Sort [" not in plan for plan in plans
    )


def test_with_settings_merges_conf_without_mutating_caller_session(strained):
    original_conf = strained.conf.getAll
    overrides = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    assert with_settings(strained, overrides).conf.getAll == original_conf | overrides
    assert strained.conf.getAll == original_conf
