"""Publishing jobs: run summaries, and the file layout compaction produces."""

import glob
import os

import pyarrow.parquet as pq

import frames
from tidemark.operators.curate import curate_orders
from tidemark.plans.publishing import run_curation
from tidemark.schemas import CURATED_COLUMNS
from tidemark.sources import curated_store as store


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_run_summary_counts_inputs_and_written_rows(spark, scratch):
    run = run_curation(
        spark,
        frames.events(spark, frames.SAMPLE_EVENTS),
        frames.customers(spark, frames.SAMPLE_CUSTOMERS),
        scratch,
    )
    assert tuple(run.summary.first()) == (9, 4, 3)


def test_no_valid_events_publishes_an_empty_table(spark, scratch):
    invalid = [r for r in frames.EDGE_EVENTS if r[0] in ("e-6", "e-7", "e-8", "e-9", None)]
    run = run_curation(spark, frames.events(spark, invalid), None, scratch)
    back = store.read_curated(spark, run.output_path)
    assert tuple(back.columns) == CURATED_COLUMNS and back.count() == 0
    assert tuple(run.summary.first()) == (len(invalid), 0, 0)


def test_compaction_writes_few_sorted_zstd_files_per_date(spark, scratch):
    rows = []
    for i in range(400):
        rows.append((f"o-{i}", f"c-{i % 7}", f"2024-05-0{1 + i % 3}T10:00:00Z", ("SHIPPED", "CREATED")[i % 2], 1.0 + i))
    curated = curate_orders(frames.events(spark, rows), None).repartition(16)
    store.compact_curated(curated, scratch, compression="zstd", max_rows_per_file=100)
    back = store.read_curated(spark, scratch)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in curated.collect())
    for folder in glob.glob(os.path.join(_local(scratch), "order_date=*")):
        files = glob.glob(os.path.join(folder, "*.parquet"))
        assert 1 <= len(files) <= 3
        for f in files:
            meta = pq.ParquetFile(f).metadata
            assert meta.row_group(0).column(0).compression == "ZSTD"
            table = pq.read_table(f, columns=["status", "customer_id"]).to_pylist()
            keys = [(r["status"], r["customer_id"]) for r in table]
            assert keys == sorted(keys)
