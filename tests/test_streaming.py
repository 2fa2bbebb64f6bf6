"""Streaming jobs end equal to their batch definitions, across batches and restarts.

Each test splits a real input into several Parquet files in shuffled order, with
some rows delivered twice, streams the first files, stops, adds the rest and
resumes from the checkpoint. The final table must equal the batch result.
"""

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerlink.plans import invoices, workers
from ledgerlink.sources import ALL_TABLES, Tables
from ledgerlink.streaming import daily_activity, erp_current, invoice_reconcile, log_flags, sessions, stalled
from ledgerlink.streaming.common import run_to_end
from tests.compare import normalize_rows


def _split_into_files(spark, df, folder, parts=6, seed=3):
    """Write ``df`` plus a few repeated rows as ``parts`` files, rows shuffled."""
    repeats = df.sample(fraction=0.05, seed=seed)
    shuffled = df.unionByName(repeats).withColumn("__r", F.rand(seed)).orderBy("__r").drop("__r")
    staged = os.path.join(folder, "staged")
    shuffled.repartition(parts).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return staged, files


def _deliver(staged, files, target):
    """Make ``files`` appear in the watched folder (as a loader dropping new files would)."""
    os.makedirs(target, exist_ok=True)
    for f in files:
        os.link(os.path.join(staged, f), os.path.join(target, f))


def _two_runs(start, staged, files, watched):
    _deliver(staged, files[:3], watched)
    run_to_end(start())
    _deliver(staged, files[3:], watched)
    run_to_end(start())


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ledgerlink-stream-")


def test_log_flags_stream_equals_batch(spark, sf001, scratch):
    log = Tables(spark, sf001).portal_log
    staged, files = _split_into_files(spark, log, scratch)
    watched, table, ck = (os.path.join(scratch, p) for p in ("in", "table", "ck"))
    _two_runs(lambda: log_flags.start_log_flags_stream(spark, watched, table, ck, max_files_per_trigger=1),
              staged, files, watched)
    got = log_flags.read_log_flags(spark, table)
    batch = workers.flag_aggregate(log.where(F.col("freelancer_id").isNotNull()))
    expected = batch.select(
        "freelancer_id",
        *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in log_flags.FLAG_TABLE_COLUMNS[1:10]],
        *log_flags.FLAG_TABLE_COLUMNS[10:],
    )
    assert normalize_rows(got.collect()) == normalize_rows(expected.collect())
    flags = got.select(*log_flags.FLAG_TABLE_COLUMNS[1:10]).collect()
    assert all(v in (0, 1) for row in flags for v in row)


def test_daily_activity_stream_equals_batch(spark, sf001, duck_sf001, scratch):
    log = Tables(spark, sf001).portal_log
    staged, files = _split_into_files(spark, log, scratch)
    watched, table, ck = (os.path.join(scratch, p) for p in ("in", "table", "ck"))
    _two_runs(lambda: daily_activity.start_daily_activity_stream(
        spark, watched, table, ck, max_files_per_trigger=2), staged, files, watched)
    got = daily_activity.read_daily_activity(spark, table)
    expected = duck_sf001.execute(
        "SELECT CAST(created_date AS DATE), log_type, count(DISTINCT log_id), count(DISTINCT freelancer_id) "
        "FROM portal_log GROUP BY 1, 2"
    ).fetchall()
    assert normalize_rows(got.collect()) == normalize_rows(expected)


def test_erp_current_stream_equals_batch(spark, sf001, duck_sf001, scratch):
    hist = Tables(spark, sf001).erp_invoice_history
    staged, files = _split_into_files(spark, hist, scratch)
    watched, table, ck = (os.path.join(scratch, p) for p in ("in", "table", "ck"))
    _two_runs(lambda: erp_current.start_erp_current_stream(spark, watched, table, ck, max_files_per_trigger=1),
              staged, files, watched)
    got = erp_current.read_erp_current(spark, table)
    expected = duck_sf001.execute(
        "SELECT invoice_id, history_id, version_no, supplier_id, supplier_invoice_number, status_code, "
        "active, valid_from FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY version_no DESC, "
        "valid_from DESC, history_id DESC) AS rn FROM erp_invoice_history WHERE invoice_id IS NOT NULL) WHERE rn = 1"
    ).fetchall()
    assert normalize_rows(got.collect()) == normalize_rows(expected)


def test_invoice_reconcile_stream_equals_batch(spark, sf001, scratch):
    t = Tables(spark, sf001)
    staged, files = _split_into_files(spark, t.portal_invoice, scratch)
    watched, table, ck = (os.path.join(scratch, p) for p in ("in", "table", "ck"))
    _two_runs(lambda: invoice_reconcile.start_invoice_reconcile_stream(
        spark, watched, t.portal_log, t.erp_invoice_history, t.code_lookup, table, ck,
        max_files_per_trigger=2), staged, files, watched)
    got = invoice_reconcile.read_reconciled(spark, table)
    delivered = spark.read.parquet(watched)
    expected = invoices.reconciliation_rows(delivered, t.portal_log, t.erp_invoice_history, t.code_lookup)
    assert normalize_rows(got.collect()) == normalize_rows(expected.collect())


def test_changelog_snapshots_keep_latest_values(spark, scratch):
    from ledgerlink.streaming.common import ChangelogTable

    table = ChangelogTable(os.path.join(scratch, "kv"), ["k"], snapshot_every=2)
    assert table.read(spark) is None
    expected = {}
    for epoch in range(7):
        rows = [(k, epoch * 10 + k) for k in range(epoch % 3, 6, 2)]
        df = spark.createDataFrame(rows, "k long, v long")
        table.write_batch(df, epoch)
        if epoch == 4:
            table.write_batch(df, epoch)          # a replayed micro-batch rewrites the same rows
        expected.update(dict(rows))
        got = {r["k"]: r["v"] for r in table.read(spark).collect()}
        assert got == expected
    assert sorted(os.listdir(table.snapshot_path)) == ["upto=2", "upto=4", "upto=6"]


def test_sessions_stream_joins_sessions_through_late_rows(spark, sf001, scratch):
    log = Tables(spark, sf001).portal_log
    staged, files = _split_into_files(spark, log, scratch)
    watched, table, ck = (os.path.join(scratch, p) for p in ("in", "table", "ck"))
    _two_runs(lambda: sessions.start_sessions_stream(spark, watched, table, ck, max_files_per_trigger=1), staged, files, watched)
    times = {}
    for r in log.where("freelancer_id is not null").select("freelancer_id", "log_id", "created_date", "log_type").distinct().collect():
        times.setdefault(r[0], []).append((r[2], r[3]))
    for quiet in (timedelta(days=90), timedelta(days=400)):
        expected = []
        for freelancer, rows in times.items():
            last = None
            for at, kind in sorted(rows):
                if last is None or at - last >= quiet:
                    expected.append([freelancer, at, at, 0, 0, 0])
                last = expected[-1][2] = at
                expected[-1][3] += 1
                expected[-1][4] += kind == "timesheet"
                expected[-1][5] += kind == "invoice"
        assert normalize_rows(sessions.read_sessions(spark, table, quiet).collect()) == normalize_rows(expected)
    with pytest.raises(ValueError):
        sessions.read_sessions(spark, table, timedelta(hours=3))


def test_stalled_report_is_withdrawn_when_a_late_version_disproves_it(spark, scratch):
    folders = {name: os.path.join(scratch, name) for name in ("history", "pending")}

    def deliver(name, *versions):
        spec = ALL_TABLES["erp_invoice_history"]
        rows = [tuple({"valid_from": datetime(2025, 1, day) if day else datetime(2025, 6, 1), "history_id": h, "invoice_id": i,
                       "version_no": h, "status_code": status, "supplier_id": 7}.get(c) for c in spec.column_names)
                for h, i, day, status in versions]
        spark.createDataFrame(rows, spec.schema).write.mode("append").parquet(folders[name])

    def report():
        run_to_end(stalled.start_stalled_stream(spark, *folders.values(), f"{scratch}/table", f"{scratch}/ck"))
        return sorted((r.invoice_id, r.stalled_since.day, r.resumed_at) for r in stalled.read_stalled(spark, f"{scratch}/table").collect())

    deliver("history", (1, 1, 1, "20"), (2, 2, 1, "40"), (3, 3, 1, "30"))     # 40: paid
    deliver("pending", (4, 4, 20, "10"))
    assert report() == []
    deliver("pending", (5, None, 0, "10"))                                       # only the clock moves, to June
    assert report() == [(1, 1, None), (3, 1, None), (4, 20, None)]
    assert report() == [(1, 1, None), (3, 1, None), (4, 20, None)]               # a restart repeats nothing
    deliver("history", (6, 1, 0, "20"), (7, 3, 15, "95"))                        # 3 was cancelled in time
    assert report() == [(1, 1, datetime(2025, 6, 1)), (4, 20, None)]
