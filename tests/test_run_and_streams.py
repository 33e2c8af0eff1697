"""A committed run applies its effects once; streams resume from their progress without counting twice."""

import shutil
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from ledger_recon.plans import reconciliation, reports, streams

from oracle import diff, rows_of_spark

AS_OF = datetime(2026, 5, 8, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def small_data(data_root):
    return f"{data_root}/sf0.001"


def _split_parquet(src: str, folder, parts: int) -> list[str]:
    """Write a table as several files, to be fed to a stream one after another."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_stream_resumes_without_counting_twice(spark, data_root, tmp_path):
    data = f"{data_root}/odd"
    incoming, staged = tmp_path / "incoming", tmp_path / "staged"
    incoming.mkdir()
    staged.mkdir()
    files = _split_parquet(f"{data}/gateway_logs.parquet", staged, 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    shutil.copy(files[0], incoming / "a.parquet")
    streams_out = streams.st.duplicate_events_updates(streams.st.table_stream(spark, str(incoming), "gateway_logs"))
    streams.st.run_until_caught_up(streams.st.start_upserts(streams_out, out, ckpt))
    for i, f in enumerate(files[1:]):
        shutil.copy(f, incoming / f"b{i}.parquet")
    again = streams.st.duplicate_events_updates(streams.st.table_stream(spark, str(incoming), "gateway_logs"))
    streams.st.run_until_caught_up(streams.st.start_upserts(again, out, ckpt))
    got = rows_of_spark(streams.st.latest_rows(spark, out, ["gtw_txn_id"]))
    want = rows_of_spark(reports.duplicate_events(spark, data))
    assert not diff(got, want)


def test_flag_stream_emits_each_row_once_across_restarts(spark, data_root, tmp_path):
    data = f"{data_root}/odd"
    incoming, staged = tmp_path / "incoming", tmp_path / "staged"
    incoming.mkdir()
    staged.mkdir()
    files = _split_parquet(f"{data}/gateway_logs.parquet", staged, 2)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    txns = spark.read.parquet(f"{data}/gateway_txn.parquet")
    for i, f in enumerate(files):
        shutil.copy(f, incoming / f"{i}.parquet")
        flags = streams.st.late_arrival_flags(streams.st.table_stream(spark, str(incoming), "gateway_logs"), txns)
        streams.st.run_until_caught_up(streams.st.start_appends(flags, out, ckpt))
    got = rows_of_spark(spark.read.parquet(out))
    want = rows_of_spark(reports.late_arrivals(spark, data))
    assert not diff(got, want)


def test_reconcile_stream_in_several_batches_gives_one_verdict_per_transfer(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    incoming, staged = tmp_path / "incoming", tmp_path / "staged"
    incoming.mkdir()
    staged.mkdir()
    for i, f in enumerate(_split_parquet(f"{data}/gateway_logs.parquet", staged, 3)):
        shutil.copy(f, incoming / f"{i}.parquet")
    from ledger_recon.sources.tables import Tables
    from ledger_recon.streaming import reconcile_stream as rs

    t = Tables(spark, data)
    logs = streams.st.table_stream(spark, str(incoming), "gateway_logs", max_files_per_trigger=1)
    out = str(tmp_path / "out")
    q = rs.start_reconcile_stream(logs, t.gateway_txn, t.accounts, t.transaction_log, t.reconciliation, out,
                                  str(tmp_path / "ckpt"), AS_OF)
    streams.st.run_until_caught_up(q)
    verdicts = rs.stream_verdicts(spark, out)
    assert len(rs.StreamState(spark, out).entries()) == 3
    n = verdicts.count()
    assert n == verdicts.select("gtw_txn_id").distinct().count() == verdicts.select("recon_id").distinct().count()
    prior = t.reconciliation.select("gtw_txn_id")
    assert verdicts.join(prior, "gtw_txn_id", "left_semi").count() == 0
    batch_once = reconciliation.reconcile_verdicts(spark, data).select("gtw_txn_id")
    assert {r[0] for r in verdicts.select("gtw_txn_id").collect()} == {r[0] for r in batch_once.collect()}


def test_reconcile_stream_carries_logs_until_their_transfer_arrives(spark, tmp_path):
    """Made-up rows: the log of T2 arrives one batch before its transfer does."""
    from decimal import Decimal as D

    from ledger_recon import schemas
    from ledger_recon.streaming import reconcile_stream as rs

    t0 = datetime(2026, 4, 1, tzinfo=timezone.utc)
    logs_in, txns_in = tmp_path / "logs", tmp_path / "txns"

    def write(rows, schema, folder, name):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / name))

    write([(1, "T1", 1, D("10.00"), "SUCCESS", t0, False), (2, "T2", 1, D("20.00"), "SUCCESS", t0, False)],
          schemas.GATEWAY_LOGS, logs_in, "a")
    write([("T1", "k1", 1, 7, 8, D("10.00"), "SUCCESS", t0, t0)], schemas.GATEWAY_TXN, txns_in, "a")
    accounts = spark.createDataFrame([(7, 1, 1, 1, "A7", D("100.00"), "SAVINGS", None, None)], schemas.ACCOUNTS)
    ledger = spark.createDataFrame([(1, "T1", 7, "DEBIT", D("10.00"), "SUCCESS", t0),
                                    (2, "T1", 8, "CREDIT", D("10.00"), "SUCCESS", t0)], schemas.TRANSACTION_LOG)
    prior = spark.createDataFrame([], schemas.RECONCILIATION)

    def txns():
        return spark.read.schema(schemas.GATEWAY_TXN).parquet(str(txns_in / "*"))

    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run_stream():
        logs = streams.st.table_stream(spark, str(logs_in / "*"), "gateway_logs")
        q = rs.start_reconcile_stream(logs, txns, accounts, ledger, prior, out, ckpt, AS_OF)
        streams.st.run_until_caught_up(q)

    run_stream()
    assert {r.gtw_txn_id for r in rs.stream_verdicts(spark, out).collect()} == {"T1"}
    # The transfer of T2 arrives, with a new unrelated log that triggers the next batch.
    write([("T2", "k2", 1, 7, 8, D("20.00"), "SUCCESS", t0, t0)], schemas.GATEWAY_TXN, txns_in, "b")
    write([(3, "T9", 1, D("1.00"), "SUCCESS", t0, False)], schemas.GATEWAY_LOGS, logs_in, "b")
    run_stream()
    got = {r.gtw_txn_id: r.result for r in rs.stream_verdicts(spark, out).collect()}
    assert got == {"T1": "MATCH", "T2": "MISSING_INTERNAL"}
    carried = rs.StreamState(spark, out).carried().select("log_id").collect()
    assert [r.log_id for r in carried] == [3]
    # The missing ledger rows of T2 call for a rollback; both matched logs are used up.
    state = rs.StreamState(spark, out)
    assert [r.gtw_txn_id for r in state.output("rollbacks").collect()] == ["T2"]
    assert {r.log_id for r in state.output("consumed_logs").collect()} == {1, 2}


def test_alerts_for_missing_reports_are_raised_withdrawn_and_cleared(spark, tmp_path):
    """Made-up rows in three batches, with a restart between them; the reports come in any order."""
    from decimal import Decimal as D

    from ledger_recon import schemas

    t0, folder = datetime(2026, 4, 1, tzinfo=timezone.utc), tmp_path / "data"

    def arrive(name, rows, batch):
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(str(folder / f"{name}.parquet-{batch}"))

    def transfer(n, status="SUCCESS", at=t0):
        return (f"T{n}", f"k{n}", 1, 7, 8, D("10.00"), status, at, at)

    def report(n, seconds, log):
        return (log, f"T{n}", 1, D("10.00"), "FAILED", None if seconds is None else t0 + timedelta(seconds=seconds), True)

    def alerts():
        rows = streams.stream_missing_reports(spark, str(folder), 300, str(tmp_path / "out"), str(tmp_path / "progress")).collect()
        return {r.gtw_txn_id: (r.is_reported, r.cleared_at and (r.cleared_at.astimezone(timezone.utc) - t0).seconds) for r in rows}

    arrive("gateway_txn", [transfer(1), transfer(2), transfer(3), transfer(4, "INITIATED"), transfer(5, at=None)], 1)
    arrive("gateway_logs", [report(1, 300, 1), report(6, 301, 2)], 1)
    assert alerts() == {"T2": (False, None), "T3": (False, None)}
    arrive("gateway_txn", [transfer(6), transfer(7)], 2)
    arrive("gateway_logs", [report(2, 900, 3), report(3, 900, 4), report(7, None, 5)], 2)
    assert alerts() == {"T2": (True, 900), "T3": (True, 900), "T6": (True, 301), "T7": (True, None)}
    arrive("gateway_txn", [transfer(8)], 3)
    arrive("gateway_logs", [report(3, 100, 6), report(2, 400, 7)], 3)
    assert alerts() == {"T2": (True, 400), "T6": (True, 301), "T7": (True, None), "T8": (False, None)}


@pytest.mark.parametrize("name", ["duplicate_events", "late_arrivals", "status_mismatches", "ledger_totals"])
def test_streams_read_tables_stored_as_folders(spark, small_data, tmp_path, name):
    for table in ("gateway_logs", "gateway_txn", "transaction_log"):
        spark.read.parquet(f"{small_data}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    got = rows_of_spark(getattr(streams, f"stream_{name}")(spark, str(tmp_path)))
    batch = reconciliation if name == "ledger_totals" else reports
    want = rows_of_spark(getattr(batch, name)(spark, small_data))
    assert got and not diff(got, want)
