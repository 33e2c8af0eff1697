"""Continuous reconciliation: one reconciliation per micro-batch of arriving gateway logs.

Streaming DataFrames cannot rank rows over a batch, so each micro-batch is
reconciled as a static DataFrame inside ``foreachBatch``. The stream's offsets
take the role of the processed flag. Logs whose transfer or sender is not
known yet are carried into the next batch instead of being lost. Verdicts of
earlier batches count as prior verdicts, so a transfer gets at most one.

Each batch writes its outputs to a fresh folder and then commits them; a batch
replayed after a failure finds its commit and does nothing, so no verdict or
effect is written twice. Commits are merged as they gather, so that a batch opens few folders
however many came before it. The outputs are those of a committed run: verdicts, audit
rows, balance changes, overdrafts, rollbacks and the logs used up. Logs without a
match are written once, and the batch that matches them notes their ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledger_recon import schemas
from ledger_recon.operators import reconcile as rc
from ledger_recon.operators import remediate as rm
from ledger_recon.plans.store import ADD_UP, FACTS
from ledger_recon.sources.commits import CommitLog

VERDICT_SCHEMA = (
    "recon_id long, gtw_txn_id string, log_id long, gateway_status string, internal_status string, "
    "gateway_amount decimal(15,2), internal_amount decimal(15,2), debit decimal(15,2), credit decimal(15,2), "
    "is_out_of_order boolean, is_large boolean, result string, action_taken string, created_at timestamp"
)
LOG_FIELDS = [f.name for f in schemas.GATEWAY_LOGS.fields]

# What each batch commits. Logs without a match are unmatched; once one has a match, its id is resolved.
OUTPUTS: dict[str, str | StructType] = {
    "run_result": VERDICT_SCHEMA,
    "unmatched": schemas.GATEWAY_LOGS,
    "resolved": "log_id long",
    "reconciliation": schemas.RECONCILIATION,
    "large_transaction_audit": schemas.LARGE_TRANSACTION_AUDIT,
    **{name: FACTS[name] for name in ("consumed_logs", "balance_changes", "overdrafts", "rollbacks")},
}

# A table argument: a DataFrame, or a function returning one, called once per micro-batch so that
# rows added to the table while the stream runs are seen by later batches.
Table = DataFrame | Callable[[], DataFrame]


def _current(table: Table) -> DataFrame:
    return table() if callable(table) else table


class StreamState(CommitLog):
    """The committed outputs of a reconciliation stream under ``root``."""

    def output(self, name: str) -> DataFrame:
        """What all committed batches wrote under ``name``, one of ``OUTPUTS``."""
        return self.facts(name, OUTPUTS[name])

    def verdicts(self) -> DataFrame:
        """Every verdict the stream has committed, with its ``recon_id``."""
        return self.output("run_result")

    def carried(self) -> DataFrame:
        """Logs that no committed batch could match, waiting for their transfer."""
        return self.output("unmatched").join(self.output("resolved"), "log_id", "left_anti")


def reconcile_batch(
    state: StreamState,
    batch: DataFrame,
    batch_id: int,
    txns: Table,
    accounts: Table,
    ledger: Table,
    prior: Table,
    as_of: datetime | None,
) -> None:
    """Reconcile one micro-batch together with the carried logs, and commit its outputs.

    The reversals of earlier batches count in the balances that payments are judged against.
    """
    state.refresh()
    if batch_id < state.highest("next_batch"):
        return
    spark = state.spark
    txns, accounts, ledger, prior = _current(txns), _current(accounts), _current(ledger), _current(prior)
    as_of = as_of or datetime.now(timezone.utc)
    accounts = rm.with_balance_changes(accounts, state.output("balance_changes"))
    attempt = f"{batch_id}-{uuid.uuid4().hex[:8]}"
    out = f"{state.root}/batches/{attempt}"

    arrived, waiting = rc.unprocessed(batch).select(*LOG_FIELDS), state.carried().select(*LOG_FIELDS)
    rc.enrich(arrived.unionByName(waiting), txns, accounts).write.parquet(f"{out}/batch")
    matched = spark.read.parquet(f"{out}/batch")
    used = matched.select("log_id")
    used.write.parquet(f"{out}/consumed_logs")
    arrived.join(used, "log_id", "left_anti").write.parquet(f"{out}/unmatched")
    waiting.select("log_id").join(used, "log_id", "left_semi").write.parquet(f"{out}/resolved")

    earlier = prior.select(*rm.STORED_VERDICT_COLUMNS).unionByName(state.verdicts().select(*rm.STORED_VERDICT_COLUMNS))
    fresh = rc.verdict_rows(None, None, None, ledger, earlier, as_of, batch=matched)
    rm.ids_from_arrival_rank(earlier, fresh).select("recon_id", *rc.VERDICT_COLUMNS).write.parquet(f"{out}/run_result")
    rm.write_effects(spark.read.parquet(f"{out}/run_result"), accounts, ledger, as_of, out)
    state.commit(f"batch-{batch_id}", {name: f"{out}/{name}" for name in OUTPUTS}, {"next_batch": batch_id + 1})
    state.merge(OUTPUTS, ADD_UP)


def start_reconcile_stream(
    logs: DataFrame,
    txns: Table,
    accounts: Table,
    ledger: Table,
    prior: Table,
    out: str,
    checkpoint: str,
    as_of: datetime | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start reconciling the log stream ``logs``; outputs go under ``out``, progress under ``checkpoint``.

    Pass functions for the tables that grow while the stream runs (transfers,
    accounts, ledger), so that each micro-batch reads them afresh.
    """
    state = StreamState(logs.sparkSession, out)

    def process(batch: DataFrame, batch_id: int) -> None:
        reconcile_batch(state, batch, batch_id, txns, accounts, ledger, prior, as_of)

    writer = logs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_verdicts(spark: SparkSession, out: str) -> DataFrame:
    """The verdicts a reconciliation stream has committed so far."""
    return StreamState(spark, out).verdicts().withColumn("recon_id", F.col("recon_id").cast("long"))
