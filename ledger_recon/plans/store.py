"""The stored tables: a folder of base tables, and all that runs and postings committed since.

Parquet has no multi-table transaction, so a writer puts its outputs into folders of its own and
then commits them together (``sources.commits``). Stopped before that, it leaves nothing
visible. Nothing is ever overwritten or deleted.

Outputs are facts: new rows of a table, an amount per account, transfers rolled back and when, logs
used up. The current state of a table is the base with all committed facts applied. Facts add
up to the same in any order, and rows that arrive in the base tables are always seen.

Layout under the store root, besides the commits::

    _job_events/<job>-<n>-<attempt>/   RUNNING, SUCCESS or FAILED events
    runs/<job>-<attempt>/<output>/     the outputs of a reconciliation run
    postings/<attempt>/<output>/       the outputs of a posting
    repairs/<attempt>/<output>/        logs that were given their transfer's id, with the id they had
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ledger_recon import schemas
from ledger_recon.functions.columns import money
from ledger_recon.operators import remediate as rm
from ledger_recon.sources.commits import CommitLog
from ledger_recon.sources.tables import read_table

# Tables that gain rows, with the column that numbers them.
APPENDED = {
    "gateway_txn": None,
    "transaction_log": "txn_id",
    "gateway_logs": "log_id",
    "reconciliation": "recon_id",
    "large_transaction_audit": "audit_id",
}

# What is recorded about rows that change, and about each transfer request.
FACTS = {
    "balance_changes": "account_id long, delta decimal(15,2)",
    "rollbacks": "gtw_txn_id string, rolled_back_at timestamp",
    "consumed_logs": "log_id long",
    "log_repairs": "log_id long, gtw_txn_id string, repaired_id string",
    "overdrafts": "account_id long, old_balance decimal(15,2), delta decimal(15,2), balance decimal(15,2), shortfall decimal(15,2)",
    "settled_requests": "request_id long, day date, gtw_txn_id string, status string, reject_reason string",
}

# How facts are merged that need not be kept one by one.
ADD_UP = {"balance_changes": lambda changes: changes.groupBy("account_id").agg(money(F.sum("delta")).alias("delta"))}

_EVENT_SCHEMA = "job_id long, seq long, status string, message string, at timestamp"


class Store(CommitLog):
    """Base tables in ``base_dir`` plus what was committed under ``root``."""

    def __init__(self, spark: SparkSession, base_dir: str, root: str):
        super().__init__(spark, root)
        self.base_dir = base_dir.rstrip("/")
        self._base_ids = {}

    def facts(self, name: str, schema: str | StructType | None = None) -> DataFrame:
        """Everything committed under ``name``; for a table, its new rows."""
        return super().facts(name, schema or FACTS.get(name) or self._columns(name))

    def _columns(self, name: str) -> StructType:
        return schemas.LARGE_TRANSACTION_AUDIT if name == "large_transaction_audit" else schemas.TABLES[name]

    def table(self, name: str) -> DataFrame:
        """The current table: the base with all committed facts."""
        if name == "large_transaction_audit":
            return self.facts(name)
        base = read_table(self.spark, self.base_dir, name)
        if any(name in e.outputs for e in self.entries()):
            base = base.unionByName(self.facts(name))
        if name == "accounts" and self.entries():
            return rm.with_balance_changes(base, self.facts("balance_changes"))
        if name == "gateway_txn" and self.entries():
            rolled = self.facts("rollbacks").groupBy("gtw_txn_id").agg(F.max("rolled_back_at").alias("__at"))
            return (
                base.join(rolled, "gtw_txn_id", "left")
                .withColumn("status", F.when(F.col("__at").isNotNull(), "ROLLEDBACK").otherwise(F.col("status")))
                .withColumn("updated_at", F.coalesce("__at", "updated_at"))
                .select(*base.columns)
            )
        if name == "gateway_logs" and self.entries():
            return rm.mark_processed(rm.with_repaired_ids(base, self.facts("log_repairs")), self.facts("consumed_logs"))
        return base

    def refresh(self) -> None:
        super().refresh()
        self._base_ids: dict[str, int] = {}

    def top_id(self, table: str) -> int:
        """The highest id of ``table`` so far; new rows are numbered above it.

        Committed rows are not read: each commit records its highest ids. The base tables are read once per refresh.
        """
        column = APPENDED[table]
        if table not in self._base_ids and table != "large_transaction_audit":
            self._base_ids[table] = read_table(self.spark, self.base_dir, table).agg(F.max(column)).first()[0] or 0
        return max(self.highest(column), self._base_ids.get(table, 0))

    def last_id(self, table: str) -> DataFrame:
        """``top_id`` as a table of one row."""
        return self.spark.createDataFrame([(self.top_id(table),)], f"{APPENDED[table]} long")

    def commit_folder(self, key: str, folder: str, names: list[str]) -> None:
        """Commit the outputs ``names`` in ``folder``, noting the highest id of each table that gains rows.

        A ``folder`` that ends with ``=`` is the start of partition folders.
        """
        ids, folder = {}, folder if folder.endswith("=") else f"{folder}/"
        for name in names:
            if column := APPENDED.get(name):
                ids[column] = self.spark.read.schema(self._columns(name)).parquet(f"{folder}{name}").agg(F.max(column)).first()[0] or 0
        self.commit(key, {n: f"{folder}{n}" for n in names}, ids)

    def merge_commits(self) -> None:
        """Merge the facts of many commits, so that later readers open few folders."""
        tables = {n: self._columns(n) for n in APPENDED}
        self.merge(tables | FACTS, ADD_UP)

    def record(self, job_id: int, status: str, message: str | None) -> None:
        """Append one run event at the current time; the run history reads the latest event per run."""
        at = datetime.now(timezone.utc)
        seq = int(at.timestamp() * 1_000_000)
        path = f"{self.root}/_job_events/{job_id}-{seq}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame([(job_id, seq, status, message, at)], _EVENT_SCHEMA).coalesce(1).write.parquet(path)

    def jobs(self) -> DataFrame:
        """reconciliation_jobs: stored rows, overridden by the latest event of each run."""
        base = read_table(self.spark, self.base_dir, "reconciliation_jobs")
        try:
            events = self.spark.read.schema(_EVENT_SCHEMA).parquet(f"{self.root}/_job_events/*")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return base
        runs = events.groupBy("job_id").agg(
            F.min("at").alias("created_at"),
            F.max_by(F.struct("status", "message", "at"), "seq").alias("last"),
        )
        latest = runs.select(
            "job_id",
            F.col("last.status").alias("status"),
            F.col("last.message").alias("message"),
            "created_at",
            F.when(F.col("last.status") != "RUNNING", F.col("last.at")).alias("completed_at"),
        )
        return base.join(latest.select("job_id"), "job_id", "left_anti").unionByName(latest)
