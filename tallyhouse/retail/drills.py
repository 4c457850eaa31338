"""Recovery drills: inject faults into a load or rerun it, then report the warehouse state.

They verify crash recovery, failure handling and idempotency on a given file system.
"""

from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators.frames import union_with_label, combine_metrics, union_all
from tallyhouse.retail.job import read_rejects, run_job
from tallyhouse.retail.schema import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES
from tallyhouse.retail.warehouse import load, open_warehouse, summarise_changes
from tallyhouse.sources.files import Source
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.scratch import materialise
from tallyhouse.storage.table_store import Snapshot, TableStore


class SimulatedWriteError(Exception):
    """A simulated write failure that the loader can handle."""


class SimulatedProcessKill(BaseException):
    """A simulated process kill that bypasses the loader's cleanup."""


class FailingWriteStore(TableStore):
    """A store that fails after writing about half the rows of the given table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: str,
        error_type: type[BaseException],
    ):
        super().__init__(spark, root)
        self._breaking_table = table
        self._error = error_type

    def write_files(
        self, table: str, df: DataFrame, path: str, partition_by: str | None
    ) -> None:
        if table != self._breaking_table:
            return super().write_files(table, df, path, partition_by)
        super().write_files(
            table, df.filter(F.hash(df.columns[0]) < 0), path, partition_by
        )
        raise self._error(f"the write to {table} broke off")


class UnfinishedCommitStore(TableStore):
    """A store that crashes after writing all files but before renaming the staged commit."""

    class _Root(Folder):
        def rename(self, name: str, new_name: str) -> None:
            raise SimulatedProcessKill("the commit broke off")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.root = self._Root(spark, root)


def kill_and_resume(
    spark: SparkSession, root: str, batch: Sequence[DataFrame]
) -> Snapshot:
    """Kill a load three times, then let the fourth attempt complete.

    The load is killed during the customer write, the customer commit and the fact write.
    ``batch`` holds the cleaned customers, products and sales, ideally materialised because every
    attempt rereads them. No repair is performed between attempts.
    """
    for store in (
        FailingWriteStore(spark, root, DIM_CUSTOMER, SimulatedProcessKill),
        UnfinishedCommitStore(spark, root),
        FailingWriteStore(spark, root, FACT_SALES, SimulatedProcessKill),
    ):
        _load_until_failure(SimulatedProcessKill, store, batch)
    load(open_warehouse(spark, root), *batch, on_disk=True)
    return TableStore(spark, root).snapshot()


def _load_until_failure(
    expected_error: type[BaseException], store: TableStore, batch: Sequence[DataFrame]
) -> None:
    with suppress(expected_error):
        load(store, *batch, on_disk=True)
        raise RuntimeError("the drill proves nothing: the load ran to its end")


def fail_and_retry(
    spark: SparkSession, root: str, batch: Sequence[DataFrame]
) -> DataFrame:
    """Compare fresh snapshots before a load, after its fact write fails and after the retry.

    Returns the row count and the number of inserted or changed rows per ``phase`` and table,
    relative to the initial snapshot.
    """
    snapshots = {"before": TableStore(spark, root).snapshot()}
    _load_until_failure(
        SimulatedWriteError,
        FailingWriteStore(spark, root, FACT_SALES, SimulatedWriteError),
        batch,
    )
    snapshots["after_failure"] = TableStore(spark, root).snapshot()
    load(open_warehouse(spark, root), *batch, on_disk=True)
    snapshots["after_retry"] = TableStore(spark, root).snapshot()

    changes = {
        phase: summarise_changes(snapshots["before"], snapshot)
        for phase, snapshot in snapshots.items()
    }
    return union_with_label("phase", changes).select(
        "phase",
        "table_name",
        col("rows_after").alias("row_count"),
        (col("inserted_rows") + col("changed_rows")).alias("differing_rows"),
    )


def run_repeatedly(
    spark: SparkSession,
    sources: Mapping[str, Source],
    warehouse_dir: str,
    output_dir: str,
    runs: int,
) -> DataFrame:
    """Run the full job ``runs`` times with the same arguments and return metrics for each run."""
    warehouse = open_warehouse(spark, warehouse_dir)
    run_metrics = []
    for run_no in range(1, runs + 1):
        before = warehouse.snapshot()
        report = run_job(spark, sources, warehouse_dir, output_dir)
        after = warehouse.snapshot()
        tables_to_count = {
            "customer_rows": after.read(DIM_CUSTOMER),
            "product_rows": after.read(DIM_PRODUCT),
            "earlier_facts": before.read(FACT_SALES),
            "reject_rows": read_rejects(spark, output_dir),
        }
        counts = (
            df.agg(count("*").alias(name)) for name, df in tables_to_count.items()
        )
        metrics = combine_metrics(report, *counts).select(
            lit(run_no).alias("run_no"),
            "customer_rows",
            "product_rows",
            col("warehouse_rows").alias("fact_rows"),
            (col("warehouse_rows") - col("earlier_facts")).alias("inserted_facts"),
            "reject_rows",
            col("warehouse_total_sales").alias("total_sales"),
            "status",
        )
        # Materialise now because the next run overwrites the rejects.
        run_metrics.append(materialise(metrics))
    return union_all(run_metrics)
