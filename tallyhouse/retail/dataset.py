"""Read-only access to a directory of retail tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.sizing import repartition_if_needed
from tallyhouse.retail import schema
from tallyhouse.retail.orders import Feeds
from tallyhouse.retail.warehouse import open_warehouse
from tallyhouse.storage.scratch import scratch_path
from tallyhouse.storage.table_store import Snapshot, TableStore

# Maps each ``stored_*`` table to the warehouse table it was copied from.
STORED_TABLES = {
    "stored_customers": schema.DIM_CUSTOMER,
    "stored_products": schema.DIM_PRODUCT,
    "stored_sales": schema.FACT_SALES,
}

TABLE_SCHEMAS = {
    "raw_orders": f"{schema.INGESTION_METADATA}, {schema.ORDER_FEED}",
    "raw_customers": f"{schema.INGESTION_METADATA}, {schema.CUSTOMER_FEED}",
    "raw_products": f"{schema.INGESTION_METADATA}, {schema.PRODUCT_FEED}",
    "landed_files": schema.LANDED_FILES,
    "stores": schema.STORES,
    **{
        dataset_table: schema.STAR_SCHEMA[table]
        for dataset_table, table in STORED_TABLES.items()
    },
}


@dataclass(frozen=True)
class RetailData:
    """Reader for the raw feeds, the landed files and the warehouse state before they are loaded.

    ``folder`` contains one ``<table>.parquet`` file or directory per table. Alternatively, it can
    be a warehouse loaded by the job, which then supplies the three ``stored_*`` tables. It is
    never modified.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        if table in STORED_TABLES and self._warehouse.tables:
            return self._warehouse.read(STORED_TABLES[table])
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.read(name) for name in names]

    def orders(self) -> DataFrame:
        """Read ``raw_orders``, repartitioning if needed to parallelise date and number parsing."""
        return repartition_if_needed(self.read("raw_orders"), "seq")

    def feeds(self, *, for_parsing: bool = True) -> Feeds:
        orders = self.orders() if for_parsing else self.read("raw_orders")
        return Feeds(orders, self.read("raw_customers"), self.read("raw_products"))

    def copy_of_warehouse(self) -> TableStore:
        """Create a warehouse in the shared scratch directory, seeded from the stored tables."""
        root = scratch_path(self.spark, "warehouse")
        if self._warehouse.tables:
            with TableStore(self.spark, root).transaction() as txn:
                for table in STORED_TABLES.values():
                    txn.copy(table, self._warehouse)
        seed_paths = {
            table: self.path(dataset_table)
            for dataset_table, table in STORED_TABLES.items()
        }
        return open_warehouse(self.spark, root, seed_paths)

    @cached_property
    def _warehouse(self) -> Snapshot:
        return TableStore(self.spark, self.folder).snapshot()
