"""Read, write and publish the tables stored under a warehouse root folder."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import to_utc
from tillhouse.plans.settings import Settings
from tillhouse.plans.tables import BRONZE, SILVER
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import TableSpec
from tillhouse.sources.stored import StoredTable

log = logging.getLogger(__name__)


def load_tag(load_time: datetime) -> str:
    """Return the tag that identifies a load's writes. Tags sort chronologically."""
    return to_utc(load_time).strftime("%Y%m%dT%H%M%S.%fZ")


@dataclass(frozen=True)
class Warehouse:
    """A stateless handle to the tables under ``root``. All state is persisted in the table folders."""

    spark: SparkSession
    root: str
    settings: Settings = field(default_factory=Settings)

    def __post_init__(self) -> None:
        if not (self.root or "").strip(" /"):
            raise ValueError("The warehouse path is empty.")

    def table(self, spec: TableSpec) -> StoredTable:
        """Return a handle to the table, whether or not it has been written yet."""
        settings = self.settings
        path = f"{self.root.rstrip('/')}/{settings.folder_of(spec)}"
        inherited_path = settings.inherited.get(spec.name)
        return StoredTable(
            self.spark,
            path,
            spec,
            inherited_path,
            settings.storage_format,
            settings.inherited_format,
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table from storage."""
        return self.table(spec).read()

    def last_load(self, spec: TableSpec) -> str:
        """Return the table's latest load tag, or an empty string if there is none. Streaming batches are ignored."""
        return next((tag for tag in self.table(spec).tags() if tag[0].isdigit()), "")

    def refuse_earlier_than_stored(
        self, load_time: datetime, *extra_specs: TableSpec
    ) -> None:
        """Raise if bronze, silver or any table in ``extra_specs`` already has a load later than ``load_time``."""
        latest_tag = max(map(self.last_load, (BRONZE, *SILVER, *extra_specs)))
        if latest_tag > load_tag(load_time):
            raise ValueError(
                f"The warehouse already holds the later load {latest_tag}; history only moves forward."
            )

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back from storage."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def store_all(self, dfs_by_spec: Mapping[TableSpec, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark,
            lambda spec: self.table(spec).replace(dfs_by_spec[spec]),
            dfs_by_spec,
        )

    def publish(self, *specs: TableSpec) -> None:
        """Publish the current contents of the given tables."""
        run_concurrently(self.spark, self._publish, specs)

    def served_name(self, spec: TableSpec) -> str:
        """Return the table's published name, qualified with its database."""
        return f"{self.settings.database_of(spec)}.{self.settings.name_of(spec)}"

    def _publish(self, spec: TableSpec) -> None:
        database = self.settings.database_of(spec)
        name = self.settings.name_of(spec)
        self.settings.publisher.publish(
            self.table(spec), database, name, self.settings.labels_of(spec)
        )
        log.info("Published %s.%s", database, name)
