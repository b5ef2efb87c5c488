"""Standard directory layout for a programme's data, with one Parquet table per record type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pointcount.runtime import storage
from pointcount.sources.tables import read_observations
from pointcount.vocabulary import HABITATS


@dataclass(frozen=True)
class DataFolder:
    """Table paths under ``root``. Each table is a Parquet file or a directory of Parquet files."""

    root: str

    def _table(self, name: str) -> str:
        return storage.join(self.root, f"{name}.parquet")

    @property
    def archive(self) -> str:
        """Path to the cleaned observations from past seasons."""
        return self._table("observation_archive")

    @property
    def sheets(self) -> dict[str, str]:
        """Paths to the raw sheet tables, keyed by habitat."""
        return {
            habitat: self._table(f"{habitat.lower()}_sheets") for habitat in HABITATS
        }

    @property
    def workbooks(self) -> str:
        """Path to the table of delivered XLSX workbooks, one per row."""
        return self._table("workbook_files")

    @property
    def edited_workbooks(self) -> str:
        """Path to the table of manually corrected XLSX deliveries, one per row."""
        return self._table("edited_workbooks")

    @property
    def sheet_files(self) -> str:
        """Path to the table of delivered CSV sheets, one per row."""
        return self._table("sheet_files")

    @property
    def units(self) -> str:
        """Path to the lookup table of administrative unit names."""
        return self._table("admin_units")

    @property
    def selections(self) -> str:
        """Path to the saved dashboard filter selections."""
        return self._table("dashboard_selections")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of cleaned observations from a data directory."""
    return read_observations(spark, DataFolder(data_dir).archive)
