"""Output locations shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelkit.session import job_output_dir
from panelkit.sources.sinks import replace_table


@dataclass(frozen=True)
class Warehouse:
    """A folder of Parquet tables, one sub-folder per table."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` and return a scan of what was stored."""
        return replace_table(df, self.path(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))


def job_warehouse(spark: SparkSession, source_dir: str, job: str) -> Warehouse:
    """Warehouse folder of one job over one input folder."""
    return Warehouse(job_output_dir(spark, source_dir, job))
