"""Parquet (or CSV) tables of the shipping desk, read with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shipflow.schemas import TABLES


# Tables that grow with the orders, and the column that spreads them evenly
# (none: round robin, so a scan reads no extra column); the rest are lookups
# or per-sheet rows.
LARGE_TABLES = {
    "order_lines": ("row_id",),
    "label_tracking": (),
    "water_tracking": (),
}


# Reply tables may be absent (no label bought yet, no water export that day);
# they then read as empty tables of their schema.
OPTIONAL_TABLES = ("label_tracking", "water_tracking")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table of the desk under ``root`` with its declared schema.

    ``root`` holds ``{name}.parquet`` (a file or folder); CSV tables are read
    with a header row and no inference, so ZIP codes keep leading zeros.
    """
    schema = TABLES[name]
    reader = spark.read.schema(schema)
    try:
        if fmt == "csv":
            df = reader.option("header", True).csv(f"{root}/{name}.csv")
        else:
            df = reader.parquet(f"{root}/{name}.{fmt}")
    except AnalysisException as e:
        if name not in OPTIONAL_TABLES or e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return spread(df, LARGE_TABLES[name]) if name in LARGE_TABLES else df


def spread(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Spread a scan that would leave most of the cluster's cores idle.

    A large table arrives in many splits and is left alone; a single
    unsplittable file (one Parquet row group) would otherwise run every
    narrow step of the job in one task.  Hashing on ``by`` keeps the spread
    deterministic across task retries without the sort a round-robin
    repartition needs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() <= cores:
        return df.repartition(cores, *by) if by else df.repartition(cores)
    return df


@dataclass(frozen=True)
class Tables:
    """The tables of one data folder, read lazily."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt)

    @property
    def sheet_files(self) -> DataFrame:
        return self._read("sheet_files")

    @property
    def order_lines(self) -> DataFrame:
        return self._read("order_lines")

    @property
    def sku_catalog(self) -> DataFrame:
        return self._read("sku_catalog")

    @property
    def surcharge_zips(self) -> DataFrame:
        return self._read("surcharge_zips")

    @property
    def sku_catalog_periods(self) -> DataFrame:
        return self._read("sku_catalog_periods")

    @property
    def surcharge_zip_periods(self) -> DataFrame:
        return self._read("surcharge_zip_periods")

    @property
    def label_tracking(self) -> DataFrame:
        return self._read("label_tracking")

    @property
    def water_tracking(self) -> DataFrame:
        return self._read("water_tracking")
