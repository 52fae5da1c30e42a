"""Read Parquet tables from a data directory.

A data directory contains one ``NAME.parquet`` per table. A warehouse directory can also be used
for the tables it contains.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.schemas import DATASET_SCHEMAS, FACT_TRANSACTIONS
from tillwise.sources.load_log import LOAD_ID
from tillwise.sources.warehouse import WarehouseLayout
from tillwise.storage import join_path, path_exists


def dataset_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, or raise ``FileNotFoundError`` if it is missing."""
    if path_exists(spark, path := join_path(data_dir, f"{name}.parquet")):
        return path
    if path_exists(spark, path := WarehouseLayout(spark, data_dir).table_path(name)):
        return path
    raise FileNotFoundError(f"There is no table {name} in {data_dir}")


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of a table in ``data_dir``."""
    schema = DATASET_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(dataset_path(spark, data_dir, name))
    if LOAD_ID in df.columns:
        df = WarehouseLayout(spark, data_dir).committed(name, df)
    return df.selectExpr(*schema.names)


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table in ``data_dir``."""
    return read_dataset(spark, data_dir, FACT_TRANSACTIONS)
