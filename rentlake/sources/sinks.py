"""Sinks: the fact table as Parquet and CSV, BI tables, raw CSV, tables of landed days.

CSV is written with a header, quotes doubled inside quoted values, and values
neither trimmed nor changed, so every written file reads back to the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.functions import text as tx
from rentlake.operators.clean import with_price_per_m2
from rentlake.schema import RAW_FIELDS

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FACT_CSV_NAME = "inmuebles_procesados.csv"
FACT_PARQUET_NAME = "inmuebles_procesados.parquet"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Overwrite ``path`` with ``df`` as headed CSV. ``single_file`` is for small
    aggregated tables only; a fact table is written in parallel."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV written by :func:`write_csv` with declared column types.
    Text columns read ``''`` and ``'N/A'`` as missing, as the fact reader does."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(text_schema).options(**CSV_READ_OPTIONS).csv(path)
    cols = []
    for f in schema.fields:
        c = tx.csv_null(F.col(f.name))
        cols.append((c if isinstance(f.dataType, T.StringType) else c.try_cast(f.dataType)).alias(f.name))
    return raw.select(*cols)


def write_fact(df: DataFrame, out_dir: str) -> dict[str, str]:
    """Overwrite the fact table as Parquet and as CSV (with rent per m² added)."""
    parquet_path = f"{out_dir}/{FACT_PARQUET_NAME}"
    csv_path = f"{out_dir}/{FACT_CSV_NAME}"
    df.write.mode("overwrite").parquet(parquet_path)
    stored = df.sparkSession.read.parquet(parquet_path)
    csv_df = stored if "valor_m2" in stored.columns else with_price_per_m2(stored)
    write_csv(csv_df, csv_path)
    return {"parquet": parquet_path, "csv": csv_path}


def write_raw_csv(raw: DataFrame, path: str, order: str = "seq") -> str:
    """Raw listings in the positional layout the lake reader expects: an index
    column (the order key) then the 11 raw fields under headers '0'..'10'."""
    cols = [F.col(order).alias("_c0")] + [F.col(name).alias(str(i)) for i, name in enumerate(RAW_FIELDS)]
    raw.select(*cols).orderBy("_c0").write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def replace_days(rows: DataFrame, table_dir: str) -> None:
    """Write rows partitioned by portal and snapshot date; only the partitions
    present in ``rows`` are replaced."""
    (rows.hint("rebalance", "portal", "snapshot").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("portal", "snapshot").parquet(table_dir))
