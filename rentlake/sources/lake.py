"""The dated lake: choosing the newest folder, reading its pages and CSV files.

A lake holds ``{portal}/{YYYY-MM-DD}/pagina_N.{html,csv}`` files (other folders,
such as backups or undated ones, may sit beside them). Only the newest dated
folder is read. Choosing it needs only file paths: the path listing is
aggregated to one winning folder, and the files are filtered against that
single row.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.functions import text as tx
from rentlake.schema import FACT_COLUMNS, RAW_FIELDS
from rentlake.sources import csv_files, sinks

# Ship the CSV reader by value so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(csv_files)

PORTAL_FOLDER = "alquileres"


def _dated_files(paths: DataFrame, portal: str) -> tuple[DataFrame, Column]:
    """Files of the search base (``{portal}/`` when any path lies under it, else the whole
    lake) and the winning (snapshot, folder) as a one-row aggregate."""
    prefix = portal.rstrip("/") + "/"
    files = paths.select("path").distinct().select(
        "path", tx.parent_folder(F.col("path")).alias("folder"), tx.date_segment(F.col("path")).alias("snapshot"))
    has_portal = files.agg(F.max(F.col("path").startswith(prefix))).scalar()
    base = files.where(~F.coalesce(has_portal, F.lit(False)) | F.col("path").startswith(prefix))
    return base, F.max(F.struct(F.coalesce("snapshot", F.lit("")).alias("s"), F.col("folder").alias("f")))


def newest_folder_files(paths: DataFrame, portal: str = PORTAL_FOLDER) -> DataFrame:
    """Files of the one newest dated folder, ranked by path as text.

    Files rank by (last exactly-dated segment or '', folder) as text; the
    folder of the top file wins and only files directly in it are kept."""
    base, winner = _dated_files(paths, portal)
    kept = base.where(F.col("folder") == base.agg(winner).scalar().getField("f"))
    return kept.select("path", "folder", "snapshot",
                       F.row_number().over(Window.orderBy("path")).cast("int").alias("rank"))


def newest_folder(paths: DataFrame, portal: str = PORTAL_FOLDER) -> str | None:
    """The winning folder of :func:`newest_folder_files`, as one string (or None)."""
    base, winner = _dated_files(paths, portal)
    row = base.agg(winner.alias("w")).first()
    return row["w"]["f"] if row["w"] else None


def rows_in_folder(df: DataFrame, folder: str | None, path_col: str = "path") -> DataFrame:
    """Rows whose file lies directly in ``folder``. The prefix test is a literal,
    so the scan can skip row groups and partitions of other folders before any
    other column (such as page HTML) is read."""
    if folder is None:
        return df.where(F.lit(False))
    prefix = folder + "/" if folder else ""
    path = F.col(path_col)
    return df.where(path.startswith(prefix) & (tx.parent_folder(path) == F.lit(folder)))


def lake_file_paths(spark: SparkSession, lake_root: str, glob: str) -> DataFrame:
    """Relative paths of the lake's files matching ``glob``, empty files included.

    Spark's file index keeps all names; a scan would leave out the empty files."""
    root = lake_root.rstrip("/")
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", glob).load(root).inputFiles())
    tail = root.split(":", 1)[-1].strip("/") + "/"
    paths = [(unquote(uri).split(tail, 1)[1],) for uri in listing]
    return spark.createDataFrame(paths, "path string")


def _literal(path: str) -> str:
    """``path`` with its pattern characters escaped."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def read_html_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ``*.html`` files of a folder as ``(uri, html)``, one row per file."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.html").load(_literal(folder))
    return files.select(F.col("path").alias("uri"), F.col("content").cast("string").alias("html"))


def read_listing_csv(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Listing rows of a CSV file, of several, or of a folder's files, whatever their number: first the
    raw ones (11 text fields), then the clean ones (13 fact columns as text). Both carry
    ``uri`` and ``pos``, the 0-based row in its file; any other width is an error.

    Files are streamed record by record, so their size is not limited. Headers differ between
    files: against a schema of one column, every wider record comes with its whole text."""
    width, columns = len(RAW_FIELDS), list(FACT_COLUMNS)
    options = sinks.CSV_READ_OPTIONS | {"header": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "record"}
    records = (spark.read.schema("only string, record string").options(**options).csv([_literal(p) for p in ([path] if isinstance(path, str) else path)])
               .select(F.col("_metadata.file_path").alias("uri"), "only", "record"))
    rows = records.where(~F.element_at(F.split("uri", "/"), -1).rlike("^[_.]")).mapInArrow(
        lambda batches: csv_files.rows_from_batches(batches, width, columns),
        "path string, pos int, is_raw boolean, values array<string>")

    def named(part: DataFrame, names: list[str]) -> DataFrame:
        return part.select(F.col("path").alias("uri"), "pos", *[F.col("values")[i].alias(n) for i, n in enumerate(names)])

    return named(rows.where("is_raw"), RAW_FIELDS), named(rows.where("NOT is_raw"), columns)
