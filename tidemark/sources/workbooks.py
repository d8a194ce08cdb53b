"""Estimate workbooks as Spark tables: cells, quarantine and promoted headers.

``workbook_files`` holds one row per downloaded file with its bytes.  Parsing
runs in ``mapInPandas``: each task opens the workbooks of its own rows, so the
work spreads with the number of files and no bytes pass through the Spark
driver.  A workbook is the unit of parsing, as a zip package cannot be split.
Everything after parsing is ordinary DataFrame work on the cell table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import new_run_dir
from tidemark.sources import xlsx

# The parser is plain Python; shipping its module by value lets executors run
# it without an installed copy of this package.
cloudpickle.register_pickle_by_value(xlsx)

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("col_idx", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("number", T.DoubleType()),
        T.StructField("reason", T.StringType()),
    ]
)

CELL_COLUMNS = ["path", "sheet", "row_idx", "col_idx", "text", "number"]

# Sheets holding estimates and the row of their header: row 5 in post-censal
# population workbooks, row 4 in the others.
ESTIMATE_SHEETS = ("Population", "Housing Units")
POSTCENSAL_PREFIX = "april1_population_final_"
POSTCENSAL_HEADER_ROW = 5
DEFAULT_HEADER_ROW = 4

# File name patterns of the three workbook families and their release number.
INTERCENSAL_PATTERN = r"(^|/)intercensal_population_county[^/]*\.xlsx$"
POSTCENSAL_PATTERN = r"(^|/)april1_population_final_([0-9]{4})[^/]*$"
HOUSING_PATTERN = r"(^|/)april1_postcensal_housing_[^/]*?([0-9]{4})\.xlsx$"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files below ``folder`` in the form of the ``workbook_files`` table, with paths relative to it.

    Every file counts, whatever its name.  Spark's readers skip names that start
    with an underscore or a dot, also those of folders.  Such files are first
    copied under plain names to the shared folder.
    """

    def contents(path: str) -> DataFrame:
        return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    top = jvm.org.apache.hadoop.fs.Path(folder)
    source = top.getFileSystem(conf)
    files = contents(folder)
    skipped, listing, seen = {}, source.listFiles(top, True), {r.path for r in files.select("path").collect()}
    copies = jvm.org.apache.hadoop.fs.Path(new_run_dir(spark, "workbook_folder"))
    while listing.hasNext():
        status = listing.next()
        if status.getPath().toString() not in seen:
            copy = jvm.org.apache.hadoop.fs.Path(copies, f"file{len(skipped)}")
            jvm.org.apache.hadoop.fs.FileUtil.copy(source, status.getPath(), copies.getFileSystem(conf), copy, False, conf)
            modified = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
            skipped[copy.getName()] = (status.getPath().toString(), modified)
    if skipped:
        names = spark.createDataFrame([(k, *v) for k, v in skipped.items()], "copy string, path string, modificationTime timestamp")
        copied = contents(copies.toString()).select(file_name().alias("copy"), "length", "content")
        files = files.unionByName(copied.join(names, "copy").select(*files.columns))
    root = top.toUri().getPath().rstrip("/") + "/"
    below = F.col("path").substr(F.instr("path", F.lit(root)) + len(root), F.length("path"))
    return files.select(
        below.alias("path"), F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"), "content"
    )


def _spread(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """``files`` dealt out evenly: one task for each file, up to the session's shuffle partitions.

    An explicit count keeps adaptive execution from merging the small partitions
    back into one task.
    """
    most = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return files.repartition(partitions or max(1, min(files.select("path").count(), most)))


def parse_workbooks(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Cells of every readable workbook, and one row with a reason per unreadable file.

    No filter passes through the parser, so choose the files first
    (:func:`workbooks_named`).
    """
    return _spread(files.select("path", "content"), partitions).mapInPandas(xlsx.parse_batches, PARSED_SCHEMA)


def workbooks_named(files: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """The files of some workbook families; the contents of all others are not read."""
    return files.where(F.col("path").rlike("|".join(f"(?:{p})" for p in patterns)))


def workbook_folder_load(files: DataFrame) -> DataFrame:
    """Each file with its length, whether it is a readable workbook, and its numbers of sheets and cells."""
    counted = _spread(files.select("path", "size_bytes", "content"))
    return counted.mapInPandas(xlsx.count_batches, "path string, size_bytes bigint, readable boolean, sheets int, cells bigint")


def workbook_cells(files: DataFrame) -> DataFrame:
    """One row per non-empty cell of every sheet of every readable workbook."""
    return parse_workbooks(files).where(F.col("reason").isNull()).select(*CELL_COLUMNS)


def unreadable_workbooks(files: DataFrame) -> DataFrame:
    """Files that are not readable workbooks, with the reason."""
    return parse_workbooks(files).where(F.col("reason").isNotNull()).select("path", "reason")


def write_ingest(files: DataFrame, cells_path: str, quarantine_path: str, mode: str = "errorifexists") -> DataFrame:
    """Parse once, write the cell table and the quarantine table, and return the stored cells.

    The parsed rows are persisted between the two writes so the workbooks are
    parsed once; lost blocks are parsed again from the lineage.  Existing
    tables are left alone unless ``mode="overwrite"`` is asked for.
    """
    parsed = parse_workbooks(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.where(F.col("reason").isNull()).select(*CELL_COLUMNS).write.mode(mode).parquet(cells_path)
        parsed.where(F.col("reason").isNotNull()).select("path", "reason").write.mode(mode).parquet(quarantine_path)
    finally:
        parsed.unpersist()
    return files.sparkSession.read.parquet(cells_path)


def file_name(path: F.Column | str = "path") -> F.Column:
    """The last component of a path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def header_row(path: F.Column | str = "path") -> F.Column:
    """Header row of a workbook's estimate sheet, from its file name."""
    return F.when(file_name(path).startswith(POSTCENSAL_PREFIX), F.lit(POSTCENSAL_HEADER_ROW)).otherwise(
        F.lit(DEFAULT_HEADER_ROW)
    )


def cell_text(text: F.Column | str = "text", number: F.Column | str = "number") -> F.Column:
    """A cell as text: its text, or its number written without a trailing ``.0``."""
    t = F.col(text) if isinstance(text, str) else text
    n = F.col(number) if isinstance(number, str) else number
    whole = F.when(n == F.floor(n), F.format_number(n, 0))
    return F.coalesce(t, F.regexp_replace(whole, ",", ""), n.cast("string"))


def promote_headers(cells: DataFrame, sheets=ESTIMATE_SHEETS) -> DataFrame:
    """Data cells of the estimate sheets named by their header cell.

    Rows up to the header row are dropped; a cell whose column has no header
    is dropped.  ``header`` keeps the header text as written.
    """
    c = cells.where(F.col("sheet").isin(list(sheets))).withColumn("_header_row", header_row())
    headers = c.where(F.col("row_idx") == F.col("_header_row")).select(
        F.col("path").alias("_hp"),
        F.col("sheet").alias("_hs"),
        F.col("col_idx").alias("_hc"),
        cell_text().alias("header"),
    ).where(F.col("header") != "")
    data = c.where(F.col("row_idx") > F.col("_header_row"))
    j = data.join(
        headers,
        (data.path == headers._hp) & (data.sheet == headers._hs) & (data.col_idx == headers._hc),
        "inner",
    )
    return j.select(*CELL_COLUMNS, "header")


def header_cells(cells: DataFrame, sheets=ESTIMATE_SHEETS) -> DataFrame:
    """The non-empty header cells of the estimate sheets: (path, sheet, col_idx, header)."""
    c = cells.where(F.col("sheet").isin(list(sheets))).withColumn("_header_row", header_row())
    return c.where(F.col("row_idx") == F.col("_header_row")).select(
        "path", "sheet", "col_idx", cell_text().alias("header")
    ).where(F.col("header") != "")


# Identifying columns of the estimate sheets, carried onto every cell of their row.
ROW_ATTRIBUTES = ("Line", "Filter", "County", "Jurisdiction")


def sheet_grid(cells: DataFrame) -> DataFrame:
    """Every data row of the estimate sheets against every header of its own sheet.

    One row per (data row, header column) with the cell's text and number,
    both NULL for a blank cell, as a dense sheet reader gives them; the row's
    identifying columns (Line, Filter, County, Jurisdiction) are attached as
    ``<name>_text`` and ``<name>_number``.  The pairing is per sheet, so the
    grid is as large as the sheets themselves.
    """
    data = cells.where(F.col("sheet").isin(list(ESTIMATE_SHEETS))).where(F.col("row_idx") > header_row())
    rows = data.select("path", "sheet", "row_idx").distinct()
    headers = header_cells(cells)
    g = rows.join(headers, ["path", "sheet"], "inner").join(
        cells.select("path", "sheet", "row_idx", "col_idx", "text", "number"),
        ["path", "sheet", "row_idx", "col_idx"],
        "left",
    )
    w = Window.partitionBy("path", "sheet", "row_idx")
    attrs = {}
    for n in ROW_ATTRIBUTES:
        attrs[f"{n}_text"] = F.max(F.when(F.col("header") == n, F.col("text"))).over(w)
        attrs[f"{n}_number"] = F.max(F.when(F.col("header") == n, F.col("number"))).over(w)
    return g.withColumns(attrs)


def workbook_header_promotion(cells: DataFrame) -> DataFrame:
    """Promoted cells with the header's spaces written as dots."""
    p = promote_headers(cells)
    return p.select(
        "path",
        "sheet",
        "row_idx",
        "col_idx",
        F.translate("header", " ", ".").alias("column_name"),
        "text",
        "number",
    )
