"""CSV export files of order lines.

Each file is a headed CSV: an optional byte-order mark, CRLF or LF line ends,
quoted cells that may hold commas, doubled quotes and line breaks, and blank
lines that are skipped. Cells map to fields by header name, so column order
does not matter; an empty cell is "", a missing cell NULL, extra cells are
ignored.

Files come as rows of (file_name, content), one row per whole file, which is how
a directory of files reads with ``spark.read.text(path, wholetext=True)``. Records
and cells are cut with built-in pattern functions. The patterns never give back
what they took, so cells of any length cost one pass and no stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.settings import RAW_FIELDS

# Up to a comma or a line end; a carriage return alone is text.
PLAIN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
# From a quote at the start of a cell to the next single one, and what follows it; a missing end takes the rest.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+(?:"' + PLAIN + ")?+"
CELL = f"(?:{QUOTED}|{PLAIN})"
RECORD = rf"({CELL}(?:,{CELL})*+)(?:\r?\n|\z)"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of CSV files as (file_name, modified_at, content), one row per file."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.col("path").alias("file_name"), F.col("modificationTime").alias("modified_at"),
                        F.col("content").cast("string").alias("content"))


def cell_texts(record: Column) -> Column:
    """The cells of a record, without their quotes."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({CELL})"), F.lit(1))

    def text(cell: Column) -> Column:
        inner = F.regexp_extract(cell, r'(?s)\A"([^"]*+(?:""[^"]*+)*+)', 1)
        tail = F.regexp_extract(cell, r'(?s)\A"[^"]*+(?:""[^"]*+)*+"(.*)\z', 1)
        return F.when(cell.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)).otherwise(cell)

    return F.transform(parts, text)


def split_records(files: DataFrame) -> DataFrame:
    """(file_name, record_no, header, cells): one row per record of every file.

    A NULL content (a file that could not be read) fails the job.
    """
    unread = F.raise_error(F.concat(F.lit("export file could not be read: "), F.coalesce("file_name", F.lit("?"))))
    content = F.regexp_replace(F.coalesce("content", unread.cast("string")), "\\A\ufeff", "")
    records = F.filter(F.regexp_extract_all(content, F.lit(RECORD), F.lit(1)), lambda r: r != "")
    found = files.select("file_name", records.alias("records")).filter(F.size("records") > 1)
    each = found.select("file_name", cell_texts(F.col("records")[0]).alias("header"), F.posexplode("records").alias("record_no", "record"))
    return each.filter("record_no > 0").select("file_name", F.col("record_no").cast("long"), "header",
                                               cell_texts(F.col("record")).alias("cells"))


def field_by_header(name: str):
    """The cell under header ``name``; NULL when the header lacks it or the record is short."""
    pos = F.array_position(F.col("header"), name)
    return F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int"))).alias(name)


def csv_records(files: DataFrame) -> DataFrame:
    """csv_scan: file_name, record_no and the 14 text fields of every record."""
    return split_records(files).select("file_name", "record_no", *[field_by_header(n) for n in RAW_FIELDS])


def encode_records(files: DataFrame) -> DataFrame:
    """json_encode: each record as the UTF-8 JSON object the producer sends.

    Keys are the file's header names in header order, values the cells as JSON
    strings (NULL for a missing cell); non-ASCII text is written unescaped. Of
    columns with one name the last gives the value.
    """
    names = F.array_distinct("header")
    cells = F.transform(names, lambda n: F.get("cells", (
        F.size("header") - F.array_position(F.reverse("header"), n)).cast("int")))
    value = F.to_json(F.map_from_arrays(names, cells)).cast("binary")
    return split_records(files).select("file_name", "record_no", value.alias("value"))
