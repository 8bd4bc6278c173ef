"""Ingestion of folders of workbooks and PDF reports, parallel over files.

Spark lists and reads the files as binary rows (``binaryFile``); each task decodes its own
files with pandas over Arrow batches, so a folder of any size is split across executors.
Workbooks are read from their XML parts with the standard library (an XLSX file is a zip);
PDF text comes from a caller-supplied extractor, one list of page strings per file.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

#: Rows of a sheet that a task holds at a time.
ROWS_AT_ONCE = 10_000


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def read_xlsx_sheet(data: bytes, sheet: str | int = 0) -> Iterator[tuple[int, list[str | None]]]:
    """Row number and cell text of each stored row of one sheet (by name or 0-based position), one after the other."""
    z = zipfile.ZipFile(io.BytesIO(data))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
        for si in root.findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.findall("m:sheets/m:sheet", _NS)
    if isinstance(sheet, int):
        target = sheets[sheet]
    else:
        target = next(s for s in sheets if s.get("name") == sheet)
    rid = target.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    path = next(r.get("Target") for r in rels.findall(f"{_REL_NS}Relationship") if r.get("Id") == rid)
    path = path.lstrip("/")
    if not path.startswith("xl/"):
        path = "xl/" + path
    tag, number = f"{{{_NS['m']}}}", 0
    stored = None
    for event, element in ET.iterparse(z.open(path), events=("start", "end")):
        if event == "start":
            if element.tag == tag + "sheetData":
                stored = element
            continue
        if stored is None or element.tag != tag + "row":
            continue
        cells: dict[int, str | None] = {}
        for c in element.findall("m:c", _NS):
            t = c.get("t")
            if t == "inlineStr":
                val = "".join(x.text or "" for x in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                val = None if v is None else v.text
                if t == "s" and val is not None:
                    val = shared[int(val)]
            cells[_col_index(c.get("r"))] = val
        width = max(cells) + 1 if cells else 0
        # Blank rows may be left out of the file; a row without a number follows the one before.
        number = int(element.get("r") or number + 1)
        # Rows that were read are let go, so a long sheet takes no more memory than a short one.
        stored.clear()
        yield number, [cells.get(i) for i in range(width)]


def _header(names: list[str | None]) -> list[str]:
    return [(h.strip() if h and h.strip() else f"V{i + 1}") for i, h in enumerate(names)]


def read_workbooks(spark: SparkSession, pattern: str, sheet: str | int = 0, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per data row of the chosen sheet of every workbook matching ``pattern``.

    The first row gives the column names (a blank header becomes ``V<position>``); all values stay text. Workbooks may
    differ in their columns: the result has those of every workbook, by position and name, and null where one lacks a
    column. Finding them reads the folder once more, unless ``columns`` names the ones to return. ``source_file`` and
    ``row_number`` (as in the sheet, the row below the header being 1) are added.
    """
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")
    if columns is None:
        def headers(batches):
            for pdf in batches:
                found = [(n, i) for c in pdf["content"] for i, n in enumerate(_header(next(read_xlsx_sheet(c, sheet), (1, []))[1]))]
                yield pd.DataFrame(found, columns=["name", "position"])

        found = files.mapInPandas(headers, "name string, position int").groupBy("name").agg(F.min("position").alias("position"))
        columns = [r["name"] for r in found.orderBy("position", "name").collect()]
        if not columns and files.isEmpty():
            raise FileNotFoundError(pattern)
    names = list(columns)
    quoted = ["`" + n.replace("`", "``") + "` string" for n in names]
    schema = ", ".join([*quoted, "source_file string", "row_number long"])

    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = read_xlsx_sheet(content, sheet)
                first, titles = next(rows, (1, []))
                head = _header(titles)
                while part := list(islice(rows, ROWS_AT_ONCE)):
                    records = ((number, dict(zip(head, cells))) for number, cells in part)
                    out = [[*[rec.get(n) for n in names], path, number - first] for number, rec in records]
                    yield pd.DataFrame(out, columns=[*names, "source_file", "row_number"])

    return files.mapInPandas(run, schema)


def read_pages(spark: SparkSession, pattern: str, extractor: Callable[[bytes], list[str]]) -> DataFrame:
    """One row ``(path, page, text)`` per page of every PDF matching ``pattern``; pages are
    numbered from 1. A file the extractor cannot read gives one row with null page and the
    error message."""
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")

    def run(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    pages = extractor(bytes(content))
                    for i, t in enumerate(pages, start=1):
                        out.append((path, i, t, None))
                except Exception as e:
                    out.append((path, None, None, f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(out, columns=["path", "page", "text", "error"]).astype({"page": "Int32"})

    return files.mapInPandas(run, "path string, page int, text string, error string")


#: Quotation marks are doubled, and spaces, line breaks, and null beside empty text survive a round trip.
CSV = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                 order_by: list | None = None) -> None:
    """Write a result table as Parquet or CSV (with header), optionally partitioned and
    sorted within each output file."""
    out = df.sortWithinPartitions(*order_by) if order_by else df
    w = out.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.options(**CSV).option("maxRecordsPerFile", 1_000_000).csv(path)
    else:
        w.parquet(path)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read CSV files with a header row, with ``schema`` or with guessed types."""
    # Unquoted nothing is null, and quoted nothing is empty text. The reader tells them apart by a mark that no text consists of.
    r = spark.read.options(**CSV).option("nullValue", "\0")
    return r.schema(schema).csv(path) if schema is not None else r.option("inferSchema", True).csv(path)

