"""Spreadsheet workbooks written by executors, column widths and shard ranges.

Spark has no spreadsheet format, so results are written through a Python
data source: every task streams its (already sorted) partition into one or
more ``.xlsx`` files of a single sheet ``Sheet1`` with a header row and no
index column, starting a new file when a sheet would pass 1,048,575 data
rows. Files go to a temporary folder per task attempt and are moved into
place when the job commits, so a retried task never leaves a partial file.
File names sort in row order (partition, then sequence).

Column widths follow the spreadsheet convention of the original reports:
per column, 2 + the longest rendered value or header, skipping falsy cells
(NULL, zero, empty, false); they are computed by one aggregate, not by
reading rows on the driver.
"""

from __future__ import annotations

import datetime as dt
import decimal
import io
import json
import math
import re
import uuid
import xml.etree.ElementTree as ET
import zipfile
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from ledgerlake.session import ensure_checkpoint_dir, filesystem, qualified

# Spreadsheet limits.
MAX_SHEET_DATA_ROWS = 1_048_575   # 1,048,576 rows per sheet, one used by the header
MAX_CELL_CHARS = 32_767
MAX_COLUMN_WIDTH = 255  # a sheet column is at most this wide; fitted widths are clamped
WIDTH_PADDING = 2
FORMAT_NAME = "ledgerlake_workbook"


# --------------------------------------------------------------------------- widths

def rendered_text(c: Column, dtype: T.DataType) -> Column:
    """How a cell reads in the sheet, for width purposes; NULL for falsy cells.

    Decimals and doubles read as the shortest decimal text of their double
    with at least one fractional digit (100.50 -> 100.5, 7.00 -> 7.0);
    timestamps as ``YYYY-MM-DD HH:MM:SS`` plus ``.ffffff`` when the
    microseconds are not zero.
    """
    if isinstance(dtype, T.StringType):
        return F.when(c != "", c)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True"))
    if isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
        # The double's own shortest text may have an exponent; a decimal writes it out.
        text = c.cast("double").cast("string").cast(T.DecimalType(38, 10)).cast("string")
        stripped = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", ".0")
        return F.when(c != 0, stripped)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.when(c != 0, c.cast("string"))
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        micros = F.date_format(c, "SSSSSS")
        return F.when(c.isNotNull(),
                      F.when(micros != "000000", F.concat(base, F.lit("."), micros)).otherwise(base))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def column_widths(df: DataFrame, padding: int = WIDTH_PADDING) -> DataFrame:
    """One row per column of ``df``: column_name and its fitted width."""
    aggs = [F.max(F.length(rendered_text(F.col(f"`{f.name}`"), f.dataType))).alias(f"w{i}")
            for i, f in enumerate(df.schema.fields)]
    widest = df.agg(*aggs)
    pairs = [F.struct(F.lit(f.name).alias("column_name"),
                      (F.greatest(F.coalesce(F.col(f"w{i}"), F.lit(0)), F.lit(len(f.name)))
                       + padding).cast("int").alias("width"))
             for i, f in enumerate(df.schema.fields)]
    return widest.select(F.inline(F.array(*pairs)))


# --------------------------------------------------------------------------- shards

def shard_ranges(spark: SparkSession, df: DataFrame, keys: Sequence[str],
                 target_rows: int = 100_000) -> DataFrame:
    """Split ``df`` sorted by ``keys`` into ``ceil(rows / target_rows)``
    contiguous shards of equal size (within one row).

    The sort is checkpointed (written to the shared checkpoint folder) so
    both passes below see the same partitions. Running sums over one small row per
    partition give each partition's offset; a row's place is that offset plus its index
    within the partition. Returns one row per shard: shard, first and last sort keys, rows.
    """
    ensure_checkpoint_dir(spark)
    sorted_df = df.orderBy(*keys).withColumn("_local", F.monotonically_increasing_id()).withColumn(
        "_partition", F.shiftright("_local", 33)).checkpoint()
    counts = sorted_df.groupBy("_partition").agg(F.count(F.lit(1)).alias("_rows"))
    everything = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_partition", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"), F.sum("_rows").over(everything).alias("_total"))
    sorted_df = sorted_df.join(offsets, "_partition")
    index = F.col("_offset") + F.col("_local").bitwiseAND(F.lit((1 << 33) - 1))
    shard = F.expr(f"(_index * ceil(_total / {int(target_rows)})) div _total").cast("int")
    placed = sorted_df.withColumn("_index", index).withColumn("shard", shard)
    first = F.min(F.struct("_index", *keys))
    last = F.max(F.struct("_index", *keys))
    grouped = placed.groupBy("shard").agg(first.alias("_first"), last.alias("_last"),
                                          F.count(F.lit(1)).alias("rows"))
    return grouped.select("shard", *[F.col(f"_first.{k}").alias(f"first_{k}") for k in keys],
                          *[F.col(f"_last.{k}").alias(f"last_{k}") for k in keys], "rows")


# --------------------------------------------------------------------------- xlsx codec

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    '</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
    'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>')
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
    'relationships/worksheet" Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
    'relationships/styles" Target="styles.xml"/></Relationships>')
# Cell styles: 0 general, 1 date-time, 2 two-decimal number, 3 date.
_STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="4"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="164" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    '<xf numFmtId="2" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    '<xf numFmtId="14" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    '</cellXfs></styleSheet>')
_EPOCH = dt.datetime(1899, 12, 30)
_EPOCH_DAYS = (_EPOCH - dt.datetime(1970, 1, 1)).days
_MICROS_PER_DAY = 86_400_000_000
_EPOCH_MICROS = _EPOCH_DAYS * _MICROS_PER_DAY
_LITERAL_ESCAPE = re.compile(r"_(?=x[0-9A-Fa-f]{4}_)")
_ALTERED_IN_XML = re.compile(r"[\x00-\x08\x0b\x0c\x0d-\x1f￾￿]")


def column_letter(index: int) -> str:
    """Spreadsheet column name of a 0-based column index (0 -> A, 26 -> AA)."""
    name = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        name = chr(65 + rem) + name
    return name


def _safe_text(text: str) -> str:
    if len(text) > MAX_CELL_CHARS:
        raise ValueError(f"a cell would hold {len(text)} characters; a cell holds at most {MAX_CELL_CHARS}")
    # Text that already looks like an escape keeps its underscore as _x005F_;
    # characters that XML cannot hold or would change are written as _xHHHH_.
    safe = _LITERAL_ESCAPE.sub("_x005F_", text)
    return escape(_ALTERED_IN_XML.sub(lambda m: f"_x{ord(m.group(0)):04X}_", safe))


def _day_serial(micros: int) -> str:
    """Days since 1899-12-30 with 15 fractional digits (86 ps), which keep every microsecond when the file is read back."""
    days, rest = divmod(micros - _EPOCH_MICROS, _MICROS_PER_DAY)
    fraction = (rest * 10**15 + _MICROS_PER_DAY // 2) // _MICROS_PER_DAY
    return f"{days}.{fraction:015d}"


def _column_cells(letter: str, column: pa.Array, first_row: int) -> list[str]:
    """The cells of one column for successive rows; NULL gives no cell."""
    kind, style = column.type, ""
    if pa.types.is_timestamp(kind):
        texts, style = [None if v is None else _day_serial(v) for v in column.cast(pa.timestamp("us", kind.tz)).cast(pa.int64()).to_pylist()], ' s="1"'
    elif pa.types.is_date(kind):
        texts, style = pc.add(column.cast(pa.int32()), -_EPOCH_DAYS).to_pylist(), ' s="3"'
    elif pa.types.is_decimal(kind):
        texts, style = column.to_pylist(), ' s="2"'
    elif pa.types.is_boolean(kind):
        texts, style = column.cast(pa.int8()).to_pylist(), ' t="b"'
    elif pa.types.is_integer(kind) or pa.types.is_floating(kind):
        texts = column.to_pylist()
    else:
        binary = pa.types.is_binary(kind) or pa.types.is_large_binary(kind)
        return ["" if v is None else f'<c r="{letter}{row}" t="inlineStr"><is><t xml:space="preserve">{_safe_text(v.hex() if binary else str(v))}</t></is></c>'
                for row, v in enumerate(column.to_pylist(), first_row)]
    return ["" if v is None else f'<c r="{letter}{row}"{style}><v>{v}</v></c>' for row, v in enumerate(texts, first_row)]


class WorkbookFile:
    """One ``.xlsx`` file written as a stream: header first, then rows."""

    def __init__(self, stream, header: Sequence[str], widths: Sequence[int] | None):
        self._zip = zipfile.ZipFile(stream, "w", compression=zipfile.ZIP_DEFLATED, allowZip64=True)
        for name, text in (("[Content_Types].xml", _CONTENT_TYPES), ("_rels/.rels", _ROOT_RELS),
                           ("xl/workbook.xml", _WORKBOOK), ("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS),
                           ("xl/styles.xml", _STYLES)):
            self._zip.writestr(name, text)
        self._sheet = io.TextIOWrapper(self._zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=True),
                                       encoding="utf-8")
        self._sheet.write('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
                          '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">')
        if widths:
            self._sheet.write("<cols>" + "".join(
                f'<col min="{i + 1}" max="{i + 1}" width="{min(w, MAX_COLUMN_WIDTH)}" customWidth="1"/>'
                for i, w in enumerate(widths) if w) + "</cols>")
        self._sheet.write("<sheetData>")
        self.rows = 0
        self.add([pa.array([name]) for name in header])

    def add(self, columns: Sequence[pa.Array]) -> None:
        """Append rows given as columns of equal length."""
        first = self.rows + 1
        cells = [_column_cells(column_letter(i), column, first) for i, column in enumerate(columns)]
        self._sheet.write("".join(f'<row r="{row}">{"".join(parts)}</row>' for row, parts in enumerate(zip(*cells), first)))
        self.rows += len(columns[0])

    def close(self) -> None:
        self._sheet.write("</sheetData></worksheet>")
        self._sheet.close()
        self._zip.close()


def read_workbook(data: bytes) -> tuple[list[str], list[list]]:
    """Header and rows of a workbook written by this module (cells as text,
    numbers as Decimal, date-times as datetime, booleans as bool)."""
    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        root = ET.fromstring(z.read("xl/worksheets/sheet1.xml"))
    rows: list[list] = []
    width = 0
    for row in root.find("m:sheetData", ns):
        values: dict[int, object] = {}
        for c in row:
            ref = re.match(r"([A-Z]+)", c.get("r")).group(1)
            col = 0
            for ch in ref:
                col = col * 26 + (ord(ch) - 64)
            col -= 1
            kind, style = c.get("t"), c.get("s")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{ns['m']}}}t"))
                values[col] = re.sub(r"_x([0-9A-F]{4})_", lambda m: chr(int(m.group(1), 16)), text)
            else:
                raw = c.find("m:v", ns).text
                if kind == "b":
                    values[col] = raw == "1"
                elif style == "1":
                    micros = round(decimal.Decimal(raw) * _MICROS_PER_DAY)
                    values[col] = _EPOCH + dt.timedelta(microseconds=int(micros))
                elif style == "3":
                    values[col] = (_EPOCH + dt.timedelta(days=int(raw))).date()
                else:
                    values[col] = decimal.Decimal(raw)
        width = max(width, max(values) + 1 if values else 0)
        rows.append(values)
    table = [[r.get(i) for i in range(width)] for r in rows]
    return [str(h) for h in table[0]], table[1:]


# --------------------------------------------------------------------------- data source

@dataclass
class WorkbookCommitMessage(WriterCommitMessage):
    files: list  # (temporary path, name of the workbook it belongs to, partition, sequence)


class WorkbookWriter(DataSourceArrowWriter):
    """Writes each partition's rows to workbooks. With the option ``routed``, the last two columns are the name of the
    workbook that a row belongs to and that workbook's column widths; rows of a workbook must be neighbours."""

    def __init__(self, options: dict, schema: T.StructType):
        self.path = options["path"].rstrip("/")
        self.run_id = options.get("run_id") or uuid.uuid4().hex
        self.widths = json.loads(options.get("widths", "null"))
        self.max_rows = int(options.get("max_rows", MAX_SHEET_DATA_ROWS))
        self.routed = options.get("routed") == "true"
        self.expected = json.loads(options.get("expected", "[]"))
        self.header = [f.name for f in schema.fields][:-2 if self.routed else None]

    def _temporary(self) -> str:
        return f"{self.path}/_temporary/{self.run_id}"

    def _parts(self, batch: pa.RecordBatch) -> Iterator[tuple[str | None, list | None, pa.RecordBatch]]:
        """Runs of rows of one workbook, with its name and column widths."""
        if not self.routed:
            yield None, self.widths, batch
            return
        names = batch.column(batch.num_columns - 2).to_pylist()
        first = 0
        for last in range(1, len(names) + 1):
            if last == len(names) or names[last] != names[first]:
                yield names[first], batch.column(batch.num_columns - 1)[first].as_py(), batch.slice(first, last - first)
                first = last

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WorkbookCommitMessage:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        partition, attempt = ctx.partitionId(), ctx.attemptNumber()
        fs, base = filesystem(self._temporary())
        fs.create_dir(base, recursive=True)
        files, book, stream, current = [], None, None, None
        for name, widths, rows in (part for batch in iterator for part in self._parts(batch)):
            while rows.num_rows:
                if book is None or name != current or book.rows - 1 >= self.max_rows:
                    if book is not None:
                        book.close()
                        stream.close()
                    current, tmp = name, f"{base}/{partition:05d}-{attempt}-{len(files):05d}.xlsx"
                    files.append((tmp, name, partition, len(files)))
                    stream = fs.open_output_stream(tmp)
                    book = WorkbookFile(stream, self.header, widths)
                fitting = rows.slice(0, self.max_rows - book.rows + 1)
                book.add(fitting.columns[:len(self.header)])
                rows = rows.slice(fitting.num_rows)
        if book is not None:
            book.close()
            stream.close()
        return WorkbookCommitMessage(files=files)

    def commit(self, messages: list) -> None:
        fs, base = filesystem(self.path)
        files = sorted((f for m in messages if m for f in m.files), key=lambda f: (f[2], f[3]))
        parts: dict[str | None, int] = {}
        several = {name for name, n in Counter(f[1] for f in files).items() if n > 1}
        for tmp, name, partition, sequence in files:
            if self.routed:
                parts[name] = parts.get(name, 0) + 1
                final = workbook_name(name) + (f"-{parts[name]:04d}" if name in several else "")
            else:
                final = f"part-{partition:05d}-{sequence:04d}"
            fs.move(tmp, f"{base}/{final}.xlsx")
        empty = [workbook_name(n) for n in self.expected if n not in parts] if self.routed else [] if files else ["part-00000-0000"]
        for final in empty:
            with fs.open_output_stream(f"{base}/{final}.xlsx") as stream:
                WorkbookFile(stream, self.header, self.widths or [len(h) + WIDTH_PADDING for h in self.header]).close()
        fs.delete_dir(filesystem(self._temporary())[1])
        with fs.open_output_stream(f"{base}/_SUCCESS"):
            pass

    def abort(self, messages: list) -> None:
        fs, temp = filesystem(self._temporary())
        if fs.get_file_info(temp).type.name != "NotFound":
            fs.delete_dir(temp)


def workbook_name(name: str | None) -> str:
    """A file name for a workbook: the text itself, with a %XX code for every character that a path can't hold."""
    return quote(name or "", safe=" ()+,@=&$!'") or "%00"


class WorkbookDataSource(DataSource):
    """Write-only data source: ``df.write.format("ledgerlake_workbook").save(path)``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def writer(self, schema: T.StructType, overwrite: bool) -> WorkbookWriter:
        return WorkbookWriter(self.options, schema)


def _check_writable(schema: T.StructType) -> None:
    for f in schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            raise TypeError(f"column {f.name}: nested values cannot be written to a sheet")


def _new_folder(spark: SparkSession, path: str) -> str:
    path = qualified(spark, path)
    fs, local = filesystem(path)
    if fs.get_file_info(local).type.name != "NotFound":
        raise FileExistsError(path)
    spark.dataSource.register(WorkbookDataSource)
    return path


def write_workbooks(spark: SparkSession, df: DataFrame, path: str, order_by: Sequence[str] | None = None,
                    widths: dict[str, int] | None = None, max_rows: int = MAX_SHEET_DATA_ROWS) -> None:
    """Write ``df`` as workbooks under ``path`` (which must not exist yet).

    With ``order_by`` the rows are range-partitioned and sorted first, so
    reading the files in name order gives the rows in that order. Widths
    default to :func:`column_widths` (one extra aggregate over ``df``).
    """
    _check_writable(df.schema)
    path = _new_folder(spark, path)
    if widths is None:
        widths = {r["column_name"]: r["width"] for r in column_widths(df).collect()}
    ordered = df.orderBy(*order_by) if order_by else df
    (ordered.write.format(FORMAT_NAME).mode("append")
     .option("path", path).option("run_id", uuid.uuid4().hex)
     .option("widths", json.dumps([widths.get(f.name) for f in df.schema.fields]))
     .option("max_rows", str(max_rows)).save())


def write_routed_workbooks(spark: SparkSession, df: DataFrame, path: str, name_column: str, order_by: Sequence[str] = (),
                           expected: Sequence[str] = (), max_rows: int = MAX_SHEET_DATA_ROWS) -> None:
    """Write one workbook for each value of ``name_column``, named after it, in a single job.

    Rows are sorted by that column, then by ``order_by``, and every task sends its rows to the workbooks that they belong to. The column itself isn't written. A workbook
    with more rows than a sheet holds, or with rows in several tasks, has numbered files (``name-0001.xlsx``). Column widths fit each workbook's own rows.
    ``expected`` names workbooks that are written with only a header when they have no rows.
    """
    data = [f for f in df.schema.fields if f.name != name_column]
    _check_writable(T.StructType(data))
    path = _new_folder(spark, path)
    longest = df.groupBy(F.col(name_column).cast("string").alias("_of")).agg(
        *[F.max(F.length(rendered_text(F.col(f"`{f.name}`"), f.dataType))).alias(f"_w{k}") for k, f in enumerate(data)])
    widths = longest.select("_of", F.array(*[F.greatest(F.coalesce(f"_w{k}", F.lit(0)), F.lit(len(f.name))) + WIDTH_PADDING
                                             for k, f in enumerate(data)]).alias("_widths"))
    rows = df.withColumn("_workbook", F.col(name_column).cast("string")).join(widths, F.col("_workbook").eqNullSafe(F.col("_of")))
    (rows.orderBy("_workbook", *order_by).select(*[F.col(f"`{f.name}`") for f in data], "_workbook", "_widths")
     .write.format(FORMAT_NAME).mode("append").option("path", path).option("run_id", uuid.uuid4().hex)
     .option("routed", "true").option("expected", json.dumps(list(expected))).option("max_rows", str(max_rows)).save())
