"""File readers for the raw exports: JSON event logs, the CSV users export and the CSV mentor sheet.

Spark does not detect a JSON file's layout, and the wrong choice loses rows silently
(JSON lines read as one multi-line document keep only the first record).  The layout is
therefore taken from the first non-blank byte of each file, or given by the caller.
All readers use a fixed all-text schema bound by field or header name, and fail on a
malformed record instead of skipping it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mentorlake.sources.tables import MENTOR_SHEET_COLUMNS

EVENT_JSON_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("user_id", StringType()),
        StructField("mentor_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("event_type", StringType()),
    ]
)

_SNIFF_BYTES = 4096
#: A character that no JSON text holds.
_NO_JSON = "\0"
#: Spark holds a line in one byte array, which has to be shorter than this.
_LINE_BYTES = 2_000_000_000
#: Stands for a quoted empty field while a sheet is read, as an unquoted one means null.
_EMPTY_TEXT = "\ue000empty\ue000"


def _data_files(spark: SparkSession, path: str) -> list[str]:
    """The file `path`, or the data files directly in the folder `path`, by name."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.getFileStatus(p).isDirectory():
        return [path]
    found = sorted(str(s.getPath()) for s in fs.listStatus(p) if s.isFile() and not s.getPath().getName().startswith(("_", ".")))
    if not found:
        raise FileNotFoundError(f"no data file under {path}")
    return found


def _size(spark: SparkSession, file: str) -> int:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).getLen()


def sniff_json_layout(spark: SparkSession, path: str) -> str:
    """`array` when the first non-blank character of the file is `[`, else `lines`.

    Of a folder the first file counts. Only the first few kilobytes are read, through the
    cluster's file system.
    """
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_data_files(spark, path)[0])
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        while chunk := bytes(stream.readNBytes(_SNIFF_BYTES)):
            for ch in chunk.decode("utf-8", errors="ignore"):
                if not ch.isspace() and ch != "\ufeff":
                    return "array" if ch == "[" else "lines"
        return "lines"
    finally:
        stream.close()


def read_events_json(spark: SparkSession, path: str, layout: str | None = None) -> DataFrame:
    """Read booking events from JSON in either layout with a fixed text schema.

    A folder may hold files of both layouts: each file is read its own way unless `layout`
    names one for all.  `user_id` may be a JSON number or string; both read as the same text.
    JSON lines split across tasks; a single JSON array is one record and cannot be split, so
    large logs should be delivered as lines.

    An array is read as one long line of UTF-8 text. Spark's multi-line reader opens the file anew
    for every number that it reads as text, so only arrays too long for a line go to it.
    """
    if layout not in (None, "array", "lines"):
        raise ValueError(f"unknown JSON layout {layout!r}")
    files: dict[str, list[str]] = {}
    for file in _data_files(spark, path):
        kind = layout or sniff_json_layout(spark, file)
        files.setdefault("long array" if kind == "array" and _size(spark, file) >= _LINE_BYTES else kind, []).append(file)
    options = {"lines": {}, "array": {"lineSep": _NO_JSON}, "long array": {"multiLine": True}}
    read = lambda kind: spark.read.schema(EVENT_JSON_SCHEMA).options(mode="FAILFAST", **options[kind]).json(files[kind])
    return reduce(DataFrame.union, [read(kind) for kind in files])


def read_users_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a headed users CSV as text, columns bound by header name in any order.

    No schema is imposed (an explicit CSV schema binds by position); typing and its
    strict failure happen in `clean_users`.  Empty fields read as null.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    wanted = ["user_id", "company_id", "signup_date", "status"]
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"users CSV lacks columns {missing}; header has {df.columns}")
    return df.select(*wanted)


def read_mentors_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headed mentor sheet as text, columns bound by header name in any order.

    Quoted fields may hold commas, doubled quotes and line breaks. An empty field reads as
    null, a quoted empty field as empty text.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("emptyValue", _EMPTY_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    missing = [c for c in MENTOR_SHEET_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"mentor sheet lacks columns {missing}; header has {df.columns}")
    return df.select(*(F.when(F.col(c) == _EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) for c in MENTOR_SHEET_COLUMNS))


@dataclass(frozen=True)
class InputFiles:
    """The three raw inputs as files: a users CSV, JSON events and a mentors CSV."""

    spark: SparkSession
    users_csv: str
    events_json: str
    mentors_csv: str

    def booking_events(self) -> DataFrame:
        return read_events_json(self.spark, self.events_json)

    def user_export(self) -> DataFrame:
        return read_users_csv(self.spark, self.users_csv)

    def mentor_tiers(self) -> DataFrame:
        return read_mentors_csv(self.spark, self.mentors_csv)
