"""World-event export archives: unzip, split into lines, parse the tab-separated rows.

An archive is a zip file whose first member is UTF-8 text with one event per
line and 61 tab-separated fields by position (no header). Archives cannot be
split, so each one is opened by a single task; the work spreads across
archives.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from pulsewire._shipping import ship_by_value
from pulsewire.functions.numbers import DECIMAL_NUMBER
from pulsewire.sources.store import append_new

ship_by_value(__name__)

# The 61 event columns in file order (GDELT 2.0 event export).
EVENT_COLUMNS = [
    "GLOBALEVENTID", "SQLDATE", "MonthYear", "Year", "FractionDate",
    "Actor1Code", "Actor1Name", "Actor1CountryCode", "Actor1KnownGroupCode",
    "Actor1EthnicCode", "Actor1Religion1Code", "Actor1Religion2Code",
    "Actor1Type1Code", "Actor1Type2Code", "Actor1Type3Code",
    "Actor2Code", "Actor2Name", "Actor2CountryCode", "Actor2KnownGroupCode",
    "Actor2EthnicCode", "Actor2Religion1Code", "Actor2Religion2Code",
    "Actor2Type1Code", "Actor2Type2Code", "Actor2Type3Code",
    "IsRootEvent", "EventCode", "EventBaseCode", "EventRootCode",
    "QuadClass", "GoldsteinScale", "NumMentions", "NumSources",
    "NumArticles", "AvgTone", "Actor1Geo_Type", "Actor1Geo_FullName",
    "Actor1Geo_CountryCode", "Actor1Geo_ADM1Code", "Actor1Geo_ADM2Code",
    "Actor1Geo_Lat", "Actor1Geo_Long", "Actor1Geo_FeatureID",
    "Actor2Geo_Type", "Actor2Geo_FullName", "Actor2Geo_CountryCode",
    "Actor2Geo_ADM1Code", "Actor2Geo_ADM2Code", "Actor2Geo_Lat",
    "Actor2Geo_Long", "Actor2Geo_FeatureID",
    "ActionGeo_Type", "ActionGeo_FullName", "ActionGeo_CountryCode",
    "ActionGeo_ADM1Code", "ActionGeo_ADM2Code", "ActionGeo_Lat",
    "ActionGeo_Long", "ActionGeo_FeatureID",
    "DATEADDED", "SOURCEURL",
]

# Columns read as numbers; every other column stays text.
NUMERIC_COLUMNS = ("GoldsteinScale", "NumArticles", "AvgTone")

# Field text that counts as missing (the pandas default NA tokens).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The projection most reports use.
SCAN_COLUMNS = ["archive_url", "GLOBALEVENTID", "SQLDATE", "Actor1Name", "Actor2Name",
                "ActionGeo_FullName", "ActionGeo_CountryCode", "GoldsteinScale",
                "NumArticles", "AvgTone"]

_UNZIPPED = T.StructType([
    T.StructField("archive_url", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

_LINES_PER_BATCH = 20000

# What reading a damaged archive or member raises.
_DAMAGED = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, OSError, EOFError,
            ValueError, NotImplementedError, RuntimeError)


def _unzip_first_member(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the lines of each archive's first member, plus one status row per archive.

    The status row has a null line_no; ``ok`` says whether the archive opened
    and had a member. A damaged member gives no lines. Lines are yielded in
    bounded batches.
    """
    for batch in batches:
        for url, content in zip(batch["archive_url"], batch["content"]):
            members, text = [], ""
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    members = zf.infolist()
                    if members:
                        text = zf.read(members[0]).decode("utf-8", errors="replace")
            except _DAMAGED:
                pass
            yield pd.DataFrame({"archive_url": [url], "ok": [bool(members)],
                                "line_no": pd.array([None], dtype="Int64"), "line": [None]})
            pieces = text.split("\n")
            if pieces and pieces[-1] == "":
                pieces.pop()
            for start in range(0, len(pieces), _LINES_PER_BATCH):
                chunk = pieces[start:start + _LINES_PER_BATCH]
                yield pd.DataFrame({
                    "archive_url": url, "ok": True,
                    "line_no": pd.array(range(start + 1, start + 1 + len(chunk)), dtype="Int64"),
                    "line": chunk})


def _is_file_scan(df: DataFrame) -> bool:
    """True when ``df`` still exposes the file source's hidden _metadata column."""
    try:
        df.select(F.col("_metadata.row_index")).schema
        return True
    except AnalysisException:
        return False


def first_downloads(archives: DataFrame, file_scan: bool | None = None) -> DataFrame:
    """One download per archive_url: the one fetched earliest.

    On a file scan the choice is made on (archive_url, fetched_at, file, row)
    keys alone. The keys of the few repeated downloads are then taken out of the
    scan, so archive bytes are neither shuffled nor read twice. ``file_scan`` says
    whether ``archives`` is a plain file scan (None: find out).
    """
    if file_scan is None:
        file_scan = _is_file_scan(archives)
    if not file_scan:
        w = Window.partitionBy("archive_url").orderBy("fetched_at", F.xxhash64("content"))
        return (archives.withColumn("_n", F.row_number().over(w))
                        .where(F.col("_n") == 1).drop("_n"))
    keyed = archives.select("*", F.col("_metadata.file_path").alias("_file"),
                            F.col("_metadata.row_index").alias("_row"))
    keys = keyed.select("archive_url", F.struct("fetched_at", "_file", "_row").alias("k"))
    repeated = (keys.groupBy(F.col("archive_url").alias("url"))
                    .agg(F.min("k").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    later = (keys.join(repeated, F.col("archive_url").eqNullSafe(F.col("url"))).where("k > first")
                 .select(F.col("k._file").alias("_file"), F.col("k._row").alias("_row")))
    return keyed.join(later, ["_file", "_row"], "left_anti").drop("_file", "_row")


def unzip(archives: DataFrame) -> DataFrame:
    """A status row (null line_no) and the lines of each given archive: archive_url, ok, line_no, line."""
    return archives.select("archive_url", "content").mapInPandas(_unzip_first_member, _UNZIPPED)


def unzip_archives(archives: DataFrame, only: DataFrame | None = None,
                   file_scan: bool | None = None) -> DataFrame:
    """Status rows and lines of the first download of every archive.

    Columns: archive_url, ok, line_no (null on the status row), line. ``only``
    (a frame with an archive_url column) keeps just those archives; it is
    applied before anything is unzipped.
    """
    picked = first_downloads(archives, file_scan)
    if only is not None:
        picked = picked.join(only.select("archive_url").distinct(), "archive_url", "left_semi")
    return unzip(picked)


def lines_of(unzipped: DataFrame) -> DataFrame:
    """(archive_url, line_no, line) of unzipped archives, without their status rows."""
    return unzipped.where(F.col("line_no").isNotNull()).select("archive_url", "line_no", "line")


def archive_lines(archives: DataFrame) -> DataFrame:
    """(archive_url, line_no, line) of every readable archive, blank lines included."""
    return lines_of(unzip_archives(archives))


def field_count(line: F.Column) -> F.Column:
    """Number of tab-separated fields, a quoted field (with any doubled quotes) counting once."""
    unquoted = F.regexp_replace(line, r'(^|\t)"(?:[^"]++|"")*+("|$)', "$1")
    return F.size(F.split(unquoted, "\t", -1))


_EVENT_DDL = ", ".join(f"`{c}` STRING" for c in EVENT_COLUMNS)


def parse_event_lines(lines: DataFrame, max_fields: int = len(EVENT_COLUMNS)) -> DataFrame:
    """Typed event rows from (archive_url, line_no, line).

    Blank lines and lines with more than 61 fields are dropped; shorter lines
    get null trailing fields. Empty fields and missing-value tokens are null;
    other text is kept as written. The three numeric columns are doubles when
    their text is a decimal number, else null.
    """
    kept = (lines.where(F.col("line") != "")
                 .where(F.length(F.regexp_replace("line", r"[\r\n]", "")) > 0)
                 .where(field_count(F.col("line")) <= max_fields))
    parsed = kept.select("archive_url", "line_no",
                         F.from_csv("line", _EVENT_DDL,
                                    {"sep": "\t", "quote": '"', "escape": '"',
                                     "mode": "PERMISSIVE", "nullValue": "\u0000"}).alias("e"))
    # One SQL expression per column, sent in a single call: building 61
    # cleaned columns as Column objects costs thousands of round trips.
    return parsed.selectExpr("archive_url", "line_no", *[_clean_sql(c) for c in EVENT_COLUMNS])


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


_MISSING_SQL = ", ".join(_sql_text(t) for t in MISSING_TOKENS)


def _clean_sql(name: str) -> str:
    """SQL for one event column: missing tokens as null, numbers as doubles."""
    raw = f"e.`{name}`"
    clean = f"CASE WHEN {raw} IN ({_MISSING_SQL}) THEN NULL ELSE {raw} END"
    if name in NUMERIC_COLUMNS:
        clean = (f"CASE WHEN ({clean}) RLIKE {_sql_text(DECIMAL_NUMBER)} "
                 f"THEN TRY_CAST(({clean}) AS DOUBLE) END")
    return f"{clean} AS `{name}`"


def append_archives(spark: SparkSession, table_dir: str, archives: DataFrame) -> DataFrame:
    """Append the events of archives that a stored table lacks, and return the whole table.

    Only those are unzipped. Another download of a stored archive adds nothing.
    """
    return append_new(spark, table_dir, first_downloads(archives), "archive_url",
                      lambda new: parse_event_lines(lines_of(unzip(new))))
