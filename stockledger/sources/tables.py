"""Typed reads of the raw sheets.

Each raw table has a declared schema (stockledger.schemas). A file whose
columns or types differ is rejected instead of coerced, so a re-exported
spreadsheet with a shifted column fails loudly. Reads are plain Parquet (or
CSV) scans, so Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """A raw file's columns or types differ from the declared schema."""


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _describe(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    if _describe(found) != _describe(declared):
        raise SchemaMismatch(
            f"{name}: columns {_describe(found)} differ from the declared {_describe(declared)}"
        )


# Hashes of the files whose columns have been checked in this process, with their size and time.
_checked: set[int] = set()
FORMAT_SETTING = "stockledger.inputFormat"
# Footers read at once when a table has gained many files.
PARALLEL_CHECKS = 16
# Characters of file names that stay as they are in the address of a file.
SAFE_IN_NAMES = "!$&'()*+,;=:@~"
# Stands for NULL in a CSV field; an unquoted blank is NULL too, a quoted one is an empty text.
CSV_NULL = "\\N"


_STATUS = re.compile(r"path=([^;]*); isDirectory=false; length=(\d+);.*?modification_time=(\d+)")


def _file_versions(spark: SparkSession, files: list[str]) -> dict[str, tuple[str, str]]:
    """Size and time of change of each file, from one listing of each folder; both change when a file is replaced."""
    versions = {}
    for folder in {file.rpartition("/")[0] for file in files}:
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(folder))
        listed = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
        for name, length, changed in _STATUS.findall(spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(listed)):
            versions[f"{folder}/{quote(name.rpartition('/')[2], safe=SAFE_IN_NAMES)}"] = (length, changed)
    return versions


def _check_files(spark: SparkSession, files: list[str], name: str) -> None:
    """Compare the columns of every file that is new or changed since this process last looked with the declared ones.

    A scan under a declared schema would read a missing column as NULL and
    widen a narrower one, so each file's own footer is looked at.
    """
    declared, versions = RAW_TABLES[name], _file_versions(spark, files)
    new = {hash((name, file, versions.get(file))): file for file in files}
    new = {mark: file for mark, file in new.items() if mark not in _checked}
    with ThreadPoolExecutor(max_workers=PARALLEL_CHECKS) as pool:
        for found in pool.map(lambda file: spark.read.parquet(file).schema, new.values()):
            check_schema(found, declared, name)
    _checked.update(new)


def _blank_as_null(column: str, kind: T.DataType) -> Column:
    text = F.col(f"`{column}`")
    return text if isinstance(kind, T.StringType) else F.nullif(F.trim(text), F.lit("")).cast(kind)


def read_table(
    spark: SparkSession, root: str, name: str, fmt: str | None = None, strict: bool = True
) -> DataFrame:
    """Scan one raw table under its declared schema.

    The format is 'parquet' or 'csv'; when it is not given, the session setting
    ``stockledger.inputFormat`` decides for all jobs. CSV sheets have a header
    with exactly the declared columns. Their values are read as text and typed
    afterwards: a blank number, date or time is NULL, and any other value that
    does not fit fails the job.
    """
    declared = RAW_TABLES[name]
    fmt = fmt or spark.conf.get(FORMAT_SETTING, None) or "parquet"
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        df = spark.read.schema(declared).parquet(path)
        if strict:
            _check_files(spark, df.inputFiles(), name)
        return df
    if fmt == "csv":
        texts = T.StructType([T.StructField(field.name, T.StringType()) for field in declared.fields])
        sheet = (
            spark.read.schema(texts)
            .options(header=True, multiLine=True, quote='"', escape='"', nullValue=CSV_NULL)
            # Outer white space is data here ('not started ' is not open).
            .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .options(mode="FAILFAST", enforceSchema=False)
            .csv(path)
        )
        return sheet.select(*[_blank_as_null(f.name, f.dataType).alias(f.name) for f in declared.fields])
    raise ValueError(f"unsupported format {fmt!r}")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project a frame onto a declared schema: columns in order, cast, missing ones NULL."""
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        source = F.col(field.name) if field.name in present else F.lit(None)
        cols.append(source.cast(field.dataType).alias(field.name))
    return df.select(*cols)
