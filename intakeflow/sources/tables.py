"""Table readers and writers for the event log and its lookups.

Parquet is the storage format: Catalyst prunes columns and pushes filters
into the scan, so a query that needs two columns of the event log reads two.
Delimited text is supported for delivered files and exports.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intakeflow.functions.datetime import (STORED_TIMESTAMP_LAYOUTS, parse_date,
                                           parse_timestamp)
from intakeflow.functions.text import DECIMAL_NUMBER
from intakeflow.schema import (AREA_SCHEMA, EVENT_SCHEMA, INSTITUTION_SCHEMA,
                               PROGRAMME_SCHEMA, conform_events, require_columns)


class DuplicateKeyError(ValueError):
    """A lookup key occurs more than once where a join needs it unique."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``name.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def load_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The status log with the declared schema; unknown columns pass through.

    Parquet files carry their own schema, so columns are read as stored and
    cast only where they differ.  Delimited files are read as text with the
    header and converted by :func:`read_delimited`.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        df = read_delimited(spark, path, sep=",", schema=EVENT_SCHEMA, decimal=".",
                            grouping=None, with_file_order=True)
        if df.where(F.col("event_seq").isNotNull()).limit(1).count() == 0:
            df = with_file_order_seq(df.drop("event_seq"))
        df = df.drop("_file_path", "_file_block_start", "_row_in_split")
    return conform_events(df)


def with_file_order_seq(df: DataFrame) -> DataFrame:
    """Number rows 1, 2, ... in file order: by file path, then start of the
    file split, then position within the split.  Numbering is distributed
    (see :func:`intakeflow.operators.common.sequential_ids`)."""
    from intakeflow.operators.common import sequential_ids

    order = [F.col("_file_path").asc(), F.col("_file_block_start").asc(),
             F.col("_row_in_split").asc()]
    return sequential_ids(df, order, "event_seq")


def load_programmes(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    require_columns(df, ["Opleidingcode", "Opleidingsnaam"], "load_programmes")
    return df.select(F.col("Opleidingcode").cast("int").alias("Opleidingcode"),
                     F.col("Opleidingsnaam").cast("string").alias("Opleidingsnaam"))


def load_institutions(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    require_columns(df, ["BRIN", "school"], "load_institutions")
    return df.select(F.col("BRIN").cast("string"), F.col("school").cast("string"))


def load_areas(spark: SparkSession, path: str, with_geometry: bool = True) -> DataFrame:
    """Postcode areas; without geometry the nested column is never read."""
    df = spark.read.parquet(path)
    cols = ["postcode", "aantal_inwoners"] + (["geometry"] if with_geometry else [])
    require_columns(df, cols, "load_areas")
    return df.select(*cols)


def _null_tokens(col: Column, tokens) -> Column:
    trimmed = F.trim(col)
    return F.when(trimmed.isin(*tokens) | (trimmed == ""), F.lit(None)).otherwise(trimmed)


def _european_number(text: Column, decimal: str, grouping: str | None) -> Column:
    """The number as text with a decimal dot; null for anything else, such as
    '12d', '1.2.3' or 'NaN', which a bare cast might accept."""
    t = text
    if grouping:
        separator = "\\" + grouping
        whole = rf"\A[+-]?[0-9]{{1,3}}({separator}[0-9]{{3}})+(\{decimal}[0-9]*)?\z"
        t = F.when(t.rlike(whole), F.regexp_replace(t, separator, "")).when(
            ~t.contains(grouping), t)
    if decimal != ".":
        t = F.translate(t, decimal, ".")
    return F.when(t.rlike(DECIMAL_NUMBER), t)


def read_delimited(spark: SparkSession, path: str, sep: str = ";", header: bool = True,
                   schema: T.StructType | None = None, decimal: str = ",",
                   grouping: str | None = ".", null_tokens=("NA", "NULL"),
                   with_file_order: bool = False, exact: bool = False) -> DataFrame:
    """Delimited text with European defaults.

    Every field is read as text, trimmed, and the tokens in ``null_tokens``
    (plus the empty string) become null.  With a ``schema`` each field is then
    converted with ``try_cast``: numbers accept a decimal comma and a grouping
    dot when ``decimal=','``.  A missing path is an error; a file with only a
    header gives an empty table and a warning.  ``with_file_order`` keeps
    each row's file path, split start and position within the split (as
    ``_file_path``, ``_file_block_start``, ``_row_in_split``).

    ``exact`` reads what :func:`write_delimited` wrote: texts are neither trimmed
    nor compared with null tokens, and may hold line breaks.
    """
    if not _exists(spark, path):
        raise FileNotFoundError(f"no such file: {path}")
    raw = (spark.read.option("header", header).option("sep", sep)
           .option("quote", '"').option("escape", '"').option("multiLine", exact)
           .option("mode", "PERMISSIVE").csv(path))
    cols = []
    target = {f.name: f.dataType for f in schema.fields} if schema else {}
    for name in raw.columns:
        c = stored_text(F.col(f"`{name}`")) if exact else _null_tokens(F.col(f"`{name}`"), null_tokens)
        dtype = target.get(name)
        if dtype is None or isinstance(dtype, T.StringType):
            cols.append(c.alias(name))
        elif isinstance(dtype, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType,
                                T.DecimalType, T.ShortType)):
            cols.append(_european_number(c, decimal, grouping).try_cast(dtype).alias(name))
        elif isinstance(dtype, T.TimestampNTZType):
            cols.append(parse_timestamp(c, STORED_TIMESTAMP_LAYOUTS).alias(name))
        elif isinstance(dtype, T.DateType):
            cols.append(parse_date(c).alias(name))
        else:
            cols.append(c.try_cast(dtype).alias(name))
    if with_file_order:
        cols += [F.col("_metadata.file_path").alias("_file_path"),
                 F.col("_metadata.file_block_start").alias("_file_block_start"),
                 F.monotonically_increasing_id().alias("_row_in_split")]
    df = raw.select(*cols)
    if schema is not None:
        for field in schema.fields:
            if field.name not in df.columns:
                df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    if not df.limit(1).take(1):
        warnings.warn(f"{path} holds no rows", stacklevel=2)
    return df


def write_partitioned(df: DataFrame, path: str, partition_by=("schooljaar",),
                      mode: str = "errorifexists") -> None:
    """Write Parquet partitioned by registered school year.

    A ``_SUCCESS`` marker is written on commit.  By default an existing
    table at ``path`` is an error: the library never deletes data it did not
    write in the same run, so a rerun writes to a new folder (or a caller
    passes another ``mode`` explicitly).
    """
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)


def stored_text(c: Column) -> Column:
    """A text as it was before :func:`write_delimited`: ``NA`` is null, and one
    backslash less stands before a text ``NA``."""
    return F.when(c.rlike(r"\A\\+NA\z"), F.substring(c, F.lit(2), F.length(c))).when(c == "NA", None).otherwise(
        F.coalesce(c, F.lit("")))


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Export as delimited text with a header: nulls as ``NA``, timestamps to the
    microsecond, quotes doubled.

    Texts keep their blanks, commas, quotes and line breaks; a text ``NA`` gets a
    backslash.  ``read_delimited(..., exact=True)`` gives the same table again.
    """
    texts = {name: F.when(F.col(name).rlike(r"\A\\*NA\z"), F.concat(F.lit("\\"), name)).otherwise(F.col(name))
             for name, kind in df.dtypes if kind == "string"}
    (df.withColumns(texts).write.mode(mode).option("header", True).option("sep", sep)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "NA").option("emptyValue", "").csv(path))


def read_prepared(spark: SparkSession, path: str) -> DataFrame:
    """Read back a prepared (enriched or with-context) table."""
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when anything (file or folder) exists at ``path``."""
    return _exists(spark, path)


def output_exists(spark: SparkSession, path: str) -> bool:
    """True when a finished Parquet output (with its success marker) exists."""
    return _exists(spark, os.path.join(path, "_SUCCESS"))


__all__ = ["DuplicateKeyError", "load_events", "load_programmes", "load_institutions",
           "load_areas", "read_delimited", "write_partitioned", "write_delimited",
           "read_prepared", "output_exists", "path_exists", "table_path", "EVENT_SCHEMA",
           "PROGRAMME_SCHEMA", "INSTITUTION_SCHEMA", "AREA_SCHEMA"]
