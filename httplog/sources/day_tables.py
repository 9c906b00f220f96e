"""Tables by UTC day whose files can be exchanged in one step.

Streaming ingest leaves a file for each task and batch in ``<table>/day=.../``.
:func:`compact` merges them into few large ones, and :func:`replace_days` puts
other rows in the place of whole days.  Both write new files below
``<table>/_written`` and then add one small file to the table's log, which names
the new files and those they stand for.  That file appears whole or not at all,
so readers of this module see either the old files or the new ones.  A run that
is stopped earlier leaves only files that no log names.

Ingest may go on meanwhile: files that it adds are in no log yet and count as
they are.  Nothing is deleted.  Readers that only know the plain folder skip
names with an underscore and keep seeing the old files; :func:`replaced`
lists those for the store's own clean-up, once no such reader is left.

Written files are sorted by the address key of the client, which they also
hold (large ones in stretches), and the log knows the range of keys in each.  A search for subnets opens
only files that can hold a match.  Change a table from one job at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from httplog.functions import ip as IP
from httplog.session import use_utc
from httplog.sources.tables import read_or_empty

TARGET_BYTES = 256 << 20
# Rows that take this much in files are sorted by one task; in memory they take many times as much.
SORTED_BYTES = 8 << 20
# A task that writes one large file after another may hold this many days open; the rows of further ones it sorts by day.
OPEN_DAYS = 256
KEY = "client_key"
WRITTEN, LOG = "_written", "_written_log"
# One row for each file: added with its number of rows and range of keys, or replaced.
LOGGED = "file string, day date, added boolean, bytes bigint, rows bigint, low string, high string"


def content_sum(columns: Iterable[str]) -> Column:
    """Sum of a hash of each row: the same for the same rows in any order, repeated ones counted each."""
    values = [F.col(c) for c in columns]
    # Hashing skips nulls, so their places are hashed too.
    return F.sum(F.xxhash64(*values, *(v.isNull() for v in values)).cast("decimal(20,0)"))


def _log(spark: SparkSession, table: str) -> DataFrame:
    return read_or_empty(spark, f"{table}/{LOG}", LOGGED)


def replaced(spark: SparkSession, table: str) -> DataFrame:
    """Files (``file``, below the table's folder) that others have taken the place of."""
    return _log(spark, table).where("not added").select("file")


def files(spark: SparkSession, table: str) -> DataFrame:
    """The files that hold the table's rows just now: (``file``, ``day``, ``written``, ``bytes``, ``low``, ``high``)."""
    use_utc(spark)
    # Names and sizes come from the listing; no file is opened.
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table)
    name = F.substring_index("path", "/", -2)
    landed = listed.select(
        name.alias("file"), F.regexp_extract(name, "^day=([^/]+)", 1).try_cast("date").alias("day"), F.lit(False).alias("written"),
        F.col("length").alias("bytes"), F.lit(None).cast("string").alias("low"), F.lit(None).cast("string").alias("high"),
    )
    written = _log(spark, table).where("added").select("file", "day", F.lit(True).alias("written"), "bytes", "low", "high")
    return landed.unionByName(written).join(replaced(spark, table), "file", "left_anti")


def _scan(spark: SparkSession, table: str, schema: StructType, names: list[str]) -> DataFrame:
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{table}/{n}" for n in names))


def read(spark: SparkSession, table: str, schema: StructType, days: list[date | None] | None = None) -> DataFrame:
    """Every row of the table once; with ``days``, only those of these UTC days, whose files alone are read (None: rows without a time)."""
    found = files(spark, table)
    if days is not None:
        found = found.where(reduce(or_, (F.col("day").eqNullSafe(F.lit(d).cast("date")) for d in days), F.lit(False)))
    return _scan(spark, table, schema, [r["file"] for r in found.select("file").collect()])


def in_subnets(spark: SparkSession, table: str, schema: StructType, cidrs: list[str]) -> DataFrame:
    """The table's rows whose client lies in any of the CIDR blocks."""
    ranges = [IP.cidr_key_range(c) for c in cidrs]
    may_hold = reduce(or_, ((F.col("low") <= hi) & (F.col("high") >= lo) for lo, hi in ranges), F.lit(False))
    found = files(spark, table).where(~F.col("written") | may_hold).select("file", "written").collect()
    keyed = _scan(spark, table, StructType([*schema.fields, StructField(KEY, StringType())]), [r["file"] for r in found if r["written"]])
    held = reduce(or_, (F.col(KEY).between(lo, hi) for lo, hi in ranges), F.lit(False))
    landed = _scan(spark, table, schema, [r["file"] for r in found if not r["written"]])
    return keyed.where(held).drop(KEY).unionByName(landed.where(IP.address_in_subnets(F.col("ip_address"), cidrs)))


def _content(schema: StructType) -> list[Column]:
    return [F.count(F.lit(1)).alias("rows"), content_sum(schema.names).alias("content")]


def _hex_number(key: Column) -> Column:
    """The first 31 of an address key's 32 digits, as a number: its least and greatest values are found without a sort, unlike those of text."""
    high, low = (F.conv(F.substring(key, *part), 16, 10).cast("decimal(38,0)") for part in ((1, 15), (16, 16)))
    return (high * F.lit(Decimal(1 << 64)) + low).cast("decimal(38,0)")


def _merge(rows: DataFrame, table_bytes: int, target_bytes: int, order: list[str]) -> DataFrame:
    """``rows`` in partitions of about ``target_bytes`` in files, by range of ``order``.

    Large ones are put together from stretches that other tasks have sorted, so
    that no task holds all rows of a file.
    """
    parts = ceil(table_bytes / target_bytes)
    stretches = max(parts, ceil(table_bytes / SORTED_BYTES))
    ordered = rows.repartitionByRange(stretches, *order).sortWithinPartitions(*order)
    if stretches == parts:
        return ordered
    part = F.floor(F.spark_partition_id() * F.lit(parts) / F.lit(stretches)).cast("int")
    return ordered.withColumn("_part", part).repartitionById(parts, "_part").drop("_part")


def _write(rows: DataFrame, table: str, schema: StructType, time: str, sizes: tuple[int, int] | None = None) -> list[Row]:
    """Write rows by day, sorted by client, into files that no log names yet, and describe these.

    ``sizes`` are the bytes that all rows take in files, and those of one file.
    """
    spark, run, day = rows.sparkSession, f"{WRITTEN}/{uuid.uuid4().hex}", F.to_date(time).alias("day")
    order = ["day", KEY, time]
    keyed = rows.select(*schema.names, day, IP.ip_key(F.col("ip_address")).alias(KEY))
    if sizes:
        # Rows come by day in stretches; sorting them by day once more would take a whole file's rows into memory.
        writers = "spark.sql.maxConcurrentOutputFileWriters"
        before = spark.conf.get(writers)
        spark.conf.set(writers, OPEN_DAYS)
        try:
            _merge(keyed, *sizes, order).write.partitionBy("day").parquet(f"{table}/{run}")
        finally:
            spark.conf.set(writers, before)
    else:
        keyed.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("day").parquet(f"{table}/{run}")
    new = spark.read.schema(StructType([*schema.fields, StructField(KEY, StringType())])).parquet(f"{table}/{run}")
    folder = F.concat(F.lit(f"{run}/day="), F.coalesce(day.cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")), F.lit("/"))
    file, number = F.concat(folder, "_metadata.file_name").alias("file"), _hex_number(F.col(KEY))
    found = new.groupBy(file, day, F.col("_metadata.file_size").alias("bytes")).agg(*_content(schema), F.min(number).alias("low"), F.max(number).alias("high"))
    # The last digit is open: ranges may be wider by it, never narrower.
    return [
        Row(**r.asDict() | {"low": None if r["low"] is None else f"{int(r['low']):031x}0", "high": None if r["high"] is None else f"{int(r['high']):031x}f"})
        for r in found.collect()
    ]


def _exchange(spark: SparkSession, table: str, new: list[Row], old: dict[date | None, list[str]]) -> None:
    """Let the new files take the place of the old ones."""
    added = [(r["file"], r["day"], True, r["bytes"], r["rows"], r["low"], r["high"]) for r in new]
    gone = [(f, d, False, None, None, None, None) for d, names in old.items() for f in names]
    if added or gone:
        # One task writes one file, which appears when it is complete: the step that changes the table.
        spark.createDataFrame(added + gone, LOGGED).coalesce(1).write.mode("append").parquet(f"{table}/{LOG}")


def replace_days(table: str, schema: StructType, rows: DataFrame, first_day: date, last_day: date, time: str = "timestamp") -> None:
    """Put those of ``rows`` whose ``time`` falls on the UTC days from ``first_day``
    to ``last_day`` in the place of all rows that the table has for these days.

    Other days and rows without a time stay as they are, and a second run with
    the same rows changes nothing.
    """
    spark = rows.sparkSession
    held = files(spark, table).where(F.col("day").between(first_day, last_day)).select("file", "day").collect()
    old: dict[date | None, list[str]] = {}
    for r in held:
        old.setdefault(r["day"], []).append(r["file"])
    _exchange(spark, table, _write(rows.where(F.to_date(time).between(first_day, last_day)), table, schema, time), old)


def compact(spark: SparkSession, table: str, schema: StructType, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of each day that has more than twice as many as files of
    ``target_bytes`` would be, and one more.

    ``schema`` holds the table's columns, ``ip_address`` and ``timestamp`` among
    them.  The rows of every day are counted and their content compared before
    the new files take the place of the old; a difference raises and leaves the
    table as it was.  Returns (``day``, ``files_before``, ``files_after``, ``rows``)
    for the days rewritten.
    """
    report = "day date, files_before bigint, files_after bigint, rows bigint"
    # The driver gets the names of small files, as it does for any scan of them.
    held: dict[date | None, list] = {}
    for r in files(spark, table).select("file", "day", "bytes").collect():
        held.setdefault(r["day"], []).append(r)
    wanted = {d: ceil(sum(r["bytes"] for r in rows) / target_bytes) for d, rows in held.items()}
    due = {d: [r["file"] for r in rows] for d, rows in held.items() if len(rows) > 2 * wanted[d] + 1}
    if not due:
        return spark.createDataFrame([], report)
    day = F.to_date("timestamp").alias("day")
    old = _scan(spark, table, schema, [f for names in due.values() for f in names])
    new = _write(old, table, schema, "timestamp", (sum(r["bytes"] for d in due for r in held[d]), target_bytes))
    before = {r["day"]: (r["rows"], r["content"]) for r in old.groupBy(day).agg(*_content(schema)).collect()}
    found: dict[date | None, list] = {}
    for r in new:
        found.setdefault(r["day"], []).append(r)
    after = {d: (sum(r["rows"] for r in rows), sum(r["content"] for r in rows)) for d, rows in found.items()}
    if before != after:
        raise RuntimeError(f"the merged files of {table} don't hold the rows of the old ones")
    _exchange(spark, table, new, due)
    return spark.createDataFrame([(d, len(names), len(found.get(d, ())), after.get(d, (0,))[0]) for d, names in due.items()], report)
