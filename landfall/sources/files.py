"""Text and CSV files read with Spark, with exact per-file line numbers.

A text file may be split into several blocks read by different tasks.  Each
block's lines arrive contiguously in one task, so a line's number is the
count of lines in the file's earlier blocks plus its position within its
block.  Only one row per block is aggregated, so no file is ever gathered in
one task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from landfall.session import settings

# Landing time in a delivery's file name, and what parts the two.
DELIVERY_STAMP = "yyyyMMdd'T'HHmmss.SSSSSSX"
STAMP_SEPARATOR = "__"
# Files written only to flush a stream's source clean-up, which is one batch late.
FLUSH_SUFFIX = ".flush"

# Files up to this size are opened once and read whole; larger ones are split between tasks.
WHOLE_FILE_BYTES = 16 << 20
# Compressed files, which only the text reader unpacks.
COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"
FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST = "spark.sql.files.openCostInBytes"


def raw_lines(reader, *columns: Column) -> DataFrame:
    """Select line text, file path and block start (and more) from a text reader's frame."""
    return reader.select(*columns, F.col("value").alias("line"),
                         F.col("_metadata.file_path").alias("_path"),
                         F.col("_metadata.file_block_start").alias("_block"),
                         F.col("_metadata.file_modification_time").alias("landed_at"))


def number_by_block(lines: DataFrame, describe: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``line_no`` (1-based, per file) to rows of ``raw_lines``.

    ``describe`` may add columns that follow from ``_path`` or leave out files; it
    sees one row per file block instead of every line.

    The input must be deterministic (a file scan): the id assignment is
    recomputed for the block counts and for the rows.
    """
    tagged = lines.withColumn("_id", F.monotonically_increasing_id())
    blocks = tagged.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row per file block, ordered within its file.
    before = Window.partitionBy("_path").orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if describe:
        offsets = describe(offsets)
    return (tagged.join(offsets, ["_path", "_block"])
            .withColumn("line_no", (F.col("_offset") + (F.col("_id") - F.col("_first")) + 1)
                        .cast("bigint"))
            .drop("_id", "_first", "_n", "_offset"))


def path_below(path: Column, root: str) -> Column:
    """The part of a file URI below ``root`` (an absolute path), else NULL."""
    prefix = root.rstrip("/") + "/"
    path_part = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.when(path_part.startswith(prefix), F.substring(path_part, len(prefix) + 1, 1 << 30))


def absolute_path(spark: SparkSession, path: str) -> str:
    """The absolute path part of ``path`` as the file system qualifies it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")


def read_lines(spark: SparkSession, root: str, skip_header: bool = True) -> DataFrame:
    """Every line of the files below ``root``: ``file_name, line_no, line, landed_at``.

    ``landed_at`` is when the file was last modified.

    ``file_name`` is the path below ``root``; lines split on ``\\n`` only.
    With ``skip_header`` each file's first line is dropped.
    """
    reader = (spark.read.format("text").option("recursiveFileLookup", "true")
              .option("lineSep", "\n").load(root))
    numbered = number_by_block(raw_lines(reader))
    out = numbered.select(path_below(F.col("_path"), absolute_path(spark, root)).alias("file_name"),
                          "line_no", "line", "landed_at")
    return out.where(F.col("line_no") > 1) if skip_header else out


def landed_files(reader, landing_dir: str) -> DataFrame:
    """Every file below ``landing_dir``, batch or stream: ``path`` and ``text``.

    ``text`` is NULL for the files that ``number_lines`` reads line by line.
    """
    files = reader.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", "true").load(landing_dir)
    plain = ~F.col("path").rlike(COMPRESSED)
    # The filters on the length keep Spark from opening large files here.
    whole = files.where(F.col("length") <= WHOLE_FILE_BYTES) \
        .select("path", F.when(plain, F.col("content").cast("string")).alias("text"))
    large = files.where(F.col("length") > WHOLE_FILE_BYTES).select("path", F.lit(None).cast("string").alias("text"))
    return whole.unionByName(large)


def _with_delivery(files: DataFrame, landing_dir: str) -> DataFrame:
    """Add ``file_name`` and ``_landed`` by ``path``; leave out files that are no deliveries."""
    base = F.substring_index("_rel", "/", -1)
    folder = F.expr("left(_rel, length(_rel) - length(substring_index(_rel, '/', -1)))")
    return (files.withColumn("_rel", path_below(F.col("path"), landing_dir))
            .withColumn("_base", base)
            .where(F.col("_base").contains(STAMP_SEPARATOR)
                   & ~F.col("_base").endswith(FLUSH_SUFFIX))
            .withColumn("_stamp", F.substring_index("_base", STAMP_SEPARATOR, 1))
            .withColumn("_name", F.expr(f"substr(_base, length(_stamp) + {len(STAMP_SEPARATOR) + 1})"))
            .withColumn("file_name", F.concat(folder, F.col("_name")))
            .withColumn("_landed", F.to_timestamp("_stamp", DELIVERY_STAMP))
            .drop("_rel", "_base", "_stamp", "_name"))


@contextmanager
def number_lines(files: DataFrame, landing_dir: str) -> Iterator[DataFrame]:
    """Turn rows of ``landed_files`` into ``(file_name, landed_at, line_no, line)``.

    A delivery of ``dir/name`` lies at ``<landing_dir>/dir/<stamp>__name`` (an
    absolute path), with its landing time in UTC as ``DELIVERY_STAMP``.

    Lines are split on ``\\n`` only, so a carriage return stays part of its line.
    The text of small files is kept until the ``with`` block ends.
    """
    spark = files.sparkSession
    columns = ["file_name", F.col("_landed").alias("landed_at"), "line_no", "line"]
    cached = files.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The paths of large and of compressed files only.
        large = [row.path for row in cached.where(F.col("text").isNull()).select("path").collect()]
        # A newline ends a line, so nothing follows the last one.
        ended = F.when(F.col("text").endswith("\n"), F.expr("left(text, length(text) - 1)")).otherwise(F.col("text"))
        lines = (_with_delivery(cached.where(F.col("text") != ""), landing_dir)
                 .select("file_name", "_landed", F.posexplode(F.split(ended, "\n")).alias("_pos", "line"))
                 .withColumn("line_no", (F.col("_pos") + 1).cast("bigint")).select(*columns))
        if large:
            # File URIs escape some characters; a plus sign is not one of them.
            path = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
            text = spark.read.option("lineSep", "\n").format("text") \
                .load([re.sub(r"([\\*?\[\]{}])", r"\\\1", name) for name in large])
            numbered = number_by_block(
                raw_lines(text).drop("landed_at"),
                lambda blocks: _with_delivery(blocks.withColumn("path", path), landing_dir).drop("path"))
            lines = lines.unionByName(numbered.select(*columns))
        yield lines
    finally:
        cached.unpersist()


def small_files(spark: SparkSession, **more: str) -> AbstractContextManager[None]:
    """Read many small files with few tasks, and list them with few.

    By default a task reads no more than 32 files, as Spark counts 4 MB for
    opening one.  ``more`` are further settings; all are put back at the end.
    """
    return settings(spark, {LISTING_TASKS: str(4 * spark.sparkContext.defaultParallelism),
                            OPEN_COST: "32768", **more})


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, inferring column types.

    Inferred 32-bit integers are widened to 64 bits, the integer width the
    loaded tables use.
    """
    df = spark.read.options(header="true", inferSchema="true", escape='"',
                            ignoreLeadingWhiteSpace="false",
                            ignoreTrailingWhiteSpace="false").csv(path)
    widened = StructType([StructField(f.name, LongType() if isinstance(f.dataType, IntegerType)
                                      else f.dataType, f.nullable) for f in df.schema.fields])
    return df.select(*[F.col(f.name).cast(f.dataType) for f in widened.fields])
