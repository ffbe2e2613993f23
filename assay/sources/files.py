"""File readers: CSV, JSON, Parquet, Avro, text and raw lines with line numbers.

All readers take a path or a list of paths (local, HDFS or any object-store URI)
and return lazy DataFrames, so filters and column selections downstream reach the
scan. Explicit schemas are preferred over inference, which costs an extra pass.
"""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.operators.landing import json_object_valid
from assay.operators.shaping import flatten_nested
from assay.session import fresh_dir
from assay.sources.json_arrays import read_json_array

# Class name of Spark's Avro file format, for builds where the short name is not registered.
AVRO_FORMAT_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"
# First lines of files that are read at the same time.
HEADER_READERS = 32
COMPRESSED = r"(?i)\.(gz|bz2|zst|lz4|snappy|deflate)$"


def as_list(paths: str | Sequence[str]) -> list[str]:
    """One path or many, as a list (a single path is a valid list)."""
    return [paths] if isinstance(paths, str) else list(paths)


def yes(value: object) -> bool:
    """Config flags given as y/n, yes/no, true/false or booleans."""
    return str(value).strip().lower() in {"y", "yes", "true", "1"}


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | str | None = None,
             header: bool = True, sep: str = ",", infer_schema: bool = False,
             bind_by_header: bool = False, multiline: bool = False,
             options: dict[str, str] | None = None) -> DataFrame:
    """Delimited text with double-quote quoting (``""`` is a quote inside quotes).

    With ``schema`` columns bind by position unless ``bind_by_header`` is set, in
    which case every file's header must name the schema's columns or the read
    fails. Without a schema, types are inferred (an extra pass) or all strings.
    Empty fields read as NULL; spaces are kept.
    """
    reader = (spark.read.option("header", header).option("sep", sep).option("quote", '"')
              .option("escape", '"').option("multiLine", multiline).option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", not bind_by_header)
    else:
        reader = reader.option("inferSchema", infer_schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.csv(as_list(paths))


def read_json(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | str | None = None,
              multiline: bool = False, flatten: bool = True, split_arrays: bool = False) -> DataFrame:
    """JSON Lines (or whole-file JSON with ``multiline``), flattened by default.

    With ``schema`` fields bind by name and absent fields are NULL. A whole file is read by
    one task; with ``schema`` and ``split_arrays`` large arrays of objects are read by several.
    """
    if split_arrays:
        if schema is None:
            raise ValueError("split_arrays needs a schema")
        df = read_json_array(spark, paths, schema)
        return flatten_nested(df) if flatten else df
    reader = spark.read.option("multiLine", multiline).option("allowSingleQuotes", False)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(as_list(paths))
    return flatten_nested(df) if flatten else df


def read_json_lines_strict(spark: SparkSession, paths: str | Sequence[str],
                           corrupt_column: str = "_corrupt_record",
                           hint: T.StructType | str | None = None) -> DataFrame:
    """JSON Lines with an inferred schema, keeping every invalid line as raw text.

    A non-empty line that is exactly one RFC 8259 object fills the columns named by
    its keys; any other line (single quotes, cut-off text, trailing garbage, not an
    object) gives NULL columns and its text in ``corrupt_column``. The schema is
    inferred by Spark's JSON reader in one pass; lines are then parsed JVM-side.
    ``hint`` names columns the files are expected to carry: they are kept, with the
    hint's types, even when no line names them (for example when no file has landed).
    """
    files = as_list(paths)
    inferred = (spark.read.option("allowSingleQuotes", False).option("allowNonNumericNumbers", False)
                .option("columnNameOfCorruptRecord", corrupt_column).json(files).schema)
    found = {f.name: f for f in inferred.fields if f.name != corrupt_column}
    if hint is not None:
        hinted = T.StructType.fromDDL(hint) if isinstance(hint, str) else hint
        for f in hinted.fields:
            found.setdefault(f.name, f)
    fields = sorted(found.values(), key=lambda f: f.name)
    schema = T.StructType(fields)
    lines = spark.read.text(files).where(F.col("value") != F.lit(""))
    valid = json_object_valid(F.col("value"))
    parsed = F.from_json(F.col("value"), schema, {"allowSingleQuotes": "false",
                                                  "allowNonNumericNumbers": "false"})
    return lines.select(
        F.when(~valid, F.col("value")).alias(corrupt_column),
        *[F.when(valid, parsed[f.name]).alias(f.name) for f in fields])


def read_parquet(spark: SparkSession, paths: str | Sequence[str],
                 schema: T.StructType | str | None = None) -> DataFrame:
    """Parquet files as they are; a list of paths reads them as one dataset."""
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(as_list(paths))


def read_avro(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Avro container files with the schema they carry."""
    try:
        return spark.read.format("avro").load(as_list(paths))
    except Exception as short_name_error:
        if "avro" not in str(short_name_error).lower():
            raise
        return spark.read.format(AVRO_FORMAT_CLASS).load(as_list(paths))


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Avro container files (short format name, else the format class)."""
    try:
        df.write.mode(mode).format("avro").save(path)
    except Exception as short_name_error:
        if "avro" not in str(short_name_error).lower():
            raise
        df.write.mode(mode).format(AVRO_FORMAT_CLASS).save(path)


def read_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line, column ``value``; splittable, so large files read in parallel."""
    return spark.read.text(as_list(paths))


def read_text_exact(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line, column ``value``, keeping every byte of the line (see :func:`read_lines`)."""
    return read_lines(spark, paths).select(F.col("line").alias("value"))


def with_source_file(df: DataFrame, base: str | None = None, column: str = "file_name") -> DataFrame:
    """Add the file each row came from, relative to ``base`` when given."""
    path = F.col("_metadata.file_path")
    if base is not None:
        path = _relative_to(path, base)
    return df.select(path.alias(column), *[F.col(f"`{c}`") for c in df.columns])


def read_lines(spark: SparkSession, paths: str | Sequence[str], base: str | None = None) -> DataFrame:
    """Raw lines with their file and 1-based line number: ``file_name``, ``line_no``, ``line``.

    Large files are read by several tasks. Their lines are stored once in the work folder,
    each with its place in its block of the file; its number is that place plus the lines of
    the blocks before. Only
    a line feed ends a line, and one at the end of a file starts no further line. A byte
    order mark, which the line reader drops, is put back where a file is three bytes longer
    than its lines; compressed files lose theirs. ``file_name`` is the path relative to
    ``base`` when given. A path listed twice is read twice; an empty file has no lines.
    """
    listed, lines = Counter(as_list(paths)), None
    while listed:
        once = _numbered_lines(spark, sorted(listed))
        lines = once if lines is None else lines.unionByName(once)
        listed -= Counter(list(listed))
    if lines is None:
        raise ValueError("no path to read")
    name = _relative_to(F.col("_path"), base) if base is not None else F.col("_path")
    return lines.select(name.alias("file_name"), "line_no", "line")


def _numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    # Stored, because another scan could cut the files at other places.
    folder = fresh_dir(spark, "lines")
    (spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_size").alias("_size"), F.monotonically_increasing_id().alias("_id"), "value")
     .write.parquet(f"{folder}/raw"))
    raw = spark.read.schema("_path STRING, _block BIGINT, _size BIGINT, _id BIGINT, value STRING").parquet(f"{folder}/raw")
    blocks = raw.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"), F.count("*").alias("_n"),
                                                F.max("_size").alias("_size"), F.sum(F.octet_length("value") + 1).alias("_bytes"))
    twice = F.raise_error(F.concat(F.lit("listed both by itself and with its folder: "), "_path")).cast("bigint")
    file = Window.partitionBy("_path")
    earlier = file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    unread = F.col("_size") - F.sum("_bytes").over(file)  # one less without a line feed at the end
    compressed = F.col("_path").rlike(COMPRESSED)
    # Stored too, so that Spark knows their size when it joins them with the lines.
    blocks.select("_path", "_block",
                  F.when((F.col("_last") - F.col("_first") >= F.col("_n")) | (unread < -1) & ~compressed, twice)
                  .otherwise(F.col("_first")).alias("_first"),
                  F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                  (unread.isin(2, 3) & ~compressed).alias("_marked")).write.parquet(f"{folder}/blocks")
    number = F.col("_before") + F.col("_id") - F.col("_first") + 1
    line = F.when(F.col("_marked") & (number == 1), F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value"))
    return (raw.drop("_size").join(spark.read.parquet(f"{folder}/blocks"), ["_path", "_block"])
            .select("_path", number.cast("int").alias("line_no"), line.alias("line")))


def path_part(uri: str) -> str:
    """The path of a URI or plain path: ``hdfs://nn:8020/a/b`` and ``file:/a/b`` give ``/a/b``."""
    if "://" in uri:
        rest = uri.split("://", 1)[1]
        return "/" + rest.split("/", 1)[1] if "/" in rest else "/"
    if uri.startswith("file:"):
        return "/" + uri[len("file:"):].lstrip("/")
    return uri


def _relative_to(path: Column, base: str) -> Column:
    """A file path column relative to folder ``base`` (unchanged when outside it)."""
    root = path_part(base).rstrip("/") + "/"
    at = F.instr(path, root)
    return F.when(at > 0, F.substring(path, at + F.lit(len(root)), F.lit(1 << 30))).otherwise(path)


def _first_line(spark: SparkSession, path: str) -> str:
    """A file's first line, read on its own; compressed files are unpacked."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return (reader.readLine() or "").removeprefix("\ufeff")
    finally:
        reader.close()


def _files_at(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str]]:
    """The files of each path, which may be a file, a folder or a pattern; all are listed at once."""
    reader = spark.read.option("recursiveFileLookup", "true")
    files = {path_part(unquote(f)): f for f in reader.text(sorted(set(paths))).inputFiles()} if paths else {}
    single = {p: [files[path_part(p)]] for p in set(paths) if path_part(p) in files}
    return {p: single.get(p) or reader.text(p).inputFiles() for p in set(paths)}


def read_csv_by_header(spark: SparkSession, paths: Sequence[str], schema: T.StructType | str, sep: str = ",",
                       options: dict[str, str] | None = None) -> DataFrame:
    """CSV files whose headers name the columns of ``schema`` in any order, as one dataset.

    Only the first lines are looked at beforehand. Files with the same header are read
    together, so there are as many reads as there are orders of columns. A file that lacks a
    column, has another one or repeats one fails the read. A path listed twice is read twice.
    """
    wanted = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    found = _files_at(spark, paths)
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        names = sorted({f for files in found.values() for f in files})
        headers = dict(zip(names, pool.map(lambda f: next(csv.reader([_first_line(spark, f)], delimiter=sep), []), names)))
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        for file in found[path]:
            groups.setdefault(tuple(headers[file]), []).append(file)
    for header, files in groups.items():
        if sorted(header) != sorted(wanted.names):
            missing, more = sorted(set(wanted.names) - set(header)), sorted(set(header) - set(wanted.names))
            raise ValueError(f"header of {files[0]}: missing columns {missing}, unexpected columns {more}")
    whole = None
    for header, files in groups.items() or [(tuple(wanted.names), [])]:
        ordered = T.StructType([wanted[name] for name in header])
        part = (read_csv(spark, files, schema=ordered, sep=sep, bind_by_header=True, options=options) if files
                else spark.createDataFrame([], ordered)).select(*[F.col(f"`{n}`") for n in wanted.names])
        whole = part if whole is None else whole.unionByName(part)
    return whole


def read_multi_path(spark: SparkSession, base: str, relative_paths: Sequence[str], fmt: str,
                    schema: T.StructType | str | None = None, **options: object) -> DataFrame:
    """Files listed relative to one base location read as one dataset.

    A path listed twice is read twice (its rows appear twice). Absolute URIs are
    used as given. CSV files bind by header name when a schema is given.
    """
    full = [p if "://" in p or p.startswith("/") else f"{base.rstrip('/')}/{p}" for p in relative_paths]
    if fmt == "csv" and schema is not None:
        return read_csv_by_header(spark, full, schema, **options)
    if fmt == "csv":
        return read_csv(spark, full, **options)
    if fmt == "json":
        return read_json(spark, full, schema=schema, **options)
    if fmt == "parquet":
        return read_parquet(spark, full, schema=schema)
    if fmt == "avro":
        return read_avro(spark, full)
    if fmt == "text":
        return read_text(spark, full)
    raise ValueError(f"unsupported file type {fmt!r}")
