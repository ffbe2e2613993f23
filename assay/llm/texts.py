"""Helpers shared by the text operators: running a function over Arrow text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Text bytes worked on at a time inside a task; longer texts are worked on alone.
SLICE_BYTES = 1 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def fresh_name(taken: list[str], wanted: str) -> str:
    """``wanted``, with underscores appended until no column has that name."""
    lower = {name.lower() for name in taken}
    while wanted.lower() in lower:
        wanted += "_"
    return wanted


def text_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text, NULL as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes together."""
    import pyarrow.compute as pc
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(docs: DataFrame, text: str, keep: list[str], fields: T.StructType,
              prepare: Callable[[], Callable[[pa.Array], list]], into: str | None = None) -> DataFrame:
    """Compute ``fields`` from each row's text, without moving rows between tasks.

    ``prepare`` runs once per task and returns the function from an Arrow text array
    to one sequence per field. The result has the ``keep`` columns followed by the
    fields, or by one struct column ``into`` that holds them.
    """
    column = fresh_name(keep, into or "computed")
    picked = docs.select(*[F.col(f"`{name}`") for name in keep],
                         F.col(f"`{text}`").cast("string").alias(fresh_name(keep, "text_to_read")))
    schema = T.StructType([*picked.schema.fields[:-1], T.StructField(column, fields)])
    kinds = [to_arrow_type(f.dataType) for f in fields]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, batch.num_columns - 1):
                made = [x if isinstance(x, pa.Array) else pa.array(x, kind)
                        for x, kind in zip(compute(part.column(part.num_columns - 1)), kinds)]
                struct = pa.StructArray.from_arrays(made, names=fields.names)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], struct], names=names)

    out = picked.mapInArrow(run, schema)
    if into:
        return out
    return out.select(*[F.col(f"`{name}`") for name in keep], f"{column}.*")
