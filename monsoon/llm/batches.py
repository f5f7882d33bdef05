"""Run a Python function over whole texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of column data that are turned into Python objects at once. One longer row is taken alone.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes, judged by its average row."""
    if batch.num_rows == 0:
        return
    step = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def map_rows(rows: DataFrame, make: Callable[[], Callable[..., dict]], schema: str | StructType) -> DataFrame:
    """Apply a function of column lists to every slice of ``rows``.

    ``make()`` runs once in each task and returns the function, so that tables and models are
    prepared there. The function takes the columns of ``rows`` as lists, in order, and returns
    a dict of equally long lists that fit ``schema``.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        out = to_arrow_schema(struct)
        for batch in batches:
            for part in slices(batch):
                columns = apply(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_pydict({f.name: columns[f.name] for f in out}, schema=out)

    return rows.mapInArrow(run, struct)


def add_columns(rows: DataFrame, column: str, make: Callable[[], Callable[[list], dict]], schema: str) -> DataFrame:
    """``rows`` with new columns made from one column; the others pass through unread.

    A column of ``rows`` with the name of a new one is replaced.
    """
    new = StructType.fromDDL(schema)
    rest = rows.drop(*new.names)
    struct = StructType([*rest.schema, *new])
    place = rest.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        out = to_arrow_schema(struct)
        for batch in batches:
            for part in slices(batch):
                made = apply(part.column(place).to_pylist())
                values = [pa.array(made[f.name], out.field(f.name).type) for f in new]
                yield pa.RecordBatch.from_arrays([*part.columns, *values], names=struct.names)

    return rest.mapInArrow(run, struct)
