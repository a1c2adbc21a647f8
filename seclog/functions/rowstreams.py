"""Rows in and out of the Arrow batches that ``mapInArrow`` hands over.

Both directions are lazy, so a task that reads sorted rows one by one holds no
more than a batch, however many rows share a key.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def write_rows(rows: Iterable[tuple], schema: StructType, size: int = 1_000) -> Iterator[pa.RecordBatch]:
    arrow = to_arrow_schema(schema)

    def batch(held: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(values, field.type) for values, field in zip(zip(*held), arrow)]
        return pa.RecordBatch.from_arrays(columns, schema=arrow)

    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch(held)
            held = []
    if held:
        yield batch(held)
