"""Apply a user-defined Python function to each sorted group with bounded memory."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runledger.functions.columns import as_struct
from runledger.functions.times import as_date

RowFunction = Callable[..., Iterable[tuple]]

_BATCH_ROWS = 10_000
_BATCH_BYTES = 32 << 20


def map_rows(
    df: DataFrame,
    func: RowFunction,
    schema: str | StructType,
    bytes_of: Callable[[tuple], int] | None = None,
) -> DataFrame:
    """Call `func` once per partition with an iterator of named tuples; it must yield tuples matching `schema`.

    Rows are transferred between Spark and Python as Arrow batches, one at a time in each direction. For large
    results, pass `bytes_of` to measure each result so that a batch is flushed when it reaches the byte limit.
    """
    schema = as_struct(schema).toNullable()
    arrow_schema = to_arrow_schema(schema)
    column_names = df.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_type = namedtuple("Row", column_names, rename=True)
        rows = (
            row
            for batch in batches
            for row in map(row_type, *map(_to_python_list, batch.columns))
        )
        return _as_batches(iter(func(rows)), arrow_schema, bytes_of)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    func: RowFunction,
    schema: str | StructType,
    args: Sequence[object] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Call `func(rows, *args)` once per group and prepend the group key to each tuple it yields.

    `rows` iterates over the whole group sorted by `order`, as named tuples of `by` and `columns` (default: all).
    Spark does the sorting and can spill to disk, and the group is streamed, so it need not fit in memory.
    """
    value_cols = [name for name in columns or df.columns if name not in by]
    get_key = itemgetter(slice(len(by)))

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, get_key):
            for result in func(group, *args):
                yield (*key, *result)

    sorted_df = (
        df.repartition(*by).sortWithinPartitions(*by, *order).select(*by, *value_cols)
    )
    return map_rows(
        sorted_df,
        process_partition,
        StructType([*df.select(*by).schema, *as_struct(schema)]),
    )


def map_group_batches(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    func: RowFunction,
    schema: str | StructType,
    args: Sequence[object] = (),
) -> DataFrame:
    """Vectorised `map_groups`: `func` receives each whole group, sorted, as an iterator of Arrow batches."""
    schema = StructType([*df.select(*by).schema, *as_struct(schema)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            group_ends = {
                end
                for name in by
                for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
            }
            for start, end in pairwise([0, *sorted(group_ends)]):
                yield tuple(batch[name][start].as_py() for name in by), batch.slice(
                    start, end - start
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = (
            (key, map(itemgetter(1), group))
            for key, group in groupby(split_by_key(batches), itemgetter(0))
        )
        results = (
            (*key, *result) for key, group in groups for result in func(group, *args)
        )
        return _as_batches(results, arrow_schema)

    return (
        df.repartition(*by)
        .sortWithinPartitions(*by, *order)
        .mapInArrow(process_partition, schema)
    )


def per_day_job(
    df: DataFrame,
    timestamp_col: str,
    by: Sequence[str],
    func: RowFunction,
    schema: str | StructType,
    args: Sequence[str] = (),
    tie_breakers: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply `func` to the time-ordered rows of each date `ds` and group, in one job instead of one per date."""
    dated_df = df.where(F.col(timestamp_col).isNotNull()).withColumn(
        "ds", as_date(timestamp_col)
    )
    return map_groups(
        dated_df,
        ["ds", *by],
        [timestamp_col, *tie_breakers],
        func,
        schema,
        args,
        columns,
    )


def _as_batches(
    results: Iterator[tuple],
    schema: pa.Schema,
    bytes_of: Callable[[tuple], int] | None = None,
) -> Iterator[pa.RecordBatch]:
    while chunk := list(
        islice(
            _take_until_byte_limit(results, bytes_of) if bytes_of else results,
            _BATCH_ROWS,
        )
    ):
        yield pa.record_batch(
            [list(values) for values in zip(*chunk, strict=True)], schema=schema
        )


def _to_python_list(column: pa.Array) -> list:
    """Equivalent to `to_pylist`, but uses NumPy's much faster conversion for the types it preserves."""
    is_numpy_safe = any(
        is_type(column.type)
        for is_type in (pa.types.is_string, pa.types.is_decimal, pa.types.is_date)
    )
    if is_numpy_safe or (pa.types.is_integer(column.type) and not column.null_count):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _take_until_byte_limit(
    results: Iterator[tuple], bytes_of: Callable[[tuple], int]
) -> Iterator[tuple]:
    total_bytes = 0
    for result in results:
        yield result
        total_bytes += bytes_of(result)
        if total_bytes >= _BATCH_BYTES:
            return
