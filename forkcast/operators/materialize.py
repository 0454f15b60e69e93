"""Compute a DataFrame once, keep it in the shared folder, and know how large it is."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import Thread
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from forkcast.session import new_scratch_path, get_shared_folder

_REPORT_WAIT_SECONDS = 10
_SLOT_BYTES = 8
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType)


@dataclass(frozen=True)
class TableSize:
    """The measured rows of a table, and the uncompressed bytes of each of its columns."""

    rows: int
    columns: Mapping[str, int]

    @property
    def bytes(self) -> int:
        """The bytes of all columns."""
        return sum(self.columns.values())


# The frames that count as materialized: durable, cheap to read again, and of known size.
_sizes: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()


def materialize(frame: DataFrame, as_table: bool = False) -> DataFrame:
    """The same rows without their lineage, safe from the loss of any executor.

    Rows and bytes are counted in the same pass. A materialized frame is returned as it is.

    Args:
        frame: The rows to keep.
        as_table: Write Parquet instead of a checkpoint. A checkpoint inherits the planner's size
            estimate, whose digits multiply in a loop that joins a result with itself.
    """
    if frame in _sizes:
        return frame
    if as_table:
        return write_table(frame, new_scratch_path(frame.sparkSession, "table"))
    get_shared_folder(frame.sparkSession)
    return _store_and_measure(frame, lambda rows: rows.checkpoint())


def write_table(frame: DataFrame, folder: str) -> DataFrame:
    """Write Parquet to a new folder, and return the written rows as a materialized frame."""

    def write(rows: DataFrame) -> DataFrame:
        rows.write.parquet(folder)
        return frame.sparkSession.read.schema(frame.schema).parquet(folder)

    return _store_and_measure(frame, write)


def get_table_size(frame: DataFrame) -> TableSize:
    """The size of a materialized frame. No job runs."""
    if frame not in _sizes:
        raise ValueError("Only a materialized DataFrame has a measured size.")
    return _sizes[frame]


def project(frame: DataFrame, *expressions: str) -> DataFrame:
    """Like ``selectExpr``, but the result is still materialized if its size follows for certain.

    It does if each column is a plain or renamed column of a materialized frame, or has fixed width.
    """
    result = frame.selectExpr(*expressions)
    if frame not in _sizes or len(result.schema) != len(expressions):
        return result
    size, columns = _sizes[frame], {}
    for expression, field in zip(expressions, result.schema):
        source = expression.removesuffix(f" AS {field.name}")
        if source not in size.columns and not isinstance(field.dataType, _FIXED_WIDTH):
            return result
        columns[field.name] = size.columns.get(source, _SLOT_BYTES * size.rows)
    return with_size(result, TableSize(size.rows, columns))


def with_size(stored: DataFrame, size: TableSize) -> DataFrame:
    """Mark a plain read of stored rows, measured when they were written, as materialized."""
    _sizes[stored] = size
    return stored


def _store_and_measure(
    frame: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Store the frame with ``keep``, counting rows and bytes as they pass."""
    sums = (
        f"sum({_byte_size_sql(_quote_identifier(field.name), field.dataType)})"
        for field in frame.schema
    )
    totals = expr(f"to_json(array(count(*), {', '.join(sums)})) AS totals")
    counters = Observation()
    kept = keep(frame.observe(counters, totals))
    counted = (
        _get_observed_metrics(counters).get("totals") or kept.agg(totals).first().totals
    )
    rows, *columns = (total or 0 for total in json.loads(counted))
    return with_size(kept, TableSize(rows, dict(zip(frame.columns, columns))))


def _get_observed_metrics(counters: Observation) -> dict:
    """The observed values, or none: they come over a listener bus that drops events when busy."""
    values = {}
    waiting = Thread(target=lambda: values.update(counters.get), daemon=True)
    waiting.start()
    waiting.join(_REPORT_WAIT_SECONDS)
    return values


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _byte_size_sql(value: str, kind: DataType) -> str:
    """SQL for the bytes that a value takes in a row: a slot plus any variable part."""
    if isinstance(kind, _FIXED_WIDTH):
        return f"{_SLOT_BYTES}L"
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, _FIXED_WIDTH):
        variable = f"{_SLOT_BYTES} * array_size({value})"
    elif isinstance(kind, ArrayType):
        variable = f"aggregate({value}, 0L, (n, item) -> n + {_byte_size_sql('item', kind.elementType)})"
    elif isinstance(kind, MapType):
        keys = _byte_size_sql(f"map_keys({value})", ArrayType(kind.keyType))
        variable = f"{keys} + {_byte_size_sql(f'map_values({value})', ArrayType(kind.valueType))}"
    elif isinstance(kind, StructType):
        variable = " + ".join(
            _byte_size_sql(f"{value}.{_quote_identifier(f.name)}", f.dataType)
            for f in kind
        )
    elif isinstance(kind, (StringType, BinaryType)):
        variable = f"octet_length({value})"
    else:
        variable = f"octet_length(string({value}))"
    return f"{_SLOT_BYTES}L + coalesce({variable}, 0)"
