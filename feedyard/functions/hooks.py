"""Hooks for user Python in the clean, split and filter stages of word counts.

The built-in stages are native expressions; these wrap a user's own function
so that it runs on the executors over Arrow batches.  Values arrive as plain
Python objects: a null is None and a whole number stays one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type


def map_column(fn: Callable, return_type: T.DataType = T.StringType(),
               nulls: bool = False) -> Callable[[Column], Column]:
    """Column function applying ``fn`` to each value.  A null stays null; with
    ``nulls`` the function gets it too, as None."""
    kind = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def mapped(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None and not nulls else fn(v)
                         for v in values.to_pylist()], kind)
    return mapped


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: str) -> DataFrame:
    """Expand each row into the zero or more rows ``fn`` yields; only the
    function's output is kept."""
    fields = to_arrow_schema(T.StructType.fromDDL(schema))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [rec for row in batch.to_pylist() for rec in fn(row)]
            columns = zip(*out) if out else [[]] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)
    return df.mapInArrow(expand, schema)


def filter_with_resource(load: Callable[[], object],
                         keep: Callable[[object, object], bool]) -> Callable[[Column], Column]:
    """Boolean column function whose resource is loaded once per task.

    ``load()`` runs once per task (not per row); ``keep(resource, value)``
    decides each row.
    """
    @F.arrow_udf(T.BooleanType())
    def predicate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        resource = load()
        for values in batches:
            yield pa.array([bool(keep(resource, v)) for v in values.to_pylist()], pa.bool_())
    return predicate


def table_function(fn: Callable[..., Iterable[tuple]], schema: str):
    """A function for SQL's ``LATERAL`` that gives the zero or more rows ``fn`` makes of its
    arguments; register it with ``spark.udtf.register``."""
    class Rows:
        def eval(self, *values):
            yield from fn(*values)
    return F.udtf(Rows, returnType=schema)
