"""Python UDF helpers for text processing that has no built-in Spark equivalent."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def apply_text_udf(
    function: Callable[..., Any], return_type: str, *columns: Column | str
) -> Column:
    """Apply `function` to each row of `columns` as an Arrow UDF with the DDL type `return_type`.

    Rows are transferred in Arrow batches and converted to Python objects one at a time. `function`
    should return structs as tuples or dicts, and arrays as lists or NumPy arrays.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(*batches: pa.Array) -> pa.Array:
        values = [
            function(*(scalar.as_py() for scalar in row)) for row in zip(*batches)
        ]
        return pa.array(values, arrow_type)

    # Mark the UDF nondeterministic, or Spark duplicates the call in every filter on its result.
    return apply.asNondeterministic()(*columns)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its code. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, model: object) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple[Callable[[bytes], object], tuple[bytes]]:
        return pickle.loads, (self._pickled,)
