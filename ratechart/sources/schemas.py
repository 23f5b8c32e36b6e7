"""The required schema of each table. Extra input columns are ignored."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ratechart.columns import MEASURE_COLUMNS, SERIES_KEY, VALUE_TYPE

_TEXT = StringType()
_DATE = DateType()
_MOMENT = TimestampNTZType()
_VALUE = "measure_value"


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_FEED_TYPES = {
    "org_type": _TEXT,
    "org_code": _TEXT,
    "measure": _TEXT,
    "measure_value": VALUE_TYPE,
    "snapshot_date": _DATE,
}
_HIERARCHY_TYPES = {
    "leaf_code": _TEXT,
    "leaf_name": _TEXT,
    "mid_code": _TEXT,
    "mid_name": _TEXT,
    "top_code": _TEXT,
    "top_name": _TEXT,
    "org_kind": _TEXT,
}

# The dashboard needs only FEED and HIERARCHY. Historical jobs need the extended schemas.
FEED = _schema(**_FEED_TYPES)
TIMED_FEED = _schema(**_FEED_TYPES, loaded_at=_MOMENT)
HIERARCHY = _schema(**_HIERARCHY_TYPES, effective_to=_DATE)
HIERARCHY_VERSIONS = _schema(
    **_HIERARCHY_TYPES, effective_from=_DATE, effective_to=_DATE
)

CROSSWALK = _schema(source_code=_TEXT, current_code=_TEXT)
SUCCESSIONS = _schema(
    predecessor_code=_TEXT,
    successor_code=_TEXT,
    effective_date=_DATE,
    split_share=DecimalType(7, 4),
)
CORRECTIONS = _schema(
    correction_id=LongType(), issued_at=_MOMENT, change_type=_TEXT, **_FEED_TYPES
)
CHART_BREAKS = _schema(org_code=_TEXT, break_date=_DATE)

# The raw lines of submitted files, and the two tables they are loaded into.
_LINE_TYPES = {"file_id": LongType(), "line_no": LongType()}
FILE_LINES = _schema(**_LINE_TYPES, file_name=_TEXT, line_text=_TEXT)
ACCEPTED_LINES = _schema(**_FEED_TYPES, **_LINE_TYPES)
REJECTED_LINES = _schema(**_LINE_TYPES, file_name=_TEXT, line_text=_TEXT, status=_TEXT)

# Dashboard state persisted between updates: cells, source-to-series mappings and running sums.
_SERIES_TYPES = dict.fromkeys(SERIES_KEY, _TEXT)
CELLS = _schema(
    **_FEED_TYPES, issued_at=_MOMENT, correction_id=LongType(), deleted=BooleanType()
)
SERIES_LINKS = _schema(source_key=_TEXT, **_SERIES_TYPES, copies=LongType())
RUNNING_SUMS = _schema(
    **_SERIES_TYPES,
    snapshot_date=_DATE,
    **dict.fromkeys(MEASURE_COLUMNS, DecimalType(38, VALUE_TYPE.scale)),
    **dict.fromkeys(("denominators", "numerators", "reports"), LongType()),
)

ORDERS = _schema(o_custkey=LongType(), o_orderstatus=_TEXT, o_orderdate=_DATE)
CUSTOMER = _schema(c_custkey=LongType(), c_nationkey=IntegerType(), c_mktsegment=_TEXT)
NATION = _schema(n_nationkey=IntegerType(), n_name=_TEXT, n_regionkey=IntegerType())
REGION = _schema(r_regionkey=IntegerType(), r_name=_TEXT)


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select and cast columns to match `schema`, or raise a SchemaError listing every mismatch.

    Passing a schema to Spark's reader does not validate it: missing columns are filled with nulls.

    measure_value may also be floating-point, in which case NaN and infinity become null. For FEED
    it keeps its exact value as a double. For schemas whose loads are ordered by time, it is rounded
    to the declared decimal type, which that ordering relies on.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    if _VALUE in schema.names and isinstance(
        actual_types.get(_VALUE), FloatType | DoubleType
    ):
        if schema == FEED:
            schema = _schema(**_FEED_TYPES | {_VALUE: DoubleType()})
        actual_types[_VALUE] = schema[_VALUE].dataType
        finite_value = F.when(F.abs(_VALUE) < math.inf, F.col(_VALUE).cast("double"))
        df = df.withColumn(_VALUE, finite_value.cast(actual_types[_VALUE]))
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.to(schema)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if actual == expected or isinstance(actual, NullType):
        return True
    if isinstance(actual, IntegralType):
        return isinstance(expected, IntegralType | DecimalType)
    if isinstance(actual, DecimalType):
        return isinstance(expected, DecimalType) and actual.scale <= expected.scale
    temporal_types = DateType | TimestampType | TimestampNTZType
    return isinstance(actual, temporal_types) and isinstance(expected, temporal_types)
