"""Export nested rows to XML files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from regmill.operators.skew import rebalance_by
from regmill.storage import Folder

ROWS_PER_FILE = 500_000

_PLAIN_DECIMAL_PLACES = 6


def write_xml(
    df: DataFrame,
    column: str,
    target: Folder,
    root_tag: str,
    row_tag: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Write the struct `column` of each row as a `row_tag` element, preserving field order.

    Nulls and empty arrays are omitted. `_VALUE` becomes the element text, and other fields with a
    leading underscore become attributes. `target` must not already exist.
    """
    # An ANSI cast formats small decimals in plain notation; the writer would use scientific notation.
    element = F.col(column).try_cast(_decimals_to_strings(df.schema[column].dataType))
    rebalanced_df = rebalance_by(
        df.select(*partition_by, element.alias(column)), partition_by
    )
    rebalanced_df.select(*partition_by, f"{column}.*").write.options(
        rootTag=root_tag,
        rowTag=row_tag,
        indent="",
        timeZone="UTC",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).partitionBy(*partition_by).format("xml").save(target.uri)


def _decimals_to_strings(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _decimals_to_strings(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_decimals_to_strings(data_type.elementType))
    is_high_scale = (
        isinstance(data_type, DecimalType) and data_type.scale > _PLAIN_DECIMAL_PLACES
    )
    return StringType() if is_high_scale else data_type
