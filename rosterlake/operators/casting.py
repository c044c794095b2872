"""Bulk renaming and casting of string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rosterlake.datasets import Field

# With at least this many columns of one numeric type, casting them as a single array is faster.
MIN_ARRAY_COLUMNS = 4


def convert_columns(
    df: DataFrame, fields: Sequence[Field], *passthrough: str
) -> DataFrame:
    """Cast and rename ``fields``, then append the ``passthrough`` columns unchanged.

    To retain a raw string alongside its cast value, list it in ``passthrough`` rather than as a
    second field. Each alias of an array's input would double the constraints the optimizer infers.
    """
    exprs = {field.name: field.conversion.sql(field.raw_name) for field in fields}
    array_exprs = []
    for conversion in dict.fromkeys(field.conversion for field in fields):
        group = [field for field in fields if field.conversion is conversion]
        if conversion.plain and len(group) >= MIN_ARRAY_COLUMNS:
            array_col = f"_{conversion.sql_type}_values"
            array_exprs.append(
                f"{conversion.array_sql([field.raw_name for field in group])} AS {array_col}"
            )
            exprs |= {
                field.name: f"get({array_col}, {index})"
                for index, field in enumerate(group)
            }
    if array_exprs:
        df = df.selectExpr("*", *array_exprs)
    return df.selectExpr(
        *(f"{expr} AS `{name}`" for name, expr in exprs.items()), *passthrough
    )
