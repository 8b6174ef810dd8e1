"""Pass input columns through an operator without colliding with its internal column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct, with fields named by index since names may repeat."""
    fields = [StructField(f"_{i}", field.dataType) for i, field in enumerate(df.schema)]
    return F.struct("*").cast(StructType(fields)).alias("row")


def get_packed_column(df: DataFrame, name: str) -> Column:
    """Return column ``name`` of ``df`` from the packed ``row`` struct."""
    return F.col(
        f"row._{[column.lower() for column in df.columns].index(name.lower())}"
    )


def unpack_row(df: DataFrame, updates: dict[str, Column]) -> list[Column]:
    """Unpack the columns of ``df``. ``updates`` replace same-named columns or are appended."""
    pending = {name.lower(): value.alias(name) for name, value in updates.items()}
    columns = [
        pending.pop(name.lower(), F.col(f"row._{i}").alias(name))
        for i, name in enumerate(df.columns)
    ]
    return [*columns, *pending.values()]
