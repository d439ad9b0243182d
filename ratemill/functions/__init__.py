"""Column expressions composed from built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName | float) -> Column:
    """Convert a value to a Column, treating a string as a column name and a number as a literal."""
    return col(value) if isinstance(value, str) else lit(value)
