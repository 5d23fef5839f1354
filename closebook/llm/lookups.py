"""Small lookup tables computed on the driver, such as quotas and layouts, for joining to a corpus."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_lookup_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a bounded number of rows, embedded in the query plan as a local relation.

    Uses Arrow because Spark would unpickle a plain list in a separate job on every use, which requires a second pool
    of Python workers on each executor.
    """
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)
