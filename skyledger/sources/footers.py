"""Read per-file schemas from a table's Parquet footers on the executors.

Spark's own reader merges the file schemas, which hides columns that are missing or out of order
in only some of the files.
"""

import json
import sys
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.errors import PySparkTypeError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import NullType, StructField, StructType

from skyledger.sources import files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_COLUMNS = ("path", "modificationTime", "length", "content")


def read_file_schemas(
    spark: SparkSession, location: str, limit: int = 10
) -> dict[str, StructType]:
    """Return up to ``limit`` distinct schemas, with partition columns, keyed by a sample file path.

    If pyarrow can access the file system, only the footers are read. Otherwise Spark has to read
    each file in full.
    """
    if files.exists(spark, location) and not files.has_data(spark, location):
        return {}

    @F.arrow_udf("string")
    def read_schema_udf(sources: pa.Array) -> pa.Array:
        return pa.array(
            (_read_footer_schema(source.as_py()).json() for source in sources),
            pa.string(),
        )

    files_df = spark.read.load(location, "binaryFile")
    partition_fields = files_df.drop(*_LISTING_COLUMNS).schema.fields
    source_column = (
        "path"
        if _is_arrow_accessible(files.qualify_path(spark, location))
        else "content"
    )
    samples = (
        files_df.groupBy(read_schema_udf(source_column)).agg(F.min("path")).take(limit)
    )
    schemas_by_path = {
        path: StructType.fromJson(json.loads(schema_json))
        for schema_json, path in samples
    }
    return {
        path: StructType(
            [
                *file_schema,
                *(
                    field
                    for field in partition_fields
                    if field.name not in file_schema.names
                ),
            ]
        )
        for path, file_schema in schemas_by_path.items()
    }


def get_arrow_fs_and_path(location: str) -> tuple[FileSystem, str]:
    """Return the pyarrow file system and path for a Hadoop-style URI."""
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _is_arrow_accessible(location: str) -> bool:
    try:
        fs, path = get_arrow_fs_and_path(location)
        return fs.get_file_info(path).type != FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def _read_footer_schema(source: str | bytes) -> StructType:
    if isinstance(source, bytes):
        return StructType(
            list(map(_to_spark_field, pq.read_schema(pa.BufferReader(source))))
        )
    fs, path = get_arrow_fs_and_path(source)
    return StructType(list(map(_to_spark_field, pq.read_schema(path, filesystem=fs))))


def _to_spark_field(stored: pa.Field) -> StructField:
    """Convert an Arrow field to a Spark field, using ``NullType`` for unsupported types.

    The result is always nullable, matching how Spark reads Parquet columns.
    """
    try:
        return StructField(stored.name, from_arrow_type(stored.type))
    except PySparkTypeError:
        return StructField(stored.name, NullType())
