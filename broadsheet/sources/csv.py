"""CSV I/O that round-trips losslessly and is compatible with other tools.

Quotes are doubled as in RFC 4180. Null is written as an empty field and an empty string as `""`.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from broadsheet.files import OUTPUT_OPTIONS, require_safe_overwrite
from broadsheet.sources.parquet import require_columns

# Without charToEscapeQuoteEscaping, a NUL character next to a quote is dropped.
_CSV_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_LINE_END = "\n"
# Unlike Hadoop's Zstandard codec, Parquet's needs no native library on the cluster.
_ZSTD_OPTIONS = {
    "compression": "org.apache.parquet.hadoop.codec.ZstandardCodec",
    "parquet.compression.codec.zstd.level": "6",
}


def _is_nested(field: StructField) -> bool:
    return not isinstance(field.dataType, AtomicType)


def write_csv(rows: DataFrame, path: str, compress: bool = False) -> DataFrame:
    """Overwrite the CSV directory at `path` with `rows`, and read the result back.

    Arrays and vectors are serialized as JSON. `compress` enables Zstandard compression.
    """
    require_safe_overwrite(rows, path, "csv")
    serialized = rows.withColumns(
        {
            field.name: F.to_json(F.struct(field.name))
            for field in rows.schema
            if _is_nested(field)
        }
    )
    serialized.write.options(
        **OUTPUT_OPTIONS, **(_ZSTD_OPTIONS if compress else {})
    ).csv(
        path,
        mode="overwrite",
        lineSep=_LINE_END,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`. A header mismatch or malformed value fails the job."""
    nested_fields = [field for field in schema if _is_nested(field)]
    csv_schema = StructType(
        [StructField(f.name, StringType()) if f in nested_fields else f for f in schema]
    )
    serialized = spark.read.csv(
        path,
        schema=csv_schema,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=True,
        lineSep=_LINE_END,
        # Spark reads empty fields and any string equal to nullValue as null. By default that
        # includes "", so use a random sentinel that won't appear in the data.
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )
    parsed_columns = {
        f.name: F.from_json(f.name, StructType([f]))[f.name] for f in nested_fields
    }
    return serialized.withColumns(parsed_columns)


def read_text_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the string columns in `schema` by name from CSV files, ignoring any extra columns.

    Types are not inferred, so a key such as 0012 keeps its leading zeros. Fields may span lines,
    so each file is read by a single task; split very large tables into multiple files.
    """
    df = spark.read.csv(
        path,
        enforceSchema=False,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )
    require_columns(df.schema, schema, path)
    return df.select(*schema.names)
