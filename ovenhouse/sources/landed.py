"""Reading the landed raw sources.

Landed tables arrive as Parquet (one folder or file per source) or as header
CSV files.  Both are read with the declared schemas of :mod:`ovenhouse.schemas`;
nothing is inferred, so drift is caught before any write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ovenhouse.schemas import LANDED

# CSV options that keep every value exactly as written: outer spaces and tabs,
# empty strings (quoted "") apart from NULL (an unquoted empty field, which the
# parser already yields as NULL; the NUL character never occurs in text, so no
# written string is mistaken for NULL), microsecond stamps.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def landed_path(landing_dir: str, table: str) -> str:
    return f"{landing_dir.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """A landed Parquet source, projected to its declared columns.

    Raises ``ValueError`` when a declared column is missing or has another type.
    """
    df = spark.read.parquet(landed_path(landing_dir, table))
    expected = LANDED[table]
    found = {f.name: f.dataType for f in df.schema.fields}
    for field in expected.fields:
        if field.name not in found:
            raise ValueError(f"{table}: landed column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise ValueError(f"{table}: landed column {field.name} is {found[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    return df.select(*expected.fieldNames())


def read_landed_csv(spark: SparkSession, folder: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """A landed source from a folder of header CSV files, read with its declared schema.

    The header must name exactly the declared columns, in order; a file with a
    missing or extra column fails the read instead of shifting values.
    """
    return spark.read.options(**CSV_OPTIONS).schema(schema or LANDED[table]).csv(folder)
