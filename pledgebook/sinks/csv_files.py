"""Read and write UTF-8 CSV with lossless round trips.

Fields are quoted according to RFC 4180. Nulls are written as unquoted empty fields and empty strings as `""`, so
they stay distinct without a null sentinel, and spreadsheets display both as empty cells.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LINE_END = "\n"

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write `df` to a new folder of CSV part files, whose names sort in row order."""
    df.write.options(**_CSV_OPTIONS, header=header, lineSep=LINE_END).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    line_end: str | None = LINE_END,
) -> DataFrame:
    """Read a CSV file or a folder of part files with an explicit schema.

    Files with a header must match the schema. Headerless files are assumed to be hand-edited and are parsed
    permissively: missing fields are null and extra fields are ignored. If `line_end` is None, the line separator
    is detected from each file's first line break.
    """
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, header=header, multiLine=True, enforceSchema=False)
        .option("mode", "FAILFAST" if header else "PERMISSIVE")
        # Use a random nullValue that matches no field. The default, '', would also read a quoted `""` as null.
        .option("nullValue", uuid.uuid4().hex)
        .csv(path, lineSep=line_end)
    )
