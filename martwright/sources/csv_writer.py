"""Export tables as CSV that other tools, and the loader itself, can read without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The feeds' CSV format. Spark's defaults would escape with backslashes and trim whitespace on write.
CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Cap the file size, because a multiline CSV file is read by a single task.
RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, folder_per: str | None = None) -> None:
    """Write UTF-8 CSV files with headers to a new directory, optionally partitioned by `folder_per`.

    Nulls and empty strings are both written as empty fields, and fractional seconds are truncated.
    """
    writer = df.write.options(**CSV_FORMAT, maxRecordsPerFile=RECORDS_PER_FILE)
    (writer.partitionBy(folder_per) if folder_per else writer).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export. Only empty fields are read as null, and malformed records raise an error."""
    return (
        spark.read.options(**CSV_FORMAT, multiLine=True, mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )
