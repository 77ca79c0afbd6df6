"""Read and write a sorted CSV report and its run label.

`<folder>/sheet` holds part files ordered by name, each with a header, so a large report can be
written and read in parallel. `<folder>/label` holds one JSON record.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterbook.operators.ranking import add_row_numbers

# Multiline CSV files are not splittable on read, so cap the number of rows per file.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_LABEL_SCHEMA = "run_label string, row_count long"


def write_sheet(sorted_df: DataFrame, folder: str, run_label: str | None) -> int:
    """Overwrite the sheet in `folder` with `sorted_df` and return the row count."""
    observation = Observation()
    (
        sorted_df.observe(observation, F.count("*").alias("rows"))
        .write.mode("overwrite")
        .options(
            **_CSV_OPTIONS,
            **_PRESERVE_WHITESPACE_OPTIONS,
            quoteAll=True,
            maxRecordsPerFile=ROWS_PER_FILE,
        )
        .csv(f"{folder}/sheet")
    )
    row_count = observation.get["rows"]
    label_df = sorted_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(run_label).cast("string").alias("run_label"),
        F.lit(row_count).alias("row_count"),
    )
    label_df.write.mode("overwrite").json(f"{folder}/label")
    return row_count


def read_sheet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the sheet, adding `row_no` first and `run_label` last. Empty cells are read as null."""
    sheet_df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(f"{folder}/sheet")
    )
    with_part_df = sheet_df.withColumn("part", F.col("_metadata.file_name"))
    run_label = (
        spark.read.schema(_LABEL_SCHEMA).json(f"{folder}/label").first()["run_label"]
    )
    return add_row_numbers(with_part_df, "row_no", block=["part"]).select(
        "row_no", *schema.names, F.lit(run_label).cast("string").alias("run_label")
    )
