"""Reader of landed text files that hold one column per customer group."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.parsing import parse_decimal, parse_integral_id

TIME_COLUMN = "measured_at"


def read_wide_deliveries(spark: SparkSession, folder: str, delimiter: str = ";") -> DataFrame:
    """Long readings of all files in ``folder``: one row per line and group column, empty cells included.

    Each file's own header says which group a column belongs to, so files may
    differ in their columns. A cell may stand in double quotes. A cell that is
    missing or no decimal number gives a NULL consumption, and an unreadable
    time a NULL measured_at.

    Cells meet their header by file and column number, so a long file is
    spread over as many tasks as its columns allow.
    """
    mark = re.escape(delimiter)
    cells = F.regexp_extract_all(F.concat(F.lit(delimiter), "value"), F.lit(f'{mark}("[^"]*"|[^{mark}]*)'), 1)
    lines = spark.read.text(folder).select("value", F.col("_metadata.file_name").alias("file_name")).where("trim(value) != ''").select(
        "file_name", F.transform(cells, lambda c: F.btrim(c, F.lit('" \t\ufeff'))).alias("cells"))
    is_header = F.array_contains("cells", TIME_COLUMN)
    headers = lines.where(is_header)
    layout = headers.select("file_name", (F.array_position("cells", TIME_COLUMN) - 1).cast("int").alias("time_at"), F.size("cells").alias("width"))
    names = headers.select("file_name", F.posexplode("cells").alias("place", "name")).where(F.col("name") != TIME_COLUMN)
    values = lines.where(~is_header).join(layout, "file_name").select(
        "file_name", F.get("cells", F.col("time_at")).alias("time"),
        F.posexplode(F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: F.get("cells", i))).alias("place", "cell"))
    return values.join(names, ["file_name", "place"]).select(
        "file_name", parse_integral_id(F.col("name")).alias("group_id"), F.try_to_timestamp("time").alias("measured_at"),
        parse_decimal(F.col("cell")).alias("consumption"))
