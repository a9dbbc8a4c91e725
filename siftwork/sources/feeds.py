"""JSON-lines feeds (ads, budgets): raw line tables or files, parsed with declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Wire schemas.  Ids and numbers are strings so that 7 and "7" read alike; the
# keyword list is a variant so that its JSON type can be checked.
AD_WIRE_SCHEMA = "adId string, campaignId string, bidPrice string, keyWords variant"
BUDGET_WIRE_SCHEMA = "campaignId string, budget string"
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_json_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """``(line_id, file_name, line)`` for every line of JSON-lines files.

    ``line_id`` is unique but not consecutive.
    """
    raw = spark.read.text(list(paths))
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )


def json_object(text: Column, schema: str) -> Column:
    """The one JSON object that ``text`` holds, as a generated column; NULL for any other text.

    The text is read as the only element of an array, so a second value or anything else after the
    object is an error.  Filters are not pushed below a generator, so each text is parsed once.
    """
    one = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{schema}>>", STRICT_JSON)
    return F.explode(F.transform(F.array(one), lambda found: F.when(F.size(found) == 1, found[0])))


def parse_lines(lines: DataFrame, schema: str, line_col: str = "line") -> DataFrame:
    """Adds ``rec`` (the parsed struct) and ``is_object`` (the line is a JSON object)."""
    return lines.select("*", json_object(F.col(line_col), schema).alias("rec")).withColumn("is_object", F.col("rec").isNotNull())
