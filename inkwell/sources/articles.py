"""Article sources: JSON-lines files per outlet and the article table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.functions.text import outlet_from_file

# The fields of one article line; outlet comes from the file name.
ARTICLE_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("content", T.StringType()),
])


def tag_outlet(df: DataFrame, file_col: str = "source_file", outlet_col: str = "outlet") -> DataFrame:
    """Add the outlet name: the file's base name without its last extension."""
    return df.withColumn(outlet_col, outlet_from_file(file_col))


def load_json_files(spark: SparkSession, folder: str, mode: str = "FAILFAST") -> DataFrame:
    """Read every JSON-lines file of ``folder`` in one scan under the declared schema.

    Fields are matched by name in any order; absent fields are null.  ``mode``
    is Spark's parse mode: FAILFAST (default) stops at a malformed line,
    DROPMALFORMED skips it, PERMISSIVE keeps it with null fields.
    """
    reader = spark.read.schema(ARTICLE_SCHEMA).option("mode", mode)
    df = reader.json(folder)
    # Spark gives the name URL-encoded, except for plus signs.
    file_name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return df.select(
        outlet_from_file(file_name).alias("outlet"),
        "title", "url", "timestamp", "content",
    )
