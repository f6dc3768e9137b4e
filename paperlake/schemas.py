"""Declared schemas of the corpus inputs and the paper file."""

from pyspark.sql.types import (
    ArrayType, StringType, StructField, StructType,
)

# Default target categories and look-back of the curated subset.
TARGET_CATEGORIES = ("math.PR", "math.ST", "math.CO", "math.OC")

RAW_PAPER = StructType([
    StructField("id", StringType()),
    StructField("submitter", StringType()),
    StructField("authors", StringType()),
    StructField("title", StringType()),
    StructField("categories", StringType()),
    StructField("abstract", StringType()),
    StructField("update_date", StringType()),
    StructField("versions", ArrayType(StructType([StructField("created", StringType())]))),
])

# The paper file and the paper message carry these seven strings.
PAPER_FIELDS = ("id", "title", "authors", "categories", "abstract", "submitted", "update_date")
PAPER = StructType([StructField(name, StringType()) for name in PAPER_FIELDS])
