"""The collector's files as they lie in a folder: one row per file, with the
file's name in ``source_file`` and its whole text in ``content``.

Three files belong to each postcode: a listings CSV with its own header, and
details and reviews as JSON arrays. A file holds what one postcode lists, so
it is read within its row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from practice_atlas import schemas
from practice_atlas.functions.urls import (
    DETAILS_FILE_SUFFIX,
    LISTINGS_FILE_SUFFIX,
    REVIEWS_FILE_SUFFIX,
    file_postcode,
)
from practice_atlas.sources.files import read_csv_by_header, write_files

LISTINGS, DETAILS, REVIEWS = "listings", "details", "reviews"
SUFFIXES = {LISTINGS: LISTINGS_FILE_SUFFIX, DETAILS: DETAILS_FILE_SUFFIX, REVIEWS: REVIEWS_FILE_SUFFIX}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LINE = {"escape": '"', "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The collector's files directly in ``folder``."""
    names = "*{" + ",".join(SUFFIXES.values()) + "}"
    files = spark.read.text(folder, wholetext=True, pathGlobFilter=names)
    return files.select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("content"))


def folder_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows of the collector's files in ``folder``, as :func:`listing_rows`
    gives them. Only listings files are read, each by its own header."""
    flag = "is_in_catchment"
    columns = T.StructType([T.StructField(c, T.BooleanType() if c == flag else T.StringType()) for c in schemas.LISTING_COLUMNS])
    rows = read_csv_by_header(spark, folder, columns, f"*{LISTINGS_FILE_SUFFIX}")
    return rows.select(file_postcode(F.col("source_file"), LISTINGS_FILE_SUFFIX).alias("postcode"), *schemas.LISTING_COLUMNS)


def csv_records(content: Column | str) -> Column:
    """Every record of a CSV text, its header first. A bare empty field is
    null and a quoted one ``''``, which Spark's own reader of single lines
    can't tell for records with line breaks."""

    def parse(texts: pd.Series) -> pd.Series:
        import csv
        import io
        import sys

        csv.field_size_limit(sys.maxsize)
        return texts.map(
            lambda text: None if text is None
            else [r for r in csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL) if r]
        )

    return F.pandas_udf(parse, "array<array<string>>")(content)


def json_objects(content: Column, schema: T.StructType) -> Column:
    """The objects of a JSON text, null unless it is one valid array. The text
    is read inside an object, so that anything after the array is an error."""
    rows = T.StructType([T.StructField("rows", T.ArrayType(schema))])
    return F.from_json(F.concat(F.lit('{"rows":'), content, F.lit("}")), rows, _STRICT_JSON)["rows"]


def parse(files: DataFrame) -> DataFrame:
    """``postcode, kind`` of every collector file and what it holds, in the
    column of its kind; that column is null if the file can't be read. Other
    files are left out."""
    postcode = F.coalesce(*[file_postcode(F.col("source_file"), s) for s in SUFFIXES.values()])
    kind = F.coalesce(*[F.when(F.col("source_file").endswith(s), F.lit(k)) for k, s in SUFFIXES.items()])
    named = files.select(postcode.alias("postcode"), kind.alias("kind"), "content").where(F.col("kind").isNotNull())

    def text_of(wanted: str) -> Column:
        return F.when(F.col("kind") == wanted, F.col("content"))

    return named.select(
        "postcode",
        "kind",
        csv_records(text_of(LISTINGS)).alias(LISTINGS),
        json_objects(text_of(DETAILS), schemas.DETAILS).alias(DETAILS),
        json_objects(text_of(REVIEWS), schemas.REVIEWS).alias(REVIEWS),
    )


def listing_rows(parsed: DataFrame) -> DataFrame:
    """Listing rows of :func:`parse`, columns bound by each file's header; a
    column that a file lacks is null."""
    records = F.col(LISTINGS)
    rows = parsed.where(F.size(records) > 1).select(
        "postcode", F.get(records, 0).alias("header"), F.explode(F.slice(records, 2, F.size(records))).alias("cells")
    )
    cells = {
        c: F.get("cells", (F.array_position("header", F.lit(c)) - 1).cast("int")) for c in schemas.LISTING_COLUMNS
    }
    flag = F.lower(cells["is_in_catchment"])
    cells["is_in_catchment"] = F.when(flag.isin("true", "false"), flag == "true")
    return rows.select("postcode", *[value.alias(c) for c, value in cells.items()])


def object_rows(parsed: DataFrame, kind: str) -> DataFrame:
    """Details or reviews rows of :func:`parse`."""
    return parsed.where(F.col("kind") == kind).select("postcode", F.inline(kind))


# ---------------------------------------------------------------- writing (by :func:`write_files`)


def csv_line(columns: list[str]) -> Column:
    """A row as a line of a listings file."""
    return F.to_csv(F.struct(*columns), _LINE)


def json_object(columns: list[str]) -> Column:
    """A row as an object of a details or reviews file."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
