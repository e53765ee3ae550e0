"""Jobs between the directory's pages and the collector's own files: write the
three files of every requested postcode, and summarise a folder of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_atlas import schemas
from practice_atlas.operators import quality, stored
from practice_atlas.plans import collect, outputs, stored_files
from practice_atlas.session import materialise, new_run_dir, path_exists
from practice_atlas.sources import files, raw_files, tables

KEYS = stored.FILE_KEYS
SUMMARY_FILE_SUFFIX = "_surgery_summaries.csv"

# ---------------------------------------------------------------- summary


def rejected_postcodes(parsed: DataFrame, listings: DataFrame, details: DataFrame) -> DataFrame:
    """``postcode, reason`` for everything that keeps a postcode's files from
    being summarised: a missing or unreadable file, or rows of listings and
    details that don't belong together."""
    kinds = list(raw_files.SUFFIXES)
    per_postcode = parsed.groupBy("postcode").agg(
        *[F.bool_or(F.col("kind") == k).alias(f"has_{k}") for k in kinds],
        *[F.bool_or((F.col("kind") == k) & F.col(k).isNull()).alias(f"bad_{k}") for k in kinds],
    )
    reasons = F.array_compact(
        F.array(
            *[F.when(~F.col(f"has_{k}"), F.lit(f"missing_{k}")) for k in kinds],
            *[F.when(F.col(f"bad_{k}"), F.lit(f"unreadable_{k}")) for k in kinds],
        )
    )
    checks = {
        "cardinality": quality.cardinality_violations(listings, details, KEYS),
        "agreement": quality.agreement_violations(listings, details, KEYS),
    }
    found = per_postcode.select("postcode", F.explode(reasons).alias("reason"))
    for name, violations in checks.items():
        found = found.unionByName(violations.select("postcode", F.lit(name).alias("reason")).distinct())
    return found


def run_raw_summary(spark: SparkSession, raw: DataFrame, out: str | None = None) -> dict[str, str]:
    """Summarise collector files given as rows of ``source_file, content``.

    Writes the summary of every sound postcode (CSV, one folder per postcode)
    and the rejected postcodes with their reasons (JSON); a rejected one
    doesn't stop the others. Returns the paths of both.
    """
    out = out or new_run_dir(spark, "raw_summary")
    parsed = materialise(raw_files.parse(raw), "raw_files")
    listings = raw_files.listing_rows(parsed)
    details = raw_files.object_rows(parsed, raw_files.DETAILS)
    reviews = raw_files.object_rows(parsed, raw_files.REVIEWS)
    paths = {"summary": f"{out}/summary", "rejected": f"{out}/rejected"}
    files.write_json(rejected_postcodes(parsed, listings, details), paths["rejected"])
    rejected = files.read_json(spark, paths["rejected"], schemas.REJECTED)
    sound = listings.join(rejected, "postcode", "left_anti")
    outputs.write_summary(stored_files.summarise_files(sound, details, reviews), paths["summary"])
    return paths


def summarise_raw_folder(spark: SparkSession, base: str) -> DataFrame:
    """The comparison table from stored collector files, without the postcodes
    whose files are incomplete or disagree; read back as written."""
    return outputs.read_summary(spark, run_raw_summary(spark, tables.read_table(spark, base, tables.RAW_FILES))["summary"])


def summarise_collector_folder(spark: SparkSession, folder: str, out: str | None = None) -> dict[str, str]:
    """:func:`run_raw_summary` of the files in ``folder``."""
    return run_raw_summary(spark, raw_files.read_folder(spark, folder), out)


# ---------------------------------------------------------------- export


def postcode_files(listings: DataFrame, details: DataFrame, reviews: DataFrame) -> DataFrame:
    """``source_file, content, records`` of the three files of every postcode
    in ``listings``.

    The text of a practice's details and reviews is made once and then copied
    to each listing of it.
    """
    practice = ["id", "nhs_url"]
    detail_texts = details.select(*practice, raw_files.json_object(schemas.DETAILS.fieldNames()).alias("details"))
    review = F.struct("review_index", raw_files.json_object(schemas.REVIEWS.fieldNames()).alias("text"))
    review_texts = reviews.groupBy(*practice).agg(F.sort_array(F.collect_list(review)).alias("r")).select(
        *practice, F.array_join("r.text", ",\n").alias("reviews"), F.size("r").alias("n_reviews")
    )
    texts = detail_texts.join(review_texts, practice, "full_outer")
    row = F.struct("line", "details", "reviews", "n_reviews")
    per_postcode = (
        listings.select("postcode", *practice, raw_files.csv_line(schemas.LISTING_COLUMNS).alias("line"))
        .join(texts, practice, "left")
        .groupBy("postcode")
        .agg(
            F.sort_array(F.collect_list(row)).alias("rows"),
            F.count(F.lit(1)).alias("n_listings"), F.count("details").alias("n_details"),
            F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"),
        )
    )

    def file(kind: str, content, records: str):
        name = F.concat(F.lit("raw/"), F.col("postcode"), F.lit(raw_files.SUFFIXES[kind]))
        return F.struct(name.alias("source_file"), content.alias("content"), F.col(records).alias("records"))

    def array(field: str):
        return F.concat(F.lit("["), F.array_join(f"rows.{field}", ",\n"), F.lit("]\n"))

    header = ",".join(schemas.LISTING_COLUMNS)
    return per_postcode.select(
        F.inline(
            F.array(
                file(raw_files.LISTINGS, F.concat(F.lit(header + "\n"), F.array_join("rows.line", "\n"), F.lit("\n")), "n_listings"),
                file(raw_files.DETAILS, array("details"), "n_details"),
                file(raw_files.REVIEWS, array("reviews"), "n_reviews"),
            )
        )
    )


def export_postcode_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the collector's three files for every requested postcode that
    lists a practice to ``out``/raw, and return each file's name and number of
    records.

    Given the ``out`` of an export that was stopped, it takes the listings
    from the files that are there and reads no search page of their postcodes.
    """
    out = out or new_run_dir(spark, "postcode_files")
    if path_exists(spark, f"{out}/raw"):
        written = raw_files.folder_listings(spark, f"{out}/raw")
        listings = materialise(stored.typed_listings(written), "written_listings")
        c = collect.resume_from(spark, base, listings)
    else:
        c = collect.collect(spark, base)
    return materialise(raw_files.write_files(postcode_files(c.listings, c.details, c.reviews), out), "postcode_files")


def summary_files(summary: DataFrame) -> DataFrame:
    """``source_file, content, records``: the comparison table of each postcode as
    one CSV text with a header, its rows in a fixed order."""
    columns = [c for c in schemas.SUMMARY_COLUMNS if c != "postcode"]
    lines = summary.select("postcode", raw_files.csv_line(columns).alias("line")).groupBy("postcode").agg(
        F.sort_array(F.collect_list("line")).alias("lines")
    )
    return lines.select(
        F.concat("postcode", F.lit(SUMMARY_FILE_SUFFIX)).alias("source_file"),
        F.concat(F.lit(",".join(columns) + "\n"), F.array_join("lines", "\n"), F.lit("\n")).alias("content"),
        F.size("lines").cast("bigint").alias("records"),
    )


def export_summary_files(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the finished comparison of every requested postcode to ``folder`` as a
    single named CSV file, replacing only files of these postcodes; return each
    file's name and number of records."""
    folder = folder or new_run_dir(spark, "summary_files") + "/processed"
    written = raw_files.write_files(summary_files(collect.pages_to_summary(spark, base)), folder)
    return materialise(written.select(F.concat(F.lit("processed/"), "source_file").alias("summary_file"), "records"), "summary_files")
