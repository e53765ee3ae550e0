"""Jobs that write tables: the collector's files, the summary CSV, strict
runs and upserts of the summary by postcode.

Outputs go to a fresh folder under the shared work folder of the session
(see :func:`practice_atlas.session.new_run_dir`) unless a path is given.
Written tables are read back through the same readers a downstream user
would use, so what these jobs return is what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from practice_atlas import schemas
from practice_atlas.functions.text import normalise_postcode
from practice_atlas.functions.urls import DETAILS_FILE_SUFFIX, REVIEWS_FILE_SUFFIX, file_postcode
from practice_atlas.operators import compare, observed_checks, quality, stored
from practice_atlas.plans import collect, stored_files
from practice_atlas.session import materialise, new_run_dir, path_exists
from practice_atlas.sources import files, tables

DETAILS_READ = schemas.with_postcode(schemas.DETAILS)
REVIEWS_READ = schemas.with_postcode(schemas.REVIEWS)


# ---------------------------------------------------------------- listings


def write_listings(listings: DataFrame, path: str, replace_partitions_only: bool = False) -> None:
    """Listings as CSV with a header, one folder per postcode."""
    files.write_csv(listings, path, partition_by=["postcode"], replace_partitions_only=replace_partitions_only)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    return files.read_csv(spark, path, schemas.with_postcode(schemas.LISTINGS), partition_columns=["postcode"])


def listings_csv_roundtrip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed stored listings written as per-postcode CSV and read back."""
    out = out or new_run_dir(spark, "listings_csv")
    write_listings(stored_files.typed_listing_files(spark, base), out)
    return read_listings(spark, out).select("postcode", *schemas.LISTING_COLUMNS)


# ---------------------------------------------------------------- details and reviews


def details_json_roundtrip(spark: SparkSession, base: str, out: str | None = None, layout: str = files.LINES) -> DataFrame:
    """Stored details written as JSON (lines, or one array per source file)
    and read back with the fixed details schema."""
    out = out or new_run_dir(spark, "details_json")
    rows = tables.details_rows(spark, base)
    cols = ["postcode", "id", "name", "address", "website", "opening_times"]
    if layout == files.LINES:
        files.write_json(rows.select(*cols), out)
        back = files.read_json(spark, out, DETAILS_READ)
    else:
        files.write_json(rows.select("source_file", *cols[1:]), out, files.ARRAY, group_by="source_file")
        schema = T.StructType([*schemas.DETAILS.fields, T.StructField("source_file", T.StringType())])
        back = files.read_json(spark, out, schema, files.ARRAY).withColumn(
            "postcode", file_postcode(F.col("source_file"), DETAILS_FILE_SUFFIX)
        )
    return back.select(*cols)


def _both_layouts(roundtrip, spark: SparkSession, base: str) -> DataFrame:
    """The rows read back from JSON lines, after checking that single arrays
    give the same ones."""
    lines, arrays = (roundtrip(spark, base, layout=layout) for layout in (files.LINES, files.ARRAY))
    if not compare.multiset_difference(lines, arrays, "lines", "arrays").isEmpty():
        raise ValueError("JSON lines and JSON arrays give different rows")
    return lines


def stored_details_both_ways(spark: SparkSession, base: str) -> DataFrame:
    """Stored details written and read back in both JSON layouts."""
    return _both_layouts(details_json_roundtrip, spark, base)


def stored_reviews_both_ways(spark: SparkSession, base: str) -> DataFrame:
    """Stored reviews written and read back in both JSON layouts."""
    return _both_layouts(reviews_json_roundtrip, spark, base)


def reviews_json_roundtrip(spark: SparkSession, base: str, out: str | None = None, layout: str = files.LINES) -> DataFrame:
    """Stored reviews written as JSON (lines, or one array per source file)
    and read back with the fixed reviews schema."""
    out = out or new_run_dir(spark, "reviews_json")
    rows = tables.review_rows(spark, base)
    cols = ["postcode", "id", "rating", "review_title", "review_date", "review_content", "review_response"]
    if layout == files.LINES:
        files.write_json(rows.select(*cols), out)
        back = files.read_json(spark, out, REVIEWS_READ)
    else:
        files.write_json(rows.select("source_file", *cols[1:]), out, files.ARRAY, group_by="source_file")
        schema = T.StructType([*schemas.REVIEWS.fields, T.StructField("source_file", T.StringType())])
        back = files.read_json(spark, out, schema, files.ARRAY).withColumn(
            "postcode", file_postcode(F.col("source_file"), REVIEWS_FILE_SUFFIX)
        )
    return back.select(*cols)


# ---------------------------------------------------------------- summary


def write_summary(summary: DataFrame, path: str) -> None:
    """The summary as CSV, one folder per postcode; only the postcodes being
    written are replaced, the others stay as they are."""
    files.write_csv(summary.select(*schemas.SUMMARY_COLUMNS), path, partition_by=["postcode"],
                    replace_partitions_only=True)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return files.read_csv(spark, path, schemas.SUMMARY, partition_columns=["postcode"]).select(*schemas.SUMMARY_COLUMNS)


def summary_csv_roundtrip(spark: SparkSession, base: str, out: str | None = None,
                          rewrite_postcode: str = stored_files.DEFAULT_POSTCODE) -> DataFrame:
    """The file summary written per postcode twice over, then one postcode
    rewritten on its own, and read back."""
    out = out or new_run_dir(spark, "summary_csv")
    summary = materialise(stored_files.summarise_postcode_files(spark, base), "file_summary")
    write_summary(summary, out)
    write_summary(summary, out)
    write_summary(summary.where(F.col("postcode") == normalise_postcode(F.lit(rewrite_postcode))), out)
    return read_summary(spark, out)


def strict_summary(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The file summary in strict mode: both data-quality checks are
    evaluated first; if either fails, :class:`DataQualityError` is raised
    and nothing is written. Otherwise the summary is written and returned."""
    listings = tables.listing_rows(spark, base)
    details = tables.details_rows(spark, base)
    quality.require_clean(quality.violation_totals(listings, details, stored_files.KEYS))
    out = out or new_run_dir(spark, "strict_summary")
    write_summary(stored_files.summarise_files(listings, details, tables.review_rows(spark, base)), out)
    return read_summary(spark, out)


def strict_summary_gate(spark: SparkSession, base: str) -> DataFrame:
    """Strict file summary: fails when any data-quality check fails."""
    return strict_summary(spark, base)


def upsert_summary(spark: SparkSession, table_path: str, update: DataFrame) -> DataFrame:
    """Merge ``update`` into the summary table at ``table_path``: postcodes in
    the update are replaced whole, all others stay untouched. Rerunning with
    the same update gives the same table; an empty update changes nothing.

    The table is partitioned by postcode, so the merge is a dynamic
    partition overwrite: only the update's partitions are rewritten.
    """
    write_summary(update, table_path)
    return read_summary(spark, table_path)


def upsert_summary_by_postcode(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stored file summary, then freshly collected postcodes merged into it."""
    out = out or new_run_dir(spark, "summary_table")
    write_summary(stored_files.summarise_postcode_files(spark, base), out)
    return upsert_summary(spark, out, collect.pages_to_summary(spark, base))


def pages_vs_files_diff(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the page summary and the file summary that the other lacks,
    for postcodes both cover.

    Both sides compute means of integer ratings in the same way, so equal
    inputs give identical doubles and exact row equality is used.
    """
    from_pages = materialise(collect.pages_to_summary(spark, base).select(*schemas.SUMMARY_COLUMNS), "page_summary")
    from_files = materialise(stored_files.summarise_postcode_files(spark, base).select(*schemas.SUMMARY_COLUMNS), "file_summary")
    both = from_pages.select("postcode").distinct().join(from_files.select("postcode").distinct(), "postcode")
    return compare.multiset_difference(
        from_pages.join(both, "postcode", "left_semi"), from_files.join(both, "postcode", "left_semi"), "pages", "files"
    )


# ---------------------------------------------------------------- collection run


def write_violations(listings: DataFrame, details: DataFrame, keys: list[str], out: str) -> dict[str, str]:
    """Both data-quality checks, written as JSON next to the summary."""
    paths = {name: f"{out}/{name}" for name in ["cardinality_violations", "agreement_violations"]}
    files.write_json(quality.cardinality_violations(listings, details, keys), paths["cardinality_violations"])
    files.write_json(quality.agreement_violations(listings, details, keys), paths["agreement_violations"])
    return paths


def run_collection(spark: SparkSession, base: str, out: str | None = None, resume: bool = False) -> dict[str, str]:
    """Collect every requested postcode and write its tables under ``out``:
    listings (CSV per postcode), details and reviews (JSON lines), errors,
    both data-quality checks and the comparison summary (CSV per postcode).
    Violations are reported, not fatal. Returns the table paths.

    With ``resume``, postcodes that already have stored listings reuse them,
    and so do those whose listings a stopped run left under ``out``; these stay
    as they are.
    """
    out = out or new_run_dir(spark, "collection")
    paths = {name: f"{out}/{name}" for name in ["listings", "details", "reviews", "errors", "summary"]}
    finished = None
    if resume:
        known = stored_files.typed_listing_rows(spark, base)
        if path_exists(spark, paths["listings"]):
            finished = read_listings(spark, paths["listings"])
            known = finished.unionByName(known.join(finished.select("postcode").distinct(), "postcode", "left_anti"))
        c = collect.resume_from(spark, base, known)
    else:
        c = collect.collect(spark, base)
    if finished is not None:
        unfinished = c.listings.join(finished.select("postcode").distinct(), "postcode", "left_anti")
        write_listings(materialise(unfinished, "unfinished_listings"), paths["listings"], replace_partitions_only=True)
        c.listings = read_listings(spark, paths["listings"]).join(c.wanted.select("postcode"), "postcode", "left_semi")
    else:
        write_listings(c.listings, paths["listings"])
    files.write_json(c.details, paths["details"])
    files.write_json(c.reviews, paths["reviews"])
    files.write_json(c.errors, paths["errors"])
    paths.update(write_violations(c.listings, c.details, collect.ID_KEY, out))
    write_summary(collect.summary_from(c), paths["summary"])
    c.discard()
    return paths


def collect_postcodes(spark: SparkSession, base: str) -> DataFrame:
    """A whole collection run, all tables written; returns its listings."""
    return read_listings(spark, run_collection(spark, base)["listings"]).select(*collect.LISTING_COLUMNS)


def resume_collection(spark: SparkSession, base: str) -> DataFrame:
    """A collection run that reuses stored listings; returns all its listings."""
    return read_listings(spark, run_collection(spark, base, resume=True)["listings"]).select(*collect.LISTING_COLUMNS)


def pages_to_summary(spark: SparkSession, base: str) -> DataFrame:
    """The comparison table from requests and pages, stored together with the
    violations of both data-quality checks."""
    c = collect.collect(spark, base, review_text=False)
    write_violations(c.listings, c.details, collect.ID_KEY, new_run_dir(spark, "page_summary"))
    summary = materialise(collect.summary_from(c), "page_summary")
    c.discard()
    return summary


def summarise_postcode_files(spark: SparkSession, base: str) -> DataFrame:
    """The comparison table of all stored files, written as one CSV folder per
    postcode next to the violations, and read back."""
    return read_summary(spark, run_file_summary(spark, base)["summary"])


def run_file_summary(spark: SparkSession, base: str, out: str | None = None, strict: bool = False) -> dict[str, str]:
    """Summarise the stored files of every postcode and write the summary
    (CSV per postcode) with the violations of both data-quality checks and
    their totals (JSON) under ``out``.

    With ``strict`` the checks are evaluated first and any violation raises
    :class:`DataQualityError` before anything is written; otherwise they are
    reported next to the summary.
    """
    listings, details = tables.listing_rows(spark, base), tables.details_rows(spark, base)
    if strict:
        quality.require_clean(quality.violation_totals(listings, details, stored_files.KEYS))
    out = out or new_run_dir(spark, "file_summary")
    paths = write_violations(listings, details, stored_files.KEYS, out)
    paths |= {"summary": f"{out}/summary", "violation_totals": f"{out}/violation_totals"}
    rows = observed_checks.summary_to_check(
        stored.typed_listings(listings), details, tables.review_rows(spark, base), stored_files.KEYS
    )
    totals = Observation()
    files.write_csv(
        rows, paths["summary"], ["postcode"], replace_partitions_only=True,
        last_step=lambda clustered: observed_checks.count_and_select(clustered, totals, schemas.SUMMARY_COLUMNS),
    )
    files.write_json(observed_checks.violation_totals(spark, totals), paths["violation_totals"])
    return paths
