"""Jobs over the stored per-postcode files a collector wrote.

``base`` is the folder holding the ``gp_listings``, ``surgery_details`` and
``surgery_reviews`` tables (rows of the listings CSV, details JSON and
reviews JSON files, each with its ``source_file``). Every job takes the
postcode of a row from its file name and works on all postcodes at once.

Each ``*_SQL`` constant states the same result in SQL over those tables
(DuckDB dialect); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_atlas.functions.urls import (
    DETAILS_FILE_SUFFIX,
    LISTINGS_FILE_SUFFIX,
    REVIEWS_FILE_SUFFIX,
    file_postcode_sql,
)
from practice_atlas.operators import quality, stored, summary
from practice_atlas.schemas import WEEKDAYS
from practice_atlas.session import materialise, new_run_dir
from practice_atlas.sources import tables

KEYS = stored.FILE_KEYS
DEFAULT_POSTCODE = "QA11AA"
#: Size of the parts of a file that can be passed by when a postcode is looked up.
GROUP_BYTES = 8 << 20
METRICS = ["num_reviews", "avg_rating", "min_rating", "max_rating"]

_LP = file_postcode_sql("source_file", LISTINGS_FILE_SUFFIX)
_DP = file_postcode_sql("source_file", DETAILS_FILE_SUFFIX)
_RP = file_postcode_sql("source_file", REVIEWS_FILE_SUFFIX)

_TYPED_LISTINGS_CTE = f"""
typed AS (
  SELECT {_LP} AS postcode, id, name, nhs_url, address, phone_number,
         CASE WHEN regexp_matches(distance_miles, '^[0-9]+(\\.[0-9]+)?$')
              THEN CAST(distance_miles AS DOUBLE) END AS distance_miles,
         is_in_catchment
  FROM gp_listings)"""

_DETAILS_CTE = f"""
det AS (SELECT {_DP} AS postcode, * FROM surgery_details)"""

_REVIEWS_CTE = f"""
rev AS (SELECT {_RP} AS postcode, * FROM surgery_reviews)"""

_HOURS_SELECT = ", ".join(f"d.opening_times.{d} AS opening_times_{d}" for d in
                          ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"])


def typed_listing_rows(spark: SparkSession, base: str) -> DataFrame:
    return stored.typed_listings(tables.listing_rows(spark, base))


# ---------------------------------------------------------------- selection


def select_postcode(spark: SparkSession, base: str, postcode: str = DEFAULT_POSTCODE) -> DataFrame:
    """Stored listing rows of one postcode, by the postcode in the file name."""
    return stored.select_postcode(tables.listing_rows(spark, base), postcode)


def store_by_postcode(spark: SparkSession, base: str, out: str) -> None:
    """Write the stored listings in the order of their postcodes.

    File names say which postcode a row belongs to, so looking one up in the
    collected files reads all of them. Here each part of a file covers few
    postcodes, and its statistics let Spark pass by the others."""
    rows = typed_listing_rows(spark, base)
    ordered = rows.repartitionByRange("postcode", "id").sortWithinPartitions("postcode", "id")
    ordered.write.option("parquet.block.size", GROUP_BYTES).parquet(out)


def find_postcode(spark: SparkSession, stored_in: str, postcode: str) -> DataFrame:
    """The listings of one postcode from what :func:`store_by_postcode` wrote."""
    return stored.select_postcode(spark.read.parquet(stored_in), postcode)


def listings_by_postcode(spark: SparkSession, base: str) -> DataFrame:
    """All stored listings from a table laid out by postcode."""
    out = new_run_dir(spark, "listings_by_postcode")
    store_by_postcode(spark, base, out)
    return spark.read.parquet(out)


SELECT_POSTCODE_SQL = f"""
SELECT * FROM (SELECT {_LP} AS postcode, * FROM gp_listings) WHERE postcode = 'QA11AA'
"""


def typed_listing_files(spark: SparkSession, base: str) -> DataFrame:
    """All stored listing rows in the fixed listings schema, with postcode."""
    return typed_listing_rows(spark, base)


TYPED_LISTING_FILES_SQL = f"WITH {_TYPED_LISTINGS_CTE} SELECT * FROM typed"


def flatten_opening_hours(spark: SparkSession, base: str) -> DataFrame:
    """Each stored details row's hours as seven weekday columns."""
    return stored.flatten_opening_hours(tables.details_rows(spark, base))


FLATTEN_OPENING_HOURS_SQL = f"""
WITH {_DETAILS_CTE}
SELECT d.postcode, d.id, {_HOURS_SELECT} FROM det d
"""

# ---------------------------------------------------------------- profiles


def listing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Practices found per stored postcode, in and out of the catchment."""
    return stored.listing_counts(tables.listing_rows(spark, base))


LISTING_COUNTS_SQL = f"""
SELECT {_LP} AS postcode, count(*) AS listings,
       count(*) FILTER (WHERE is_in_catchment) AS catchment_listings,
       count(DISTINCT id) AS practices
FROM gp_listings GROUP BY 1
"""


def practice_postcodes(spark: SparkSession, base: str) -> DataFrame:
    """For every stored practice, the postcodes whose files list it."""
    return stored.practice_postcodes(tables.listing_rows(spark, base))


PRACTICE_POSTCODES_SQL = f"""
WITH p AS (
  SELECT id, {_LP} AS postcode, bool_or(is_in_catchment) AS c
  FROM gp_listings WHERE id IS NOT NULL GROUP BY 1, 2)
SELECT id, list_sort(list(postcode)) AS postcodes, count(*) AS postcode_count,
       count(*) FILTER (WHERE c) AS catchment_count
FROM p GROUP BY id
"""


def duplicate_listing_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stored listing rows occurring more than once."""
    df = tables.read_table(spark, base, tables.GP_LISTINGS)
    return stored.duplicate_rows(df, df.columns)


DUPLICATE_LISTING_ROWS_SQL = """
SELECT source_file, id, name, nhs_url, address, phone_number, distance_miles, is_in_catchment,
       count(*) AS copies
FROM gp_listings GROUP BY ALL HAVING count(*) >= 2
"""


def listing_field_completeness(spark: SparkSession, base: str) -> DataFrame:
    """How complete the stored listings are, per postcode file."""
    return stored.listing_field_completeness(tables.listing_rows(spark, base))


LISTING_FIELD_COMPLETENESS_SQL = f"""
SELECT {_LP} AS postcode, count(*) AS rows,
       count(*) FILTER (WHERE id IS NULL) AS null_id,
       count(*) FILTER (WHERE address IS NULL) AS null_address,
       count(*) FILTER (WHERE address = '') AS empty_address,
       count(*) FILTER (WHERE phone_number IS NULL) AS null_phone,
       count(*) FILTER (WHERE phone_number = '') AS empty_phone,
       count(*) FILTER (WHERE distance_miles IS NULL) AS null_distance
FROM gp_listings GROUP BY 1
"""


def child_page_urls(spark: SparkSession, base: str) -> DataFrame:
    """Contact and reviews page URLs to fetch for every stored listed practice."""
    return stored.child_page_urls(tables.read_table(spark, base, tables.GP_LISTINGS))


CHILD_PAGE_URLS_SQL = """
SELECT DISTINCT id, nhs_url, nhs_url || '/contact-details-and-opening-times' AS contact_url,
       nhs_url || '/ratings-and-reviews' AS reviews_url
FROM gp_listings WHERE id IS NOT NULL AND nhs_url IS NOT NULL AND nhs_url <> ''
"""

# ---------------------------------------------------------------- cross-file checks


def orphan_details(spark: SparkSession, base: str) -> DataFrame:
    """Stored details rows that belong to no listing of the same postcode."""
    return stored.orphan_details(tables.details_rows(spark, base), tables.listing_rows(spark, base))


ORPHAN_DETAILS_SQL = f"""
WITH {_DETAILS_CTE}, lk AS (SELECT DISTINCT {_LP} AS postcode, id FROM gp_listings WHERE id IS NOT NULL)
SELECT postcode, id, name, address FROM det
WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.postcode = det.postcode AND lk.id = det.id)
"""


def orphan_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Stored reviews whose practice is not listed under the same postcode."""
    return stored.orphan_reviews(tables.review_rows(spark, base), tables.listing_rows(spark, base))


ORPHAN_REVIEWS_SQL = f"""
WITH {_REVIEWS_CTE}, lk AS (SELECT DISTINCT {_LP} AS postcode, id FROM gp_listings WHERE id IS NOT NULL)
SELECT postcode, id, count(*) AS reviews, count(rating) AS rated FROM rev
WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.postcode = rev.postcode AND lk.id = rev.id)
GROUP BY postcode, id
"""


def details_drift(spark: SparkSession, base: str) -> DataFrame:
    """Practices whose stored details differ between the files copying them."""
    return stored.details_drift(tables.read_table(spark, base, tables.SURGERY_DETAILS))


DETAILS_DRIFT_SQL = """
WITH v AS (
  SELECT DISTINCT id, name, address, website, opening_times.monday AS mo, opening_times.tuesday AS tu,
         opening_times.wednesday AS we, opening_times.thursday AS th, opening_times.friday AS fr,
         opening_times.saturday AS sa, opening_times.sunday AS su
  FROM surgery_details),
n AS (SELECT id, count(*) AS variants FROM v GROUP BY id),
f AS (SELECT id, count(DISTINCT source_file) AS files FROM surgery_details GROUP BY id)
SELECT n.id, n.variants, f.files FROM n JOIN f USING (id) WHERE n.variants >= 2
"""


def review_copy_drift(spark: SparkSession, base: str) -> DataFrame:
    """Practices whose stored review copies differ in size between files."""
    return stored.review_copy_drift(tables.read_table(spark, base, tables.SURGERY_REVIEWS))


REVIEW_COPY_DRIFT_SQL = """
WITH c AS (SELECT id, source_file, count(*) AS n FROM surgery_reviews GROUP BY ALL)
SELECT id, count(*) AS files, min(n) AS min_reviews, max(n) AS max_reviews
FROM c GROUP BY id HAVING min(n) <> max(n)
"""

# ---------------------------------------------------------------- summary parts


def with_details(spark: SparkSession, base: str) -> DataFrame:
    """Each stored listing with website and hours from its postcode's details file."""
    return summary.with_details(typed_listing_rows(spark, base), tables.details_rows(spark, base), KEYS)


WITH_DETAILS_SQL = f"""
WITH {_TYPED_LISTINGS_CTE}, {_DETAILS_CTE}
SELECT l.*, d.website, {_HOURS_SELECT}
FROM typed l JOIN det d ON l.postcode = d.postcode AND l.id = d.id
"""


def review_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, least and greatest rating per (postcode, id) of the review files."""
    return summary.review_metrics(tables.review_rows(spark, base), KEYS)


REVIEW_METRICS_SQL = f"""
WITH {_REVIEWS_CTE}
SELECT postcode, id, count(*) AS num_reviews, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM rev GROUP BY postcode, id
"""

_METRICS_CTE = f"""
{_REVIEWS_CTE},
m AS (SELECT postcode, id, count(*) AS num_reviews, avg(rating) AS avg_rating,
             min(rating) AS min_rating, max(rating) AS max_rating FROM rev GROUP BY postcode, id)"""

_ZERO_FILLED = """coalesce(m.num_reviews, 0) AS num_reviews, coalesce(m.avg_rating, 0.0) AS avg_rating,
       coalesce(m.min_rating, 0) AS min_rating, coalesce(m.max_rating, 0) AS max_rating"""


def with_review_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Every stored listing with its review metrics, zeros where missing."""
    metrics = summary.review_metrics(tables.review_rows(spark, base).select(*KEYS, "rating"), KEYS)
    return summary.with_review_metrics(typed_listing_rows(spark, base), metrics, KEYS)


WITH_REVIEW_METRICS_SQL = f"""
WITH {_TYPED_LISTINGS_CTE}, {_METRICS_CTE}
SELECT l.*, {_ZERO_FILLED}
FROM typed l LEFT JOIN m ON l.postcode = m.postcode AND l.id = m.id
"""


def summarise_files(listing_rows: DataFrame, details_rows: DataFrame, review_rows: DataFrame) -> DataFrame:
    """The comparison table from stored file rows (postcode already attached)."""
    return summary.summarise(stored.typed_listings(listing_rows), details_rows, review_rows, KEYS)


def summarise_postcode_files(spark: SparkSession, base: str) -> DataFrame:
    """The comparison table built from the stored files, one row per postcode
    and listed practice (and matching details row)."""
    return summarise_files(
        tables.listing_rows(spark, base), tables.details_rows(spark, base), tables.review_rows(spark, base)
    )


SUMMARISE_POSTCODE_FILES_SQL = f"""
WITH {_TYPED_LISTINGS_CTE}, {_DETAILS_CTE}, {_METRICS_CTE}
SELECT l.*, d.website, {_HOURS_SELECT}, {_ZERO_FILLED}
FROM typed l JOIN det d ON l.postcode = d.postcode AND l.id = d.id
LEFT JOIN m ON l.postcode = m.postcode AND l.id = m.id
"""


def complete_listings(listings: DataFrame, details_rows: DataFrame, review_rows: DataFrame) -> DataFrame:
    """The comparison table for every listing with an id, also where its own
    postcode has no details of the practice.

    Such a listing borrows the copy of another postcode: the one that has details
    of the practice and most reviews, ties going to the smaller postcode, which
    ``borrowed_from`` names. If no postcode has details, the details are null.
    The choice is made once for each practice; listings meet a single row or a
    few of it.
    """
    hours = [f"opening_times_{day}" for day in WEEKDAYS]
    details = details_rows.select(*KEYS, "website", *summary.hours_columns()).where(F.col("id").isNotNull())
    metrics = summary.review_metrics(review_rows.select(*KEYS, "rating"), KEYS)
    covered = details.select(*KEYS).distinct()
    copies = covered.join(metrics, KEYS, "left").withColumn("_fewer", -F.coalesce(F.col("num_reviews"), F.lit(0)))
    donors = copies.groupBy("id").agg(F.min(F.struct("_fewer", "postcode")).alias("_donor")).select(
        "id", F.col("_donor.postcode").alias("postcode")
    )
    lent = details.join(donors, KEYS).distinct().join(metrics, KEYS, "left").withColumnRenamed("postcode", "borrowed_from")
    lacking = listings.where(F.col("id").isNotNull()).join(covered, KEYS, "left_anti")
    borrowed = lacking.join(lent, "id")
    alone = lacking.join(donors.select("id"), "id", "left_anti").join(metrics, KEYS, "left")
    own = summary.summarise(listings, details_rows, review_rows, KEYS)
    columns = [*listings.columns, "website", *hours, *METRICS, "borrowed_from"]
    found = borrowed.select(*columns).unionByName(alone, allowMissingColumns=True)
    return own.unionByName(summary.zero_fill_metrics(found), allowMissingColumns=True).select(*columns)


def complete_summary(spark: SparkSession, base: str) -> DataFrame:
    """:func:`complete_listings` over the stored files, written as a table."""
    listings, details = typed_listing_rows(spark, base), tables.details_rows(spark, base)
    return materialise(complete_listings(listings, details, tables.review_rows(spark, base)), "complete_summary")


COMPLETE_SUMMARY_SQL = f"""
WITH {_TYPED_LISTINGS_CTE}, {_DETAILS_CTE}, {_METRICS_CTE},
covered AS (SELECT DISTINCT postcode, id FROM det),
donors AS (
  SELECT id, postcode FROM (
    SELECT c.id, c.postcode,
           row_number() OVER (PARTITION BY c.id ORDER BY coalesce(m.num_reviews, 0) DESC, c.postcode) AS place
    FROM covered c LEFT JOIN m ON c.postcode = m.postcode AND c.id = m.id)
  WHERE place = 1),
lent AS (
  SELECT DISTINCT d.postcode, d.id, d.website, {_HOURS_SELECT}
  FROM det d JOIN donors USING (postcode, id)),
lacking AS (
  SELECT * FROM typed l WHERE id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM covered c WHERE c.postcode = l.postcode AND c.id = l.id))
SELECT l.*, d.website, {_HOURS_SELECT}, {_ZERO_FILLED}, NULL AS borrowed_from
FROM typed l JOIN det d ON l.postcode = d.postcode AND l.id = d.id
LEFT JOIN m ON l.postcode = m.postcode AND l.id = m.id
UNION ALL
SELECT l.*, t.* EXCLUDE (postcode, id), {_ZERO_FILLED}, t.postcode AS borrowed_from
FROM lacking l LEFT JOIN lent t ON l.id = t.id
LEFT JOIN m ON coalesce(t.postcode, l.postcode) = m.postcode AND l.id = m.id
"""


def unrated_practices(spark: SparkSession, base: str) -> DataFrame:
    """Summary practices with no rating, telling apart those with no reviews."""
    listings = tables.listing_rows(spark, base)
    summary_keys = stored.listing_keys(listings).join(
        tables.details_rows(spark, base).select(*KEYS).distinct(), KEYS, "left_semi"
    )
    metrics = summary.review_metrics(tables.review_rows(spark, base).select(*KEYS, "rating"), KEYS)
    return (
        summary_keys.join(metrics, KEYS, "left")
        .where(F.col("max_rating").isNull())
        .select(
            *KEYS,
            F.coalesce(F.col("num_reviews"), F.lit(0).cast("bigint")).alias("num_reviews"),
            (F.coalesce(F.col("num_reviews"), F.lit(0)) > 0).alias("has_reviews"),
        )
    )


UNRATED_PRACTICES_SQL = f"""
WITH {_DETAILS_CTE}, {_METRICS_CTE},
k AS (SELECT DISTINCT {_LP} AS postcode, id FROM gp_listings WHERE id IS NOT NULL),
sk AS (SELECT * FROM k WHERE EXISTS (SELECT 1 FROM det WHERE det.postcode = k.postcode AND det.id = k.id))
SELECT sk.postcode, sk.id, coalesce(m.num_reviews, 0) AS num_reviews, coalesce(m.num_reviews, 0) > 0 AS has_reviews
FROM sk LEFT JOIN m ON sk.postcode = m.postcode AND sk.id = m.id
WHERE m.max_rating IS NULL
"""

# ---------------------------------------------------------------- quality checks


def cardinality_violations(spark: SparkSession, base: str) -> DataFrame:
    """Stored listings without exactly one details row for their key."""
    return quality.cardinality_violations(
        tables.listing_rows(spark, base), tables.details_rows(spark, base), KEYS
    )


CARDINALITY_VIOLATIONS_SQL = f"""
WITH {_DETAILS_CTE},
k AS (SELECT DISTINCT {_LP} AS postcode, id FROM gp_listings),
c AS (SELECT postcode, id, count(*) AS n FROM det GROUP BY ALL)
SELECT k.postcode, k.id, coalesce(c.n, 0) AS matches
FROM k LEFT JOIN c ON k.postcode = c.postcode AND k.id = c.id
WHERE coalesce(c.n, 0) <> 1
"""


def agreement_violations(spark: SparkSession, base: str) -> DataFrame:
    """Where a stored listing and its details disagree on name or address."""
    return quality.agreement_violations(
        tables.listing_rows(spark, base), tables.details_rows(spark, base), KEYS
    )


AGREEMENT_VIOLATIONS_SQL = f"""
WITH {_DETAILS_CTE},
l AS (SELECT {_LP} AS postcode, id, name, address FROM gp_listings),
p AS (SELECT l.postcode, l.id, l.name AS ln, l.address AS la, d.name AS dn, d.address AS da
      FROM l JOIN det d ON l.postcode = d.postcode AND l.id = d.id)
SELECT postcode, id, 'name' AS "column", ln AS listing_value, dn AS details_value FROM p WHERE ln <> dn
UNION ALL
SELECT postcode, id, 'address', la, da FROM p WHERE la <> da
"""


def violation_totals(spark: SparkSession, base: str) -> DataFrame:
    """Both data-quality checks counted over the stored files."""
    return quality.violation_totals(tables.listing_rows(spark, base), tables.details_rows(spark, base), KEYS)


VIOLATION_TOTALS_SQL = f"""
WITH {_DETAILS_CTE},
k AS (SELECT DISTINCT {_LP} AS postcode, id FROM gp_listings),
c AS (SELECT postcode, id, count(*) AS n FROM det GROUP BY ALL),
l AS (SELECT {_LP} AS postcode, id, name, address FROM gp_listings),
p AS (SELECT l.name AS ln, l.address AS la, d.name AS dn, d.address AS da
      FROM l JOIN det d ON l.postcode = d.postcode AND l.id = d.id)
SELECT 'cardinality' AS "check", count(*) AS checked,
       count(*) FILTER (WHERE coalesce(c.n, 0) <> 1) AS violations
FROM k LEFT JOIN c ON k.postcode = c.postcode AND k.id = c.id
UNION ALL
SELECT 'agreement', 2 * count(*),
       count(*) FILTER (WHERE ln <> dn) + count(*) FILTER (WHERE la <> da)
FROM p
"""
