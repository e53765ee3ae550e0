"""Jobs over search requests and stored fetches: demand, page choice and
crawl health, and which postcodes a rerun can reuse or still has to collect.

``base`` is the folder holding ``search_requests`` and ``web_pages`` (and,
for the rerun jobs, ``gp_listings``). ``*_SQL`` constants state each result
in SQL over the same tables (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from practice_atlas.functions.urls import LISTINGS_FILE_SUFFIX, SEARCH_BASE, file_postcode_sql
from practice_atlas.operators import fetches, requests, stored
from practice_atlas.sources import tables

_LP = file_postcode_sql("source_file", LISTINGS_FILE_SUFFIX)

_WANTED_CTE = """
norm AS (SELECT request_id, requested_at,
                CASE WHEN replace(postcode_text, ' ', '') <> '' THEN replace(postcode_text, ' ', '') END AS postcode
         FROM search_requests),
wanted AS (SELECT postcode, count(*) AS requests FROM norm WHERE postcode IS NOT NULL GROUP BY postcode)"""

_CHOSEN_CTE = """
ranked AS (SELECT url, page_id, fetched_at,
                  row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
           FROM web_pages WHERE http_status = 200),
chosen AS (SELECT url, page_id, fetched_at FROM ranked WHERE rn = 1)"""


def normalise_postcodes(spark: SparkSession, base: str) -> DataFrame:
    """Each typed request turned into the postcode the collector searches for."""
    return requests.normalise_postcodes(tables.search_requests(spark, base))


NORMALISE_POSTCODES_SQL = f"WITH {_WANTED_CTE} SELECT request_id, postcode FROM norm"


def requested_postcodes(spark: SparkSession, base: str) -> DataFrame:
    """How often and when each normalised postcode was requested."""
    return requests.requested_postcodes(tables.search_requests(spark, base))


REQUESTED_POSTCODES_SQL = f"""
WITH {_WANTED_CTE}
SELECT postcode, count(*) AS requests, min(requested_at) AS first_requested_at,
       max(requested_at) AS last_requested_at
FROM norm WHERE postcode IS NOT NULL GROUP BY postcode
"""


def postcode_case_clashes(spark: SparkSession, base: str) -> DataFrame:
    """Postcodes requested in several letter cases, searched separately."""
    return requests.postcode_case_clashes(tables.search_requests(spark, base))


POSTCODE_CASE_CLASHES_SQL = f"""
WITH {_WANTED_CTE}
SELECT upper(postcode) AS folded, list_sort(list(postcode)) AS spellings, sum(requests) AS requests
FROM wanted GROUP BY 1 HAVING count(*) >= 2
"""


def new_postcodes_to_collect(spark: SparkSession, base: str) -> DataFrame:
    """Requested postcodes with no stored listings file yet."""
    wanted = requests.wanted_postcodes(tables.search_requests(spark, base))
    return requests.new_postcodes(wanted, tables.listing_rows(spark, base))


NEW_POSTCODES_TO_COLLECT_SQL = f"""
WITH {_WANTED_CTE}, s AS (SELECT DISTINCT {_LP} AS postcode FROM gp_listings)
SELECT postcode, requests FROM wanted WHERE postcode NOT IN (SELECT postcode FROM s)
"""


def reused_listings(spark: SparkSession, base: str) -> DataFrame:
    """Stored listing rows a rerun reuses because their postcode was requested again."""
    wanted = requests.wanted_postcodes(tables.search_requests(spark, base))
    typed = stored.typed_listings(tables.listing_rows(spark, base))
    return typed.join(wanted.select("postcode"), "postcode", "left_semi")


REUSED_LISTINGS_SQL = f"""
WITH {_WANTED_CTE},
typed AS (
  SELECT {_LP} AS postcode, id, name, nhs_url, address, phone_number,
         CASE WHEN regexp_matches(distance_miles, '^[0-9]+(\\.[0-9]+)?$')
              THEN CAST(distance_miles AS DOUBLE) END AS distance_miles,
         is_in_catchment
  FROM gp_listings)
SELECT * FROM typed WHERE postcode IN (SELECT postcode FROM wanted)
"""


def latest_page_fetches(spark: SparkSession, base: str) -> DataFrame:
    """For every fetched URL, the stored fetch that stands for it."""
    return fetches.latest_fetches(tables.web_pages(spark, base))


LATEST_PAGE_FETCHES_SQL = f"""
WITH {_CHOSEN_CTE},
c AS (SELECT url, count(*) AS fetches, count(*) FILTER (WHERE http_status <> 200) AS failed_fetches
      FROM web_pages GROUP BY url)
SELECT c.url, chosen.page_id, chosen.fetched_at, c.fetches, c.failed_fetches
FROM c LEFT JOIN chosen USING (url)
"""


def fetch_status_counts(spark: SparkSession, base: str, search_base: str = SEARCH_BASE) -> DataFrame:
    """Stored fetches by page kind and HTTP status."""
    return fetches.fetch_status_counts(tables.web_pages(spark, base), search_base)


FETCH_STATUS_COUNTS_SQL = f"""
SELECT CASE WHEN starts_with(url, '{SEARCH_BASE}') THEN 'search'
            WHEN ends_with(url, '/contact-details-and-opening-times') THEN 'details'
            WHEN ends_with(url, '/ratings-and-reviews') THEN 'reviews' ELSE 'other' END AS kind,
       http_status, count(*) AS fetches, count(DISTINCT url) AS urls,
       count(*) FILTER (WHERE html IS NULL) AS html_missing
FROM web_pages GROUP BY 1, 2
"""


def stale_pages(spark: SparkSession, base: str) -> DataFrame:
    """URLs whose most recent fetch failed."""
    return fetches.stale_pages(tables.web_pages(spark, base))


STALE_PAGES_SQL = """
WITH a AS (SELECT url, max(fetched_at) AS last_attempt_at,
                  max(fetched_at) FILTER (WHERE http_status = 200) AS last_ok_at
           FROM web_pages GROUP BY url),
s AS (SELECT url, http_status,
             row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM web_pages)
SELECT a.url, a.last_ok_at, a.last_attempt_at, s.http_status AS last_status
FROM a JOIN s ON s.url = a.url AND s.rn = 1
WHERE a.last_ok_at IS NULL OR a.last_ok_at < a.last_attempt_at
"""


def page_lookup(spark: SparkSession, base: str, search_base: str = SEARCH_BASE) -> DataFrame:
    """Each requested postcode's search page resolved to its stored fetch."""
    wanted = requests.wanted_postcodes(tables.search_requests(spark, base))
    latest = fetches.latest_fetches(tables.web_pages(spark, base).select("url", "page_id", "fetched_at", "http_status"))
    return fetches.page_lookup(wanted, latest, search_base)


PAGE_LOOKUP_SQL = f"""
WITH {_WANTED_CTE}, {_CHOSEN_CTE}
SELECT w.postcode, '{SEARCH_BASE}' || w.postcode AS url, chosen.page_id, chosen.fetched_at,
       chosen.page_id IS NOT NULL AS found
FROM wanted w LEFT JOIN chosen ON chosen.url = '{SEARCH_BASE}' || w.postcode
"""
