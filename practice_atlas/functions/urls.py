"""Page URLs of the directory and the postcode encoded in stored file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Where the directory serves the results page of a postcode search.
SEARCH_BASE = "https://directory.example/service-search/find-a-gp/results/"

# Suffixes of a practice's contact and reviews pages, appended to its URL.
CONTACT_SUFFIX = "/contact-details-and-opening-times"
REVIEWS_SUFFIX = "/ratings-and-reviews"

# Suffixes of the three files the collector writes per postcode.
LISTINGS_FILE_SUFFIX = "_gp_surgeries.csv"
DETAILS_FILE_SUFFIX = "_surgery_details.json"
REVIEWS_FILE_SUFFIX = "_surgery_reviews.json"


def search_url(postcode: Column, base: str = SEARCH_BASE) -> Column:
    return F.concat(F.lit(base), postcode)


def contact_url(nhs_url: Column) -> Column:
    """Practice URL followed by the contact suffix, nothing trimmed."""
    return F.concat(nhs_url, F.lit(CONTACT_SUFFIX))


def reviews_url(nhs_url: Column) -> Column:
    return F.concat(nhs_url, F.lit(REVIEWS_SUFFIX))


def page_kind(url: Column, base: str = SEARCH_BASE) -> Column:
    """'search', 'details', 'reviews' or 'other'."""
    return (
        F.when(url.startswith(base), F.lit("search"))
        .when(url.endswith(CONTACT_SUFFIX), F.lit("details"))
        .when(url.endswith(REVIEWS_SUFFIX), F.lit("reviews"))
        .otherwise(F.lit("other"))
    )


def file_postcode(source_file: Column, suffix: str) -> Column:
    """Postcode of a stored file: the file name (after the last ``/``) before
    ``suffix``, with every U+0020 space deleted; case is kept. Null when the
    name does not end in ``suffix``."""
    # Stored reviews repeat the name in every row, so it is cut without regular expressions.
    leaf = F.substring_index(source_file, "/", -1)
    name = F.substr(leaf, F.lit(1), F.length(leaf) - F.lit(len(suffix)))
    return F.when(source_file.endswith(suffix), F.replace(name, F.lit(" "), F.lit("")))


def file_postcode_sql(column: str, suffix: str) -> str:
    """The same rule as :func:`file_postcode` in SQL shared by Spark and DuckDB."""
    pattern = "([^/]*)" + suffix.replace(".", "\\.") + "$"
    return f"replace(regexp_extract({column}, '{pattern}', 1), ' ', '')"
