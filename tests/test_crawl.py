import os

import pytest
from compare import assert_same

from practice_atlas.plans import crawl

CASES = [
    ("normalise_postcodes", crawl.normalise_postcodes, crawl.NORMALISE_POSTCODES_SQL),
    ("requested_postcodes", crawl.requested_postcodes, crawl.REQUESTED_POSTCODES_SQL),
    ("postcode_case_clashes", crawl.postcode_case_clashes, crawl.POSTCODE_CASE_CLASHES_SQL),
    ("new_postcodes_to_collect", crawl.new_postcodes_to_collect, crawl.NEW_POSTCODES_TO_COLLECT_SQL),
    ("reused_listings", crawl.reused_listings, crawl.REUSED_LISTINGS_SQL),
    ("latest_page_fetches", crawl.latest_page_fetches, crawl.LATEST_PAGE_FETCHES_SQL),
    ("fetch_status_counts", crawl.fetch_status_counts, crawl.FETCH_STATUS_COUNTS_SQL),
    ("stale_pages", crawl.stale_pages, crawl.STALE_PAGES_SQL),
    ("page_lookup", crawl.page_lookup, crawl.PAGE_LOOKUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), base, sql)


def test_normalise_keeps_case_and_other_spaces(spark):
    from practice_atlas.operators.requests import normalise_postcodes

    rows = [(1, " qa1 1aa"), (2, "QA1 1AA"), (3, "QA1\t1AA"), (4, "QA1 1AA"), (5, "   "), (6, None), (7, "")]
    df = spark.createDataFrame(rows, "request_id bigint, postcode_text string")
    got = dict(normalise_postcodes(df).collect())
    assert got == {1: "qa11aa", 2: "QA11AA", 3: "QA1\t1AA", 4: "QA1 1AA", 5: None, 6: None, 7: None}
