import os

import pyarrow.parquet as pq
import pytest
from compare import assert_same

from practice_atlas.plans import stored_files as sf

CASES = [
    ("select_postcode", sf.select_postcode, sf.SELECT_POSTCODE_SQL),
    ("typed_listing_files", sf.typed_listing_files, sf.TYPED_LISTING_FILES_SQL),
    ("flatten_opening_hours", sf.flatten_opening_hours, sf.FLATTEN_OPENING_HOURS_SQL),
    ("listing_counts", sf.listing_counts, sf.LISTING_COUNTS_SQL),
    ("practice_postcodes", sf.practice_postcodes, sf.PRACTICE_POSTCODES_SQL),
    ("duplicate_listing_rows", sf.duplicate_listing_rows, sf.DUPLICATE_LISTING_ROWS_SQL),
    ("listing_field_completeness", sf.listing_field_completeness, sf.LISTING_FIELD_COMPLETENESS_SQL),
    ("child_page_urls", sf.child_page_urls, sf.CHILD_PAGE_URLS_SQL),
    ("orphan_details", sf.orphan_details, sf.ORPHAN_DETAILS_SQL),
    ("orphan_reviews", sf.orphan_reviews, sf.ORPHAN_REVIEWS_SQL),
    ("details_drift", sf.details_drift, sf.DETAILS_DRIFT_SQL),
    ("review_copy_drift", sf.review_copy_drift, sf.REVIEW_COPY_DRIFT_SQL),
    ("with_details", sf.with_details, sf.WITH_DETAILS_SQL),
    ("review_metrics", sf.review_metrics, sf.REVIEW_METRICS_SQL),
    ("with_review_metrics", sf.with_review_metrics, sf.WITH_REVIEW_METRICS_SQL),
    ("summarise_postcode_files", sf.summarise_postcode_files, sf.SUMMARISE_POSTCODE_FILES_SQL),
    ("listings_by_postcode", sf.listings_by_postcode, sf.TYPED_LISTING_FILES_SQL),
    ("unrated_practices", sf.unrated_practices, sf.UNRATED_PRACTICES_SQL),
    ("cardinality_violations", sf.cardinality_violations, sf.CARDINALITY_VIOLATIONS_SQL),
    ("agreement_violations", sf.agreement_violations, sf.AGREEMENT_VIOLATIONS_SQL),
    ("violation_totals", sf.violation_totals, sf.VIOLATION_TOTALS_SQL),
]


def test_one_postcode_reads_a_small_part_of_the_table(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(sf, "GROUP_BYTES", 4096)
    base, out = os.path.join(data_root, "sf0.01"), str(tmp_path / "listings")
    sf.store_by_postcode(spark, base, out)
    found = sf.find_postcode(spark, out, sf.DEFAULT_POSTCODE)
    assert_same(found, base, f"SELECT * FROM ({sf.TYPED_LISTING_FILES_SQL}) WHERE postcode = '{sf.DEFAULT_POSTCODE}'")
    assert "EqualTo(postcode,QA11AA)" in found._jdf.queryExecution().toString()
    groups = [pq.ParquetFile(part).metadata.row_group(i).column(0).statistics
              for part in (tmp_path / "listings").glob("*.parquet") for i in range(pq.ParquetFile(part).metadata.num_row_groups)]
    assert len(groups) >= 4 and sum(g.min <= sf.DEFAULT_POSTCODE <= g.max for g in groups) <= 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), base, sql)
