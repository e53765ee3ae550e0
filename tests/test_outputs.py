import os
import tempfile

import pytest
from compare import normalise
from pyspark.sql import functions as F
from pyspark.sql import types as T

from practice_atlas import schemas
from practice_atlas.operators import summary
from practice_atlas.plans import collect, outputs, stored_files
from practice_atlas.session import require_shared
from practice_atlas.sources import tables


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "odd")


def same_rows(a, b):
    assert normalise(a.collect()) == normalise(b.collect())


def test_listings_csv_roundtrip(spark, base):
    same_rows(outputs.listings_csv_roundtrip(spark, base), stored_files.typed_listing_files(spark, base))


def test_csv_keeps_quotes_breaks_spaces_and_empty_strings(spark):
    # made-up listing rows with awkward text
    rows = [
        ("ZZ1", "A1", 'Say "hi", then\nleave', "u", "  padded  ", "0123", 1.5, True),
        ("ZZ1", "A2", "", "u", None, "", None, False),
        ("zz1", None, "Meddygfa Llŷn", "u", "x,y", None, 0.0, None),
    ]
    df = spark.createDataFrame(rows, schemas.with_postcode(schemas.LISTINGS))
    out = tempfile.mkdtemp(prefix="csv-")
    outputs.write_listings(df, out + "/t")
    same_rows(outputs.read_listings(spark, out + "/t").select(*df.columns), df)


def test_summary_csv_roundtrip_replaces_only_written_postcodes(spark, base):
    want = stored_files.summarise_postcode_files(spark, base)
    same_rows(outputs.summary_csv_roundtrip(spark, base), want)
    out = tempfile.mkdtemp(prefix="summary-") + "/t"
    outputs.write_summary(want, out)
    one = want.where(F.col("postcode") == "QA11AA").withColumn("website", F.lit("changed"))
    merged = outputs.upsert_summary(spark, out, one)
    others = want.where(F.col("postcode") != "QA11AA")
    same_rows(merged.where(F.col("postcode") != "QA11AA"), others)
    assert {r["website"] for r in merged.where(F.col("postcode") == "QA11AA").collect()} == {"changed"}
    # an empty update changes nothing
    same_rows(outputs.upsert_summary(spark, out, one.limit(0)), merged)


def test_upsert_summary_by_postcode(spark, base):
    stored = stored_files.summarise_postcode_files(spark, base)
    update = collect.pages_to_summary(spark, base)
    updated = {r["postcode"] for r in update.select("postcode").distinct().collect()}
    got = outputs.upsert_summary_by_postcode(spark, base)
    want = update.unionByName(stored.where(~F.col("postcode").isin(list(updated)))).select(*schemas.SUMMARY_COLUMNS)
    same_rows(got, want)


def test_pages_vs_files_diff_is_the_multiset_difference(spark, base):
    diff = outputs.pages_vs_files_diff(spark, base)
    assert diff.columns == ["side", *schemas.SUMMARY_COLUMNS]
    pages = collect.pages_to_summary(spark, base)
    files_ = stored_files.summarise_postcode_files(spark, base)
    both = pages.select("postcode").distinct().join(files_.select("postcode").distinct(), "postcode")
    p = normalise(pages.join(both, "postcode", "left_semi").collect())
    f = normalise(files_.join(both, "postcode", "left_semi").collect())
    from collections import Counter

    cp, cf = Counter(p), Counter(f)
    want = sorted([("pages", *r) for r in (cp - cf).elements()] + [("files", *r) for r in (cf - cp).elements()], key=repr)
    assert normalise(diff.collect()) == want


def test_run_collection_writes_every_table(spark, base):
    out = tempfile.mkdtemp(prefix="collection-") + "/run"
    paths = outputs.run_collection(spark, base, out)
    same_rows(outputs.read_summary(spark, paths["summary"]),
              collect.pages_to_summary(spark, base).select(*schemas.SUMMARY_COLUMNS))
    same_rows(outputs.read_listings(spark, paths["listings"]).select(*collect.LISTING_COLUMNS),
              collect.collect_postcodes(spark, base))
    assert spark.read.json(paths["errors"]).count() == collect.collect_errors(spark, base).count()
    assert spark.read.json(paths["reviews"]).count() == collect.collect_reviews(spark, base).count()
    for name in ["cardinality_violations", "agreement_violations", "details"]:
        assert os.path.isdir(paths[name])


def test_stopped_collection_keeps_finished_postcodes(spark, base):
    out = tempfile.mkdtemp(prefix="collection-") + "/run"
    whole = collect.resume_collection(spark, base)
    postcodes = sorted(r["postcode"] for r in whole.select("postcode").distinct().collect())
    half = whole.where(F.col("postcode").isin(postcodes[::2])).withColumn("phone_number", F.lit("kept"))
    outputs.write_listings(half, out + "/listings")  # all that a stopped run left
    kept = {p: os.stat(f"{out}/listings/postcode={p}").st_mtime_ns for p in postcodes[::2]}
    paths = outputs.run_collection(spark, base, out, resume=True)
    phone = F.when(F.col("postcode").isin(postcodes[::2]), "kept").otherwise(F.col("phone_number"))
    want = whole.withColumn("phone_number", phone)
    same_rows(outputs.read_listings(spark, paths["listings"]).select(*want.columns), want)
    assert kept == {p: os.stat(f"{out}/listings/postcode={p}").st_mtime_ns for p in postcodes[::2]}
    assert outputs.read_summary(spark, paths["summary"]).where("phone_number = 'kept'").count() > 0


def test_jobs_return_what_they_wrote(spark, base):
    same_rows(outputs.collect_postcodes(spark, base), collect.collect_postcodes(spark, base))
    same_rows(outputs.resume_collection(spark, base), collect.resume_collection(spark, base))
    same_rows(outputs.pages_to_summary(spark, base), collect.pages_to_summary(spark, base))
    same_rows(outputs.summarise_postcode_files(spark, base), stored_files.summarise_postcode_files(spark, base))
    assert outputs.stored_details_both_ways(spark, base).count() == tables.details_rows(spark, base).count()


def test_strict_summary_of_sound_files_is_written(spark):
    # one practice, made up for the test
    base = tempfile.mkdtemp(prefix="sound-")

    def store(name, suffix, schema, *row):
        rows = spark.createDataFrame([(f"raw/ZZ11AA{suffix}", *row)], "source_file string, " + schema)
        rows.write.parquet(f"{base}/{name}.parquet")

    store("gp_listings", "_gp_surgeries.csv", "id string, name string, nhs_url string, address string, "
          "phone_number string, distance_miles string, is_in_catchment boolean", "A", "Elm", "u", "", "01", "0.5", True)
    store("surgery_details", "_surgery_details.json",
          f"name string, address string, website string, opening_times {schemas.OPENING_TIMES.simpleString()}, id string",
          "Elm", "", "w", ("9 to 5",) * 7, "A")
    store("surgery_reviews", "_surgery_reviews.json", "id string, rating bigint", "A", 4)
    got = outputs.strict_summary_gate(spark, base).collect()
    assert [tuple(r) for r in got] == [
        ("ZZ11AA", "A", "Elm", "u", "", "01", 0.5, True, "w", *["9 to 5"] * 7, 1, 4.0, 4, 4)
    ]


def test_local_work_folder_is_refused_on_a_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        require_shared("spark://host:7077", "file:/warehouse/_checkpoints")
    require_shared("local[4]", "file:/warehouse/_checkpoints")
    require_shared("yarn", "hdfs://store/warehouse/_checkpoints")


def test_summary_without_rows_is_read_back(spark):
    out = tempfile.mkdtemp(prefix="empty-summary-") + "/t"
    outputs.write_summary(spark.createDataFrame([], schemas.SUMMARY), out)
    back = outputs.read_summary(spark, out)
    assert back.columns == schemas.SUMMARY_COLUMNS and back.count() == 0


def listing_rows(spark, postcodes):
    # made-up listings, one for each postcode
    rows = [(p, f"A{i}", 'The "Elm"', "u", " 1, High St\n", "020", 0.5, True) for i, p in enumerate(postcodes)]
    return spark.createDataFrame(rows, schemas.with_postcode(schemas.LISTINGS))


def test_partitions_of_another_writer_are_not_mixed_with_new_rows(spark):
    rows, out = listing_rows(spark, ["AB1"]), tempfile.mkdtemp(prefix="mixed-") + "/t"
    rows.write.partitionBy("postcode").csv(out, header=True)
    with pytest.raises(Exception, match="another writer"):
        outputs.write_listings(rows, out, replace_partitions_only=True)


def test_folders_of_a_table_are_listed_once_by_few_tasks(spark):
    out = tempfile.mkdtemp(prefix="many-") + "/t"
    outputs.write_listings(listing_rows(spark, [f"AB{i}" for i in range(60)]), out)
    spark.sparkContext.setJobGroup("open_table", "")
    try:
        outputs.read_listings(spark, out)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("open_table") for s in status.getJobInfo(job).stageIds]
    tasks = [status.getStageInfo(s).numTasks for s in stages]
    assert sum(tasks) <= 4 * spark.sparkContext.defaultParallelism + 1
