"""The collector's files written and summarised (files, practices and pages
are made up for the tests)."""

import json
import os
import tempfile

import pytest
from compare import normalise

from practice_atlas import schemas
from practice_atlas.operators import stored
from practice_atlas.plans import collect, outputs, raw_folder
from practice_atlas.sources import raw_files

HEADER = "id,name,nhs_url,address,phone_number,distance_miles,is_in_catchment\n"
HOURS = {day: "9 to 5" for day in schemas.WEEKDAYS}


def details(**names):
    return json.dumps([
        {"id": i, "name": n, "address": None, "website": f"{i}.example", "opening_times": HOURS | {"bank holiday": "x"}}
        for i, n in names.items()
    ], indent=1)


REVIEWS = json.dumps([{"id": "P2", "rating": n} for n in (2, 5)])

SOUND = {
    "QA11AA_gp_surgeries.csv": HEADER
    + 'P1,"Hill, The",https://directory.example/p1,"1 High St\nTown",01234 5,0.5,true\n'
    + "P2,Dale,https://directory.example/p2,2 Low St,0999,1.5,False\n",
    "QA11AA_surgery_details.json": details(P1="Hill, The", P2="Dale"),
    "QA11AA_surgery_reviews.json": REVIEWS,
    # columns in another order, one missing; an empty text and a null
    "QB22BB_gp_surgeries.csv": 'name,id,is_in_catchment,nhs_url,address,distance_miles\nDale,P2,true,,"",2.0\n',
    "QB22BB_surgery_details.json": details(P2="Dale"),
    "QB22BB_surgery_reviews.json": "[]",
}
ONE = HEADER + "P2,Dale,u,a,1,1,true\n"
REJECTED = {
    "missing": {"gp_surgeries.csv": ONE, "surgery_reviews.json": "[]"},
    "cut": {"gp_surgeries.csv": ONE, "surgery_details.json": details(P2="Dale"), "surgery_reviews.json": REVIEWS[:-9]},
    "twice": {"gp_surgeries.csv": ONE, "surgery_details.json": details(P2="Dale"), "surgery_reviews.json": "[][]"},
    "object": {"gp_surgeries.csv": ONE, "surgery_details.json": details(P2="Dale"), "surgery_reviews.json": "{}"},
    "name": {"gp_surgeries.csv": ONE, "surgery_details.json": details(P2="DALE"), "surgery_reviews.json": "[]"},
    "count": {"gp_surgeries.csv": ONE, "surgery_details.json": details(P3="Dale"), "surgery_reviews.json": "[]"},
}


def test_listings_files_are_read_by_their_own_headers(spark, tmp_path):
    odd = {
        "QC1_gp_surgeries.csv": '\ufeffname,"id","say ""so""",is_in_catchment\r\n"A ""b"", c",007,x,TRUE\r\n"two\nlines","",,no\r\n',
        "QC2_gp_surgeries.csv": HEADER,
        "QC3_gp_surgeries.csv": "",
        "QC4_gp_surgeries.csv": "other\n1\n",
        "QC 5_gp_surgeries.csv": HEADER + " P1 ,id,name,,,1.50,false\n" * 2 + HEADER,
    }
    for name, text in (SOUND | odd | {"notes.csv": "1,2,3,4,5,6,7,8,9\n"}).items():
        (tmp_path / name).write_text(text, newline="")
    got = raw_files.folder_listings(spark, str(tmp_path))
    rows = normalise(got.where("postcode != 'QC1'").collect())
    assert rows == normalise(raw_files.listing_rows(raw_files.parse(raw_files.read_folder(spark, str(tmp_path)))).where("postcode != 'QC1'").collect())
    assert len(rows) == 7
    first = got.where("postcode = 'QC1'").select("id", "name", "address", "is_in_catchment").collect()
    assert {tuple(r) for r in first} == {("007", 'A "b", c', None, True), ("", "two\nlines", None, None)}

    (tmp_path / "QC6_gp_surgeries.csv").write_text("id,name\n1,2,3\n")
    with pytest.raises(Exception, match="more values than its header"):
        raw_files.folder_listings(spark, str(tmp_path)).collect()


def test_summary_of_no_files_is_empty(spark):
    none = spark.createDataFrame([], "source_file string, content string")
    assert outputs.read_summary(spark, raw_folder.run_raw_summary(spark, none)["summary"]).count() == 0


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "odd")


def contents(spark, folder):
    """What the files in ``folder`` hold, repeated rows included."""
    parsed = raw_files.parse(raw_files.read_folder(spark, folder))
    return (
        normalise(stored.typed_listings(raw_files.listing_rows(parsed)).collect()),
        normalise(raw_files.object_rows(parsed, "details").collect()),
        normalise(raw_files.object_rows(parsed, "reviews").collect()),
    )


def test_exported_files_give_back_the_collection(spark, base):
    out = tempfile.mkdtemp(prefix="export-")
    got = {r["source_file"]: r["records"] for r in raw_folder.export_postcode_files(spark, base, out).collect()}
    assert got.keys() == {f"raw/{name}" for name in os.listdir(out + "/raw") if not name.startswith(".")}
    c = collect.collect(spark, base)
    listed = c.listings.select("postcode", "id", "nhs_url")
    want = (
        normalise(c.listings.collect()),
        normalise(listed.join(c.details, ["id", "nhs_url"]).select("postcode", *schemas.DETAILS.fieldNames()).collect()),
        normalise(listed.join(c.reviews, ["id", "nhs_url"]).select("postcode", *schemas.REVIEWS.fieldNames()).collect()),
    )
    assert contents(spark, out + "/raw") == want
    assert [sum(n for f, n in got.items() if f.endswith(s)) for s in raw_files.SUFFIXES.values()] == [len(w) for w in want]

    # Started again after a stop: a listings file that is there is used as it is.
    stopped = tempfile.mkdtemp(prefix="export-")
    os.mkdir(stopped + "/raw")
    name = next(f for f in sorted(got) if f.endswith("csv"))
    with open(f"{stopped}/{name}", "w") as kept:
        kept.write(HEADER + "Z1,Kept,https://directory.example/none,,,,true\n")
    again = {r["source_file"]: r["records"] for r in raw_folder.export_postcode_files(spark, base, stopped).collect()}
    assert again.keys() == got.keys() and again[name] == 1
    assert {f: n for f, n in again.items() if f[:12] != name[:12]} == {f: n for f, n in got.items() if f[:12] != name[:12]}
