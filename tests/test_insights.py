"""Reports about practices against plain-Python versions, on made-up rows and on
the stored odd rows."""

import datetime as dt
import itertools
import json
import math
import os
import random
import re
import subprocess
import sys
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction

import duckdb
import pytest
from compare import assert_same, normalise
from pyspark import cloudpickle

from practice_atlas import schemas
from practice_atlas.functions.urls import REVIEWS_SUFFIX
from practice_atlas.operators import extract
from practice_atlas.plans import collect, insights, raw_folder, stored_files
from practice_atlas.sources import raw_files, tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_complete_summary(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = stored_files.complete_summary(spark, base)
    assert_same(got, base, stored_files.COMPLETE_SUMMARY_SQL)
    assert got.where("borrowed_from is not null").count() > 0


def test_closures(spark):
    rng = random.Random(2)
    wanted = [(f"P{i}", i + 1) for i in range(40)]
    listings = [(p, rng.choice("ABCDE"), rng.choice([None, 0.5, 1.0, 2.5]), rng.random() < 0.8) for p, _ in wanted for _ in range(rng.randrange(6))]
    near = defaultdict(dict)
    for p, practice, miles, inside in listings:
        if inside:
            near[p][practice] = min((near[p].get(practice, math.inf), math.inf if miles is None else miles))
    turned = defaultdict(list)
    for p, found in near.items():
        for practice in found:
            others = sorted((m, i) for i, m in found.items() if i != practice)
            turned[practice, others[0][1] if others else None].append((dict(wanted)[p], others[0][0] if others else math.inf))
    want = []
    for key, rows in turned.items():
        known = [m for _, m in rows if m < math.inf]
        want.append((*key, len(rows), sum(n for n, _ in rows), sum(known) / len(known) if known else None))
    got = insights.closures(
        spark.createDataFrame(wanted, "postcode string, requests bigint"),
        spark.createDataFrame(listings, "postcode string, id string, distance_miles double, is_in_catchment boolean"),
    )
    assert normalise(got.collect()) == normalise(want)


def test_open_stretches(spark):
    times = ["8am to 1pm 2pm to 6pm", "1pm to 2pm", "10pm to 2am", "9am to 9am", "Closed", None, "6pm to 8pm"]
    rng = random.Random(3)
    details = [(f"G{i}", f"u{i}", tuple(rng.choice(times) for _ in range(7))) for i in range(8)]
    listings = [(f"P{i % 9}", *rng.choice(details)[:2], rng.random() < 0.8) for i in range(40)]
    hours_type = ", ".join(f"{d}: string" for d in schemas.WEEKDAYS)
    periods = {"8am to 1pm 2pm to 6pm": [(480, 780), (840, 1080)], "1pm to 2pm": [(780, 840)], "10pm to 2am": [(1320, 1560)],
               "9am to 9am": [(540, 1980)], "6pm to 8pm": [(1080, 1200)]}
    want = []
    for p in {row[0] for row in listings}:
        practices = {row[1] for row in listings if row[0] == p and row[3]}
        open_ = [set() for _ in range(7 * 1440)]  # who is open in each minute
        for g, _, week in details:
            if g in practices:
                for day, text in enumerate(week):
                    for start, end in periods.get(text, []):
                        for minute in range(day * 1440 + start, day * 1440 + end):
                            open_[minute % len(open_)].add(g)
        for is_open, run in itertools.groupby(range(len(open_)), key=lambda m: bool(open_[m])):
            if is_open:
                run = list(run)
                want.append((p, run[0], run[-1] + 1, len(set().union(*(open_[m] for m in run)))))
    got = insights.open_stretches(
        spark.createDataFrame(listings + listings[:5], "postcode string, id string, nhs_url string, is_in_catchment boolean"),
        spark.createDataFrame(details, f"id string, nhs_url string, opening_times struct<{hours_type}>"),
    )
    assert normalise(got.collect()) == normalise(want)


def test_turning_points(spark):
    rng = random.Random(4)
    rows = [(f"G{i % 12}", rng.choice([None, 1, 3, 3, 5]) if i % 12 else 3, rng.choice([None, *(f"{d:02}/0{d % 3 + 1}/202{d % 2}" for d in range(1, 9))])) for i in range(300)]
    rows += [("tie", r, f"0{i}/01/2020") for i, r in enumerate((1, 5, 1), 1)] + [("one", 4, "01/01/2020")]
    by_id = defaultdict(list)
    for i, rating, date in rows:
        if rating is not None and date is not None:
            by_id[i].append((dt.datetime.strptime(date, "%d/%m/%Y").date(), rating))
    want = []
    for i, own in by_id.items():
        best = (0, None)
        for day in sorted({d for d, _ in own})[1:]:
            a, b = [r for d, r in own if d < day], [r for d, r in own if d >= day]
            gain = Fraction((len(b) * sum(a) - len(a) * sum(b)) ** 2, len(a) * len(b))
            if gain > best[0]:
                best = (gain, (i, day, len(a), sum(a) / len(a), len(b), sum(b) / len(b)))
        if best[1]:
            want.append(best[1])
    got = insights.turning_points(spark.createDataFrame(rows, "id string, rating bigint, review_date string"))
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 5


def test_workers_need_no_installed_package(tmp_path):
    code = cloudpickle.dumps(insights._greatest_gain)
    load = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'practice_atlas' not in sys.modules"
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", load], input=code, cwd=tmp_path, env=environment, check=True)


def plain_words(text):
    """Runs of letters and marks, character by character."""
    runs = itertools.groupby(text, key=lambda c: unicodedata.category(c)[0] in "LM")
    return {"".join(run).lower() for is_word, run in runs if is_word}


def test_telling_words(spark):
    said = ["Kind staff", "kind, STAFF!", "long wait", "Écoute bien", "ecoute", "wait_wait 2 long", None, "écran naïve"]
    rng = random.Random(5)
    rows = [(f"G{i % 7}", rng.choice(said), rng.choice(said)) for i in range(120)] + [("quiet", None, None)]
    found, practices = Counter(), Counter()
    for i, title, content in rows:
        found.update((i, w) for w in plain_words(f"{title or ''} {content or ''}"))
    practices.update(w for _, w in found)
    want = []
    for i in {r[0] for r in rows}:
        scores = [(-round(n * math.log(8 / practices[w]), 9), w, n) for (j, w), n in found.items() if i == j and n >= 2 and practices[w] < 8]
        want += [(i, w, n, practices[w], -score) for score, w, n in sorted(scores)[:3]]
    got = insights.telling_words(spark.createDataFrame(rows, "id string, review_title string, review_content string"), most=3)
    assert normalise(got.collect()) == normalise(want)


def test_review_archive(spark, data_root):
    base = os.path.join(data_root, "odd")
    rows = lambda sql: duckdb.sql(sql.replace("@", base + "/")).fetchall()
    copies = defaultdict(set)
    fields = "id, rating, review_title, review_date, review_content"
    for source, *review in rows(f"select source_file, {fields} from '@surgery_reviews.parquet'"):
        copies[tuple(review)].add(("stored", source))
    for source, text in rows("select source_file, content from '@raw_files.parquet' where source_file like '%surgery_reviews.json'"):
        try:
            found = json.loads(text or "")
        except ValueError:
            continue
        for r in found:
            copies[tuple(r.get(f) for f in fields.split(", "))].add(("file", source))
    ids = defaultdict(set)
    for practice, url in rows("select distinct id, nhs_url from '@gp_listings.parquet' where id is not null and nhs_url is not null"):
        ids[url + REVIEWS_SUFFIX].add(practice)
    # The reviews of each fetch come from the page reader, which has its own tests.
    pages = extract.read_pages(extract.successful_fetches(tables.web_pages(spark, base), "reviews"), "reviews", keep=("page_id", "url"))
    for r in extract.reviews_from(pages, keep=("page_id", "url")).collect():
        for practice in ids[r.url]:
            copies[practice, r.rating, r.review_title, r.review_date, r.review_content].add(("page", r.page_id))
    want = [(*review, len(found)) for review, found in copies.items() if review[0] is not None and any(v is not None for v in review[1:])]
    got = insights.review_archive(spark, base)
    assert normalise(got.drop("review_response").collect()) == normalise(want)
    assert got.where("review_response is not null").count() > 0


def test_summary_files_give_back_the_summary(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    (tmp_path / "other.csv").write_text("stays")
    for _ in range(2):
        got = raw_folder.export_summary_files(spark, base, str(tmp_path)).collect()
    want = collect.pages_to_summary(spark, base).collect()
    per_postcode = Counter(r.postcode for r in want)
    assert {(r.summary_file, r.records) for r in got} == {(f"processed/{p}_surgery_summaries.csv", n) for p, n in per_postcode.items()}
    assert sorted(os.listdir(tmp_path)) == sorted([os.path.basename(r.summary_file) for r in got] + ["other.csv"])
    files = [(name.removesuffix("_surgery_summaries.csv"), (tmp_path / name).read_bytes().decode())
             for name in os.listdir(tmp_path) if name != "other.csv"]
    read = spark.createDataFrame(files, "postcode string, content string").select("postcode", raw_files.csv_records("content").alias("r")).collect()
    columns = [c for c in schemas.SUMMARY_COLUMNS if c != "postcode"]
    text = lambda v: None if v is None else str(v).lower() if isinstance(v, bool) else str(v)
    assert all(r.r[0] == columns for r in read)
    assert Counter((r.postcode, *row) for r in read for row in r.r[1:]) == Counter((r.postcode, *[text(r[c]) for c in columns]) for r in want)
