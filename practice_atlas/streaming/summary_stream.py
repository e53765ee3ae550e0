"""The comparison table kept current while requests and fetched pages arrive.

Requests and successful fetches flow through three steps that keep their facts
in Spark's state store (see :mod:`practice_atlas.streaming.keyed_state`): by
postcode, by practice URL and by practice id. A micro-batch looks up the keys
it brings and those that they change, however many pages are already known.
What comes out are the changed practices of each postcode, which replace
their rows in the summary table, and the current problems of the search and
practice pages that requested postcodes need. Everything else stays as it is.

The result tables are :class:`~practice_atlas.streaming.tables.KeyedTable`
tables. A batch that was stopped partway is replayed from the state before it,
gives the same rows and replaces the same keys.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from practice_atlas import schemas
from practice_atlas.functions.text import normalise_postcode
from practice_atlas.functions.urls import CONTACT_SUFFIX, REVIEWS_SUFFIX, SEARCH_BASE, page_kind
from practice_atlas.operators import extract, fetches
from practice_atlas.operators.extract import DETAILS, REVIEWS, SEARCH, STAGE
from practice_atlas.operators.summary import hours_columns
from practice_atlas.session import new_run_dir
from practice_atlas.sources import tables
from practice_atlas.streaming import keyed_state
from practice_atlas.streaming.jobs import STREAM_ERRORS, run_until_caught_up
from practice_atlas.streaming.keyed_state import FACT, PROBLEMS, REQUEST, SUMMARY
from practice_atlas.streaming.tables import KeyedTable

# Sent to Python workers with the task, like the page reader.
cloudpickle.register_pickle_by_value(keyed_state)

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_OF_PRACTICE = T.StructType(
    [
        T.StructField("details", T.ArrayType(T.StructType([schemas.DETAILS["website"], schemas.DETAILS["opening_times"]]))),
        *[schemas.SUMMARY[name] for name in schemas.METRIC_COLUMNS],
    ]
)
#: A practice, and its listings (each a JSON array) by postcode.
_SUMMARY_BODY = T.StructType(
    [
        T.StructField("practice", _OF_PRACTICE),
        T.StructField("postcodes", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    ]
)


def _facts(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with the columns of ``FACT``; those not given are null."""
    return rows.select(
        *[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(FACT)]
    )


def _read(web_pages: DataFrame, kinds: tuple[str, ...], base: str) -> DataFrame:
    ok = web_pages.where(F.col("http_status") == fetches.OK).withColumn("kind", page_kind(F.col("url"), base))
    return extract.read_pages(ok.where(F.col("kind").isin(*kinds)), extract.ANY, False, ("kind", "url", "fetched_at", "page_id"))


def _version() -> dict[str, Column]:
    """When a page was fetched, and its number; null comes before everything else."""
    least = F.lit(-(2**63))
    return {"fetched": F.coalesce(F.unix_micros("fetched_at"), least), "page": F.coalesce("page_id", least)}


def _requests(search_requests: DataFrame) -> DataFrame:
    postcode = normalise_postcode(F.col("postcode_text"))
    return _facts(search_requests.where(postcode.isNotNull()), kind=F.lit(REQUEST), postcode=postcode)


def _search_pages(web_pages: DataFrame, base: str) -> DataFrame:
    page = F.col("read")[SEARCH]

    def kept(item: Column) -> Column:
        fields = extract.listing_item_fields(item)
        return fields["valid"] & fields["has_id"]

    def listing(item: Column) -> Column:
        fields = extract.listing_item_fields(item)
        return F.struct(*[fields[name].alias(name) for name in extract.LISTING_OUTPUT])

    body = F.struct(
        extract.search_problems(page).alias("problems"), F.transform(F.filter(page["items"], kept), listing).alias("listings")
    )
    return _facts(
        _read(web_pages, (SEARCH,), base).withColumnRenamed("page", "read"),
        kind=F.lit(SEARCH), postcode=F.substr(F.col("url"), F.lit(len(base) + 1)), body=F.to_json(body), **_version(),
    )


def _practice_pages(web_pages: DataFrame, base: str) -> DataFrame:
    """Contact and reviews pages, by the URL of their practice."""
    kept = ("kind", "url", "fetched_at", "page_id", "read", "error")
    read = _read(web_pages, (DETAILS, REVIEWS), base).withColumnRenamed("page", "read")
    details = extract.details_from(read.withColumn("page", F.col("read")[DETAILS]), kept)
    details = details.select(*kept, F.struct("website", "opening_times").alias("details"))
    both = extract.page_metrics(details.withColumn("page", F.col("read")[REVIEWS]), (*kept, "details"))
    metrics = F.struct("rows", "rated", "rating_sum", "min_rating", "max_rating")

    def body(problems: Column, says: Column) -> Column:
        return F.to_json(F.struct(problems.alias("problems"), F.when(F.col("error").isNull(), says).alias("facts")))

    is_details = F.col("kind") == DETAILS
    return _facts(
        both,
        kind=F.col("kind"),
        url=F.when(is_details, extract.nhs_url_of(F.col("url"), CONTACT_SUFFIX)).otherwise(
            extract.nhs_url_of(F.col("url"), REVIEWS_SUFFIX)
        ),
        body=F.when(is_details, body(extract.contact_problems(F.col("read")[DETAILS]), F.col("details"))).otherwise(
            body(extract.reviews_problems(F.col("read")[REVIEWS]), metrics)
        ),
        **_version(),
    )


def summary_changes(search_requests: DataFrame, web_pages: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """The stream of changed practices of each postcode and of problems, as rows of ``FACT``."""
    by_postcode = _requests(search_requests).unionByName(_search_pages(web_pages, base))
    listings = by_postcode.groupBy("postcode").transformWithState(
        keyed_state.PostcodeState(base, STAGE[SEARCH]), FACT, "append", "none"
    )
    kinds = {DETAILS: (CONTACT_SUFFIX, STAGE[DETAILS]), REVIEWS: (REVIEWS_SUFFIX, STAGE[REVIEWS])}
    practices = listings.unionByName(_practice_pages(web_pages, base)).groupBy("url").transformWithState(
        keyed_state.PracticePages(kinds), FACT, "append", "none"
    )
    return practices.groupBy("id").transformWithState(keyed_state.PracticeSummary(DETAILS, REVIEWS), FACT, "append", "none")


class SummaryUpsert:
    """Result tables of one summary stream."""

    def __init__(self, spark: SparkSession, out: str):
        self.summary = KeyedTable(spark, f"{out}/summary", ["postcode", "id"], schemas.SUMMARY)
        self.errors = KeyedTable(spark, f"{out}/errors", ["url"], STREAM_ERRORS)

    def read_summary(self) -> DataFrame:
        return self.summary.read().select(*schemas.SUMMARY_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Replace the changed practices of each postcode, and the problems of changed pages."""
        batch = batch.persist()
        found = batch.where(F.col("kind") == SUMMARY).select("id", F.from_json("body", _SUMMARY_BODY).alias("b"))
        changed = found.select("id", "b.practice", F.explode("b.postcodes").alias("postcode", "listings"))
        listings = changed.select("postcode", "practice", F.explode("listings").alias("listings"))
        rows = listings.select("postcode", "practice", F.explode(F.from_json("listings", T.ArrayType(schemas.LISTINGS))).alias("listing"))
        rows = rows.select("postcode", "listing.*", "practice.*").withColumn("d", F.explode("details"))
        rows = rows.select("*", "d.*").select("*", *hours_columns())
        self.summary.upsert(rows, batch_id, keys_to_replace=changed)
        problems = batch.where(F.col("kind") == PROBLEMS)
        reasons = problems.select("url", F.from_json("body", "stage string, reasons array<string>").alias("p"))
        self.errors.upsert(
            reasons.select("url", "p.stage", F.explode("p.reasons").alias("reason")), batch_id, keys_to_replace=problems
        )
        batch.unpersist()


def summary_upsert(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None,
                   search_base: str = SEARCH_BASE) -> SummaryUpsert:
    """Run the summary stream until it has caught up with the stored files."""
    out = out or new_run_dir(spark, "stream_summary_upsert")
    state = SummaryUpsert(spark, out)
    changes = summary_changes(
        tables.stream_table(spark, base, tables.SEARCH_REQUESTS, max_files),
        tables.stream_table(spark, base, tables.WEB_PAGES, max_files),
        search_base,
    )
    # Keyed state of this kind needs the RocksDB store. Other streams of the session keep theirs.
    usual = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        run_until_caught_up(changes, state.process, f"{out}/checkpoint", mode="append")
    finally:
        spark.conf.set(_STATE_STORE, usual)
    return state
