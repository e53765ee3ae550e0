"""Extraction of listings, details, opening hours and reviews from stored pages.

Plan shape, chosen for very large page tables:

1. Every successful fetch of the wanted page kind is read where it is
   stored: ``mapInArrow`` runs the page reader of
   :mod:`practice_atlas.operators.html` over Arrow batches of
   ``(page_id, html)``. Only the located text nodes leave the Python
   worker, so page bodies are never shuffled.
2. The fetch standing for each URL is chosen from the narrow columns
   (``url, page_id, fetched_at, http_status``) alone, and joined to the
   small extracted rows on the unique ``page_id``.
3. All field rules (labels, numbers, dates, whitespace, last weekday row
   wins) are native Spark expressions over the located text.

Jobs that need few of the stored pages pass the others by before the page
reader, with a filter of bounded size (:mod:`practice_atlas.operators.page_filter`).
Jobs over all pages read re-fetched URLs once per successful fetch and drop the
superseded ones by the join, and jobs over all fetches read equal bodies once.
Either way no page body is shuffled.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from practice_atlas.functions import text as tx
from practice_atlas.functions.urls import CONTACT_SUFFIX, REVIEWS_SUFFIX, SEARCH_BASE, page_kind
from practice_atlas.operators import fetches
from practice_atlas.operators import html as page_reader
from practice_atlas.operators.page_filter import only_wanted
from practice_atlas.schemas import WEEKDAYS
from practice_atlas.session import map_batches

# The page reader is shipped to Python workers with the task, so executors
# need nothing of this package installed.
cloudpickle.register_pickle_by_value(page_reader)

SEARCH, DETAILS, REVIEWS = "search", "details", "reviews"
KINDS = (SEARCH, DETAILS, REVIEWS)

#: Pages whose text a Python worker holds at once, however many a batch has.
PAGES_AT_ONCE = 64

#: Session setting: see :func:`spread`.
PAGE_PARTITIONS = "practice_atlas.page_partitions"
# Reads any page kind, choosing the reader by a per-row ``kind`` column.
ANY = "any"
STAGE = {SEARCH: "listings", DETAILS: "details", REVIEWS: "reviews"}

_NODES = T.ArrayType(T.StringType())

SEARCH_PAGE = T.StructType(
    [
        T.StructField("lists_found", T.IntegerType()),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("is_in_catchment", T.BooleanType()),
                        T.StructField("id_nodes", _NODES),
                        T.StructField("has_link", T.BooleanType()),
                        T.StructField("name_nodes", _NODES),
                        T.StructField("href", T.StringType()),
                        T.StructField("address_nodes", _NODES),
                        T.StructField("phone_nodes", _NODES),
                        T.StructField("distance_nodes", _NODES),
                    ]
                )
            ),
        ),
    ]
)

CONTACT_PAGE = T.StructType(
    [
        T.StructField("name_nodes", _NODES),
        T.StructField("address_nodes", _NODES),
        T.StructField("website", T.StringType()),
        T.StructField("has_table", T.BooleanType()),
        T.StructField("has_tbody", T.BooleanType()),
        T.StructField(
            "hour_rows",
            T.ArrayType(T.StructType([T.StructField("th_nodes", _NODES), T.StructField("td_nodes", _NODES)])),
        ),
    ]
)

_REVIEW_TEXT_FIELDS = ["rating_text", "title_text", "date_text", "content_text", "response_text"]


def _reviews_page(with_text: bool) -> T.StructType:
    fields = _REVIEW_TEXT_FIELDS if with_text else ["rating_text"]
    return T.StructType(
        [
            T.StructField("has_list", T.BooleanType()),
            T.StructField("reviews", T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in fields]))),
        ]
    )


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(dt)


def _page_schema(kind: str, with_text: bool) -> T.StructType:
    if kind == ANY:
        return T.StructType([T.StructField(k, _page_schema(k, with_text)) for k in KINDS])
    if kind == SEARCH:
        return SEARCH_PAGE
    if kind == DETAILS:
        return CONTACT_PAGE
    return _reviews_page(with_text)


def _batch_reader(kind: str, with_text: bool, page_type: pa.DataType, keep: list[str]):
    """The function ``mapInArrow`` runs: batches of ``keep`` columns and
    ``html`` in; the ``keep`` columns, ``page`` and ``error`` out."""

    def read_one(page_kind: str, html: str | None):
        source = html or ""
        if page_kind == SEARCH:
            return page_reader.read_search_page(source)
        if page_kind == DETAILS:
            return page_reader.read_contact_page(source)
        return page_reader.read_reviews_page(source, with_text)

    def parts(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                yield batch.slice(start, PAGES_AT_ONCE)

    def run(batches):
        for batch in parts(batches):
            pages, errors = [], []
            kinds = batch.column("kind").to_pylist() if kind == ANY else [kind] * batch.num_rows
            for page_kind, html in zip(kinds, batch.column("html")):
                try:
                    page = read_one(page_kind, html.as_py())
                    pages.append({page_kind: page} if kind == ANY else page)
                    errors.append(None)
                except Exception as exc:
                    pages.append(None)
                    errors.append(type(exc).__name__)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep]
                + [pa.array(pages, type=page_type), pa.array(errors, type=pa.string())],
                names=[*keep, "page", "error"],
            )

    return run


def read_pages(pages: DataFrame, kind: str, with_text: bool = True, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Run the page reader over the ``html`` of ``pages`` where they are
    stored, passing the ``keep`` columns through."""
    page_schema = _page_schema(kind, with_text)
    kept = [pages.schema[c] for c in keep]
    out = T.StructType(
        [T.StructField(f.name, f.dataType) for f in kept]
        + [T.StructField("page", page_schema), T.StructField("error", T.StringType())]
    )
    fn = _batch_reader(kind, with_text, _arrow_type(page_schema), list(keep))
    inputs = [*keep, "html"] + (["kind"] if kind == ANY and "kind" not in keep else [])
    return map_batches(spread(pages.select(*inputs)), fn, out)


def read_bodies_once(pages: DataFrame, kind: str, with_text: bool = True, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """:func:`read_pages` for fetches that often found a page unchanged: of
    fetches with the same body, only the one with the smallest ``page_id`` is
    read, and the others take what it says."""
    bodies = pages.select(*dict.fromkeys(["page_id", *keep]), F.coalesce(F.sha2("html", 256), F.lit("")).alias("_body"))
    first = bodies.groupBy("_body").agg(F.min("page_id").alias("_first"))
    read = read_pages(only_wanted(pages, first.select(F.col("_first").alias("page_id"))), kind, with_text)
    once = first.join(read.withColumnRenamed("page_id", "_first"), "_first")
    return bodies.join(once, "_body").select(*keep, "page", "error")


def spread(pages: DataFrame) -> DataFrame:
    """Pages where they are stored, unless the session setting
    ``practice_atlas.page_partitions`` gives a number of partitions to spread
    them over. It is unset by default: only a table kept in a few large splits
    gains from it, and every page body is shuffled for it.

    Pages are spread by the hash of their unique ``page_id``: even, and the
    same on a retry after a lost executor without the sort of every body
    that round-robin spreading needs for that."""
    partitions = pages.sparkSession.conf.get(PAGE_PARTITIONS, None)
    if partitions and not pages.isStreaming:
        return pages.repartition(int(partitions), "page_id")
    return pages


def kind_filter(kind: str, base: str = SEARCH_BASE) -> Column:
    url = F.col("url")
    if kind == SEARCH:
        return url.startswith(base)
    suffix = CONTACT_SUFFIX if kind == DETAILS else REVIEWS_SUFFIX
    return ~url.startswith(base) & url.endswith(suffix)


def successful_fetches(web_pages: DataFrame, kind: str, base: str = SEARCH_BASE) -> DataFrame:
    return web_pages.where((F.col("http_status") == fetches.OK) & kind_filter(kind, base))


def current_pages(web_pages: DataFrame, kind: str, base: str = SEARCH_BASE, with_text: bool = True) -> DataFrame:
    """``url, page_id, page, error`` for the fetch standing for each URL of
    ``kind``."""
    narrow = web_pages.select("url", "page_id", "fetched_at", "http_status")
    chosen = fetches.chosen_pages(successful_fetches(narrow, kind, base))
    parsed = read_pages(successful_fetches(web_pages, kind, base), kind, with_text)
    return chosen.join(parsed, "page_id").select("url", "page_id", "page", "error")


def current_pages_of_all_kinds(
    web_pages: DataFrame, base: str = SEARCH_BASE, with_text: bool = True, kinds: tuple[str, ...] = KINDS, urls: DataFrame | None = None
) -> DataFrame:
    """``url, page_id, kind, page, error`` for the fetch standing for every
    URL of ``kinds`` (other pages aren't read), from one scan of the page bodies and
    one pass of the page reader; ``page`` has one field per kind, of which
    only the row's own is set. With ``urls``, only their pages are read."""
    kind = page_kind(F.col("url"), base)
    ok = web_pages.where(F.col("http_status") == fetches.OK).withColumn("kind", kind).where(F.col("kind").isin(*kinds))
    narrow = ok.select("url", "page_id", "fetched_at", "http_status")
    if urls is not None:
        chosen = fetches.chosen_pages(narrow.join(urls.select("url").distinct(), "url", "left_semi"))
        ok = only_wanted(ok, chosen)
    else:
        chosen = fetches.chosen_pages(narrow)
    read = read_pages(ok, ANY, with_text, keep=("page_id", "kind"))
    return chosen.join(read, "page_id").select("url", "page_id", "kind", "page", "error")


def of_kind(current: DataFrame, kind: str) -> DataFrame:
    """The pages of one kind from :func:`current_pages_of_all_kinds`."""
    return current.where(F.col("kind") == kind).select("url", "page_id", F.col("page").getField(kind).alias("page"), "error")


# ------------------------------------------------------------------ listings


def listing_item_fields(item: Column) -> dict[str, Column]:
    """Field rules of one search result item."""
    name = tx.first_without_label(item["name_nodes"], tx.NAME_LABEL)
    distance_text = tx.first_without_label(item["distance_nodes"], tx.DISTANCE_LABEL)
    return {
        "id": tx.glued(item["id_nodes"]),
        "name": name,
        "nhs_url": item["href"],
        "address": tx.first_without_label(item["address_nodes"], tx.ADDRESS_LABEL),
        "phone_number": tx.first_without_label(item["phone_nodes"], tx.PHONE_LABEL),
        "distance_miles": tx.parse_distance(distance_text),
        "is_in_catchment": item["is_in_catchment"],
        "valid": item["has_link"] & (name != "") & item["href"].isNotNull() & (item["href"] != ""),
        "has_id": item["id_nodes"].isNotNull(),
    }


LISTING_OUTPUT = ["id", "name", "nhs_url", "address", "phone_number", "distance_miles", "is_in_catchment"]


def search_items(current: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """All items of the given search pages with their field values, in page order."""
    exploded = current.select(
        "url",
        F.substr(F.col("url"), F.lit(len(base) + 1)).alias("postcode"),
        F.posexplode("page.items").alias("item_index", "item"),
    )
    fields = listing_item_fields(F.col("item"))
    return exploded.select("url", "postcode", "item_index", *[v.alias(k) for k, v in fields.items()])


def listings_from(current: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """Kept listing rows (valid and with an id element) of search pages."""
    items = search_items(current, base)
    return items.where(F.col("valid") & F.col("has_id")).select("url", "postcode", "item_index", *LISTING_OUTPUT)


def kept_ids(items: Column) -> Column:
    """Distinct ids of the kept items of one page, computed within its row."""

    def keep(item):
        fields = listing_item_fields(item)
        return fields["valid"] & fields["has_id"]

    return F.array_distinct(F.transform(F.filter(items, keep), lambda item: tx.glued(item["id_nodes"])))


def extract_listings(web_pages: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """Practice listings of every stored search page."""
    return listings_from(current_pages(web_pages, SEARCH, base), base).select("postcode", *LISTING_OUTPUT)


def _reasons(*parts: Column) -> Column:
    return F.concat(*[F.coalesce(p, F.array().cast("array<string>")) for p in parts])


def _one(reason: str) -> Column:
    return F.array(F.lit(reason))


def search_problems(page: Column | None = None, error: Column | None = None) -> Column:
    """Reasons a search page fails extraction, computed within its row:
    missing_list once if either results list is absent, missing_id for each
    item dropped only for lacking its id element, parse_error if unreadable."""
    page = F.col("page") if page is None else page
    error = F.col("error") if error is None else error

    def dropped_for_id(item):
        fields = listing_item_fields(item)
        return fields["valid"] & ~fields["has_id"]

    return F.when(error.isNotNull(), _one("parse_error")).otherwise(
        _reasons(
            F.when(page["lists_found"] < 2, _one("missing_list")),
            F.transform(F.filter(page["items"], dropped_for_id), lambda _: F.lit("missing_id")),
        )
    )


def contact_problems(page: Column | None = None, error: Column | None = None) -> Column:
    page = F.col("page") if page is None else page
    error = F.col("error") if error is None else error
    return (
        F.when(error.isNotNull(), _one("parse_error"))
        .when(page["has_table"] & ~page["has_tbody"], _one("missing_tbody"))
        .otherwise(F.array().cast("array<string>"))
    )


def reviews_problems(page: Column | None = None, error: Column | None = None) -> Column:
    page = F.col("page") if page is None else page
    error = F.col("error") if error is None else error
    return (
        F.when(error.isNotNull(), _one("parse_error"))
        .when(~page["has_list"], _one("missing_list"))
        .otherwise(F.array().cast("array<string>"))
    )


PROBLEMS = {SEARCH: search_problems, DETAILS: contact_problems, REVIEWS: reviews_problems}


def problems_of(current: DataFrame, kind: str) -> DataFrame:
    """``stage, url, reason`` rows of read pages of ``kind``."""
    return current.select(F.lit(STAGE[kind]).alias("stage"), "url", F.explode(PROBLEMS[kind]()).alias("reason"))


def problems_of_all_kinds(current: DataFrame) -> DataFrame:
    """``stage, url, reason`` rows of :func:`current_pages_of_all_kinds`, in
    one projection, so the pages are read once."""
    kind = F.col("kind")
    stage = F.when(kind == SEARCH, STAGE[SEARCH]).when(kind == DETAILS, STAGE[DETAILS]).otherwise(STAGE[REVIEWS])
    reasons = (
        F.when(kind == SEARCH, search_problems(F.col("page")[SEARCH]))
        .when(kind == DETAILS, contact_problems(F.col("page")[DETAILS]))
        .otherwise(reviews_problems(F.col("page")[REVIEWS]))
    )
    return current.select(stage.alias("stage"), "url", F.explode(reasons).alias("reason"))


def search_errors(current: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """Failures of read search pages (see :func:`search_problems`)."""
    return problems_of(current, SEARCH)


# ------------------------------------------------------------------ details


def hour_entries(rows: Column) -> Column:
    """(day, hours) per table row: day lower-cased, hours whitespace-collapsed."""
    return F.transform(
        rows,
        lambda r: F.struct(
            F.lower(tx.glued(r["th_nodes"])).alias("day"),
            tx.collapse_whitespace(F.array_join(r["td_nodes"], " ")).alias("hours"),
        ),
    )


def last_entry_per_day(entries: Column) -> Column:
    """Entries whose day does not occur again later in the table."""
    return F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1), lambda x: x["day"] == e["day"]),
    )


def _is_day(day: str):
    return lambda e: e["day"] == day


def opening_times(entries: Column) -> Column:
    """The seven weekdays of the day map; the last row of a day wins."""
    return F.struct(
        *[F.try_element_at(F.filter(entries, _is_day(d)), F.lit(-1))["hours"].alias(d) for d in WEEKDAYS]
    )


def nhs_url_of(url: Column, suffix: str) -> Column:
    return url.substr(F.lit(1), F.length(url) - F.lit(len(suffix)))


def details_from(current: DataFrame, keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """Details of read contact pages, after the ``keep`` columns."""
    entries = hour_entries(F.col("page.hour_rows"))
    return current.select(
        *keep,
        nhs_url_of(F.col("url"), CONTACT_SUFFIX).alias("nhs_url"),
        F.coalesce(tx.glued(F.col("page.name_nodes")), F.lit("")).alias("name"),
        F.coalesce(F.array_join(F.col("page.address_nodes"), ", "), F.lit("")).alias("address"),
        F.coalesce(F.col("page.website"), F.lit("")).alias("website"),
        opening_times(F.coalesce(entries, F.array())).alias("opening_times"),
    )


def extract_details(web_pages: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """Name, address, website and weekday hours of every stored contact page."""
    current = current_pages(web_pages, DETAILS, base).where(F.col("error").isNull())
    return details_from(current).drop("url")


def hours_from(current: DataFrame) -> DataFrame:
    entries = hour_entries(F.col("page.hour_rows"))
    return current.select(
        nhs_url_of(F.col("url"), CONTACT_SUFFIX).alias("nhs_url"),
        F.inline(last_entry_per_day(entries)),
    )


def extract_opening_hours(web_pages: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """One row per contact page and day of its hours table."""
    return hours_from(current_pages(web_pages, DETAILS, base).where(F.col("error").isNull()))


def contact_errors(current: DataFrame) -> DataFrame:
    """missing_tbody for a contact page whose hours table lacks ``tbody``."""
    return problems_of(current, DETAILS)


# ------------------------------------------------------------------ reviews


def review_fields(r: Column) -> dict[str, Column]:
    return {
        "rating": tx.parse_rating(r["rating_text"]),
        "review_title": tx.clean_title(r["title_text"]),
        "review_date": tx.parse_review_date(r["date_text"]),
        "review_content": tx.strip(r["content_text"]),
        "review_response": tx.real_reply(r["response_text"]),
    }


REVIEW_OUTPUT = ["rating", "review_title", "review_date", "review_content", "review_response"]


def reviews_from(current: DataFrame, keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """One row per review list item, after the ``keep`` columns; text fields are null when the pages
    were read for ratings only."""
    exploded = current.select(
        *keep,
        nhs_url_of(F.col("url"), REVIEWS_SUFFIX).alias("nhs_url"),
        F.posexplode("page.reviews").alias("review_index", "r"),
    )
    read_fields = set(exploded.schema["r"].dataType.fieldNames())
    if read_fields != set(_REVIEW_TEXT_FIELDS):
        exploded = exploded.withColumn(
            "r", F.struct(*[(F.col("r")[f] if f in read_fields else F.lit(None).cast("string")).alias(f)
                            for f in _REVIEW_TEXT_FIELDS])
        )
    fields = review_fields(F.col("r"))
    return exploded.select(
        *keep, "nhs_url", F.col("review_index").cast("bigint").alias("review_index"),
        *[fields[c].alias(c) for c in REVIEW_OUTPUT],
    )


def extract_reviews(web_pages: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """One row per list item of every stored reviews page, nested ones included."""
    current = current_pages(web_pages, REVIEWS, base).where(F.col("error").isNull())
    return reviews_from(current).drop("url")


def page_metrics(current: DataFrame, keep: tuple[str, ...] = ("url", "page_id")) -> DataFrame:
    """Per page, computed within its own row (no shuffle): review rows,
    rated rows, the sum, least and greatest rating."""
    ratings = F.filter(F.transform("page.reviews", lambda r: tx.parse_rating(r["rating_text"])), lambda x: x.isNotNull())
    return current.select(
        *keep,
        F.coalesce(F.size("page.reviews"), F.lit(0)).cast("bigint").alias("rows"),
        F.size(ratings).cast("bigint").alias("rated"),
        F.aggregate(ratings, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("rating_sum"),
        F.array_min(ratings).alias("min_rating"),
        F.array_max(ratings).alias("max_rating"),
    )


def reviews_errors(current: DataFrame) -> DataFrame:
    """missing_list for a reviews page without its reviews list."""
    return problems_of(current, REVIEWS)


# ------------------------------------------------------------------ failures


def missing_pages(latest: DataFrame, kind_col: Column) -> DataFrame:
    """missing_page for each URL (of a kind) without a successful fetch."""
    return latest.where(F.col("page_id").isNull()).select(kind_col.alias("stage"), "url", F.lit("missing_page").alias("reason"))


def page_errors(web_pages: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """Every stored URL that has no page, or whose page lacks what extraction needs."""
    narrow = web_pages.select("url", "page_id", "fetched_at", "http_status")
    latest = fetches.latest_fetches(narrow)
    kind = page_kind(F.col("url"), base)
    stage = F.when(kind == SEARCH, F.lit(STAGE[SEARCH])).when(kind == DETAILS, F.lit(STAGE[DETAILS])).when(
        kind == REVIEWS, F.lit(STAGE[REVIEWS])
    )
    missing = missing_pages(latest.where(kind != "other"), stage)
    current = current_pages_of_all_kinds(web_pages, base, with_text=False)
    return missing.unionByName(problems_of_all_kinds(current))
