"""What the summary stream remembers, as keyed state inside Spark.

Three steps follow each other in one stream. Each holds one key's facts and
passes on only what a micro-batch changed:

* :class:`PostcodeState`: the newest search page of a postcode, and whether
  somebody asked for the postcode. Gives the listings that came, changed or went.
* :class:`PracticePages`: the newest contact and reviews page of a practice URL,
  and the practice ids listed with it. Gives what the pages say to these ids.
* :class:`PracticeSummary`: the postcodes that list a practice id, and what its
  pages say. Gives the practice's part of each postcode's comparison table.

Rows between the steps have the columns of ``FACT``; ``body`` is JSON. Problems
of pages pass through later steps unchanged. A page counts as newer by
``(fetched, page)``, so late older fetches change nothing.

Every question to the state store and every row between the steps costs far more
than the work on it. So a key's facts are stored as one value, and a practice's
postcodes are stored and passed on many at a time. Listings stay JSON text until
the summary is written, and rows are taken apart as tuples, as looking up a
``Row``'s columns by name takes long.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from zlib import crc32

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor

FACT = "kind string, url string, id string, postcode string, change int, fetched long, page long, body string"
REQUEST, LISTING, PRACTICE, PROBLEMS, SUMMARY = "request", "listing", "practice", "problems", "summary"

#: Postcodes of a practice that are stored or passed on together.
POSTCODES_AT_ONCE = 64


def _fact(kind: str, url: str | None = None, id: str | None = None, postcode: str | None = None, change: int = 0, body=None) -> Row:
    text = None if body is None else json.dumps(body)
    return Row(kind=kind, url=url, id=id, postcode=postcode, change=change, fetched=None, page=None, body=text)


def _problems(url: str, stage: str, reasons: list[str]) -> Row:
    """``url`` also stands as ``id``, so that problems are dealt over all tasks of the last step."""
    return _fact(PROBLEMS, url, url, body={"stage": stage, "reasons": reasons})


def _problems_of(page: dict | None) -> list[str]:
    return page["problems"] if page else ["missing_page"]


class PostcodeState(StatefulProcessor):
    def __init__(self, search_base: str, stage: str):
        self.base, self.stage = search_base, stage

    def init(self, handle) -> None:
        self.state = handle.getValueState("postcode", "requested boolean, fetched long, page long, body string")

    @staticmethod
    def _by_practice(page: dict | None) -> dict[tuple[str, str], list[dict]]:
        found: dict[tuple[str, str], list[dict]] = {}
        for listing in (page or {}).get("listings") or []:
            found.setdefault((listing["nhs_url"], listing["id"]), []).append(listing)
        return found

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known, *stored = self.state.get() if self.state.exists() else (False, None, None, None)
        stored = None if stored[2] is None else tuple(stored)
        requested, newest = known, stored
        for kind, *_, fetched, page, body in rows:
            if kind == REQUEST:
                requested = True
            elif newest is None or (fetched, page, body) > newest:
                newest = (fetched, page, body)
        if (requested, newest) == (known, stored):
            return
        self.state.update((requested, *(newest or (None, None, None))))
        if not requested:
            return
        page = json.loads(newest[2]) if newest else None
        page_before = json.loads(stored[2]) if known and stored else None
        before, now = self._by_practice(page_before), self._by_practice(page)
        for url, id in before.keys() | now.keys():
            old, new = before.get((url, id)), now.get((url, id))
            if old != new:
                yield _fact(LISTING, url, id, key[0], bool(new) - bool(old), new)
        if _problems_of(page) != (_problems_of(page_before) if known else []):
            yield _problems(self.base + key[0], self.stage, _problems_of(page))

    def close(self) -> None:
        pass


class PracticePages(StatefulProcessor):
    def __init__(self, kinds: dict[str, tuple[str, str]]):
        """``kinds``: for each kind of page, what follows the practice's URL in its own, and its stage."""
        self.kinds = kinds

    def init(self, handle) -> None:
        # Newest page of each kind as [fetched, page, body], and the number of postcodes by practice id.
        self.state = handle.getValueState("practice", "pages string, postcodes string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        offered: dict[str, list] = {}
        changes: dict[str, int] = {}
        listed: dict[str, dict[str, str | None]] = {}
        for row in rows:
            kind, _, id, postcode, change, fetched, page, body = row
            if kind == PROBLEMS:
                yield row
            elif kind == LISTING:
                changes[id] = changes.get(id, 0) + change
                listings = listed.setdefault(id, {})
                listings[postcode] = body
                if len(listings) == POSTCODES_AT_ONCE:
                    yield _fact(LISTING, key[0], id, body=listed.pop(id))
            else:
                offered[kind] = max(offered.get(kind, []), [fetched, page, body])
        for id, listings in listed.items():
            yield _fact(LISTING, key[0], id, body=listings)
        if not (offered or any(changes.values())):
            return

        pages_before, before = map(json.loads, self.state.get() if self.state.exists() else ("{}", "{}"))
        newer = {kind: page for kind, page in offered.items() if page > pages_before.get(kind, [])}
        pages = {**pages_before, **newer}
        now = {id: before.get(id, 0) + changes.get(id, 0) for id in before.keys() | changes.keys()}
        now = {id: postcodes for id, postcodes in now.items() if postcodes}
        if not newer and now == before:
            return
        self.state.update((json.dumps(pages), json.dumps(now)))

        bodies = {kind: json.loads(body) for kind, (_, _, body) in pages.items()}
        says = {kind: body.get("facts") for kind, body in bodies.items()}
        for id in before.keys() | now.keys():
            if newer or (id in before) != (id in now):
                yield _fact(PRACTICE, key[0], id, body=says if id in now else None)
        for kind, (suffix, stage) in self.kinds.items():
            old = bodies.get(kind) if kind not in newer else json.loads(pages_before[kind][2]) if kind in pages_before else None
            problems = _problems_of(bodies.get(kind)) if now else []
            if problems != (_problems_of(old) if before else []):
                yield _problems(key[0] + suffix, stage, problems)

    def close(self) -> None:
        pass


class _Listings:
    """A practice's listings by postcode and URL, in parts of some ``POSTCODES_AT_ONCE``
    postcodes. The number of parts is a power of two, so each splits on its own."""

    def __init__(self, handle):
        self.state = handle.getMapState("listings", "part int", "postcodes string")

    @staticmethod
    def parts_for(postcodes: int) -> int:
        return 1 << (max(postcodes - 1, 0) // POSTCODES_AT_ONCE).bit_length()

    @staticmethod
    def part_of(postcode: str, parts: int) -> int:
        return crc32(postcode.encode()) % parts

    def load(self, part: int) -> dict[str, dict[str, str]]:
        return json.loads(self.state.getValue((part,))[0]) if self.state.containsKey((part,)) else {}

    def store(self, part: int, listings: dict[str, dict[str, str]]) -> None:
        if listings:
            self.state.updateValue((part,), (json.dumps(listings),))
        else:
            self.state.removeKey((part,))

    def split(self, parts: int, more: int) -> None:
        """Deal what is stored in ``parts`` parts over ``more``."""
        for part in range(parts):
            dealt: dict[int, dict] = {new: {} for new in range(part, more, parts)}
            for postcode, by_url in self.load(part).items():
                dealt[self.part_of(postcode, more)][postcode] = by_url
            for new, listings in dealt.items():
                self.store(new, listings)


class PracticeSummary(StatefulProcessor):
    def __init__(self, details: str, reviews: str):
        self.details, self.reviews = details, reviews

    def init(self, handle) -> None:
        self.state = handle.getValueState("practice", "parts int, postcodes long, says string")
        self.listings = _Listings(handle)

    def _of_practice(self, says: dict[str, dict]) -> dict:
        """Details rows and review metrics over all pages of the practice."""
        reviews = [s[self.reviews] for s in says.values() if s.get(self.reviews)]
        rated = sum(r["rated"] for r in reviews)
        return {
            "details": [s[self.details] for s in says.values() if s.get(self.details)],
            "num_reviews": sum(r["rows"] for r in reviews),
            "avg_rating": sum(r["rating_sum"] for r in reviews) / rated if rated else 0.0,
            "min_rating": min((r["min_rating"] for r in reviews if r["rated"]), default=0),
            "max_rating": max((r["max_rating"] for r in reviews if r["rated"]), default=0),
        }

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        changed: dict[str, dict[str, str | None]] = {}
        said: dict[str, dict | None] = {}
        for row in rows:
            if row.kind == PROBLEMS:
                yield row
            elif row.kind == LISTING:
                for postcode, listings in json.loads(row.body).items():
                    changed.setdefault(postcode, {})[row.url] = listings
            else:
                said[row.url] = row.body and json.loads(row.body)
        if not (changed or said):
            return

        stored, postcodes, text = self.state.get() if self.state.exists() else (0, 0, "{}")
        before = json.loads(text)
        says = {url: facts for url, facts in {**before, **said}.items() if facts is not None}
        parts = max(stored, self.listings.parts_for(postcodes + len(changed)))
        if 0 < stored < parts:
            self.listings.split(stored, parts)
        changed_in: dict[int, list[str]] = {}
        for postcode in changed:
            changed_in.setdefault(self.listings.part_of(postcode, parts), []).append(postcode)

        practice = self._of_practice(says)
        for part in range(parts) if says != before else changed_in:
            listings = self.listings.load(part) if stored else {}
            postcodes -= len(listings)
            given = {} if says == before else dict(listings)
            for postcode in changed_in.get(part, []):
                by_url = {**listings.pop(postcode, {}), **changed[postcode]}
                given[postcode] = {url: found for url, found in by_url.items() if found}
                if given[postcode]:
                    listings[postcode] = given[postcode]
            postcodes += len(listings)
            if part in changed_in:
                self.listings.store(part, listings)
            if given:
                found = {postcode: list(by_url.values()) for postcode, by_url in given.items()}
                yield _fact(SUMMARY, None, key[0], body={"practice": practice, "postcodes": found})
        if says or postcodes:
            self.state.update((parts, postcodes, json.dumps(says)))
        else:
            self.state.clear()

    def close(self) -> None:
        pass
