"""Generate edge-case input rows for a few synthetic zones.

Values are sampled from small pools, so ties, exact threshold values and sums that cancel out are
common. Raw documents and API responses are deliberately corrupted for the tests.
"""

import datetime as dt
import itertools
import json
import random
from typing import Any

from tests.samples import at, day
from wattmark.functions.payloads import WEATHER_VARIABLES

# The first two zones have no values that would block publishing.
ZONES = [-1, 2**40 + 1, 0, -4, -5]
PUBLISHABLE_ZONES = ZONES[:2]
CLASSES = {
    "a": "Renovable",
    "A": "No-Renovable",
    "a ": "Renovable",
    "": "renovable",
    "Resto": "Renovable",
    "ñ": None,
    "￿": "Renovable",
    "\U0001f31e": "",
    "z": "No-Renovable",
    "Total": "total",
    "sub TOTAL": "Renovable",
}
CITIES = ["x", "y", "X", "", "total"]
SITES = [(-1, "x"), (-1, "y"), (2**40 + 1, 'q"\\'), (0, "")]
CHUNK_STARTS = [day("2025-01-01"), day("2025-01-31"), day("2025-02-01")]


class EdgeCaseGenerator:
    """Random row generator with one method per input table, named after that table."""

    def __init__(self, seed: int):
        self.chance = random.Random(seed)
        self.ids = itertools.count(10**12)
        self.sites = [(next(self.ids), zone, city, 1.5, -2.0) for zone, city in SITES]
        self.runs = [self._run() for _ in range(40)]

    def zones(self) -> list[tuple]:
        return [
            (-1, "a", "m"),
            (2**40 + 1, None, None),
            (0, "b", "(unknown)"),
            (-4, "c", ""),
        ]

    def weather_sites(self) -> list[tuple]:
        return self.sites

    def extract_runs(self) -> list[tuple]:
        return self.runs

    def report_requests(self) -> list[tuple]:
        date_ranges = [
            [self._maybe(self._date(), 0.2) for _ in range(2)] for _ in range(200)
        ]
        return [
            (next(self.ids), self._pick(*ZONES, -9), at("2025-01-01"), *bounds)
            for bounds in date_ranges
        ]

    def demand_history(self) -> list[tuple]:
        def make_values(zone: int, date: dt.date | None) -> tuple:
            valid_demand = self._pick(640.0, 800.0, 1000.0, 1000.0, 1250.0)
            return date, valid_demand if zone in PUBLISHABLE_ZONES else self._number()

        return self._history(2000, make_values)

    def generation_history(self) -> list[tuple]:
        def make_values(zone: int, date: dt.date | None) -> tuple:
            technology = self._pick(*CLASSES)
            category = CLASSES[
                technology if zone in PUBLISHABLE_ZONES else self._pick(*CLASSES)
            ]
            return (
                date,
                self._maybe(technology),
                category,
                self._number(),
                self._pick(None, 0.1, 0.1),
            )

        return self._history(6000, make_values)

    def weather_history(self) -> list[tuple]:
        def make_values(zone: int, date: dt.date | None) -> tuple:
            extremes = [-20.0, 50.0] if zone in PUBLISHABLE_ZONES else [-99.9, 50.1]
            high, low, rain, *means = (self._number() for _ in range(20))
            city = self._maybe(self._pick(*CITIES))
            return city, date, high, low, self._pick(*means, *extremes), rain

        return self._history(6000, make_values)

    def raw_documents(self) -> list[tuple]:
        return [self._document() for _ in range(500)]

    def api_responses(self) -> list[tuple]:
        rows = []
        for (run_id, zone, *_), start in itertools.product(self.runs, CHUNK_STARTS):
            weather_feeds = [
                ("weather", site[0]) for site in self.sites if site[1] == zone
            ]
            for feed, site_id in [
                ("demand", None),
                ("generation", None),
                *weather_feeds,
            ] * 3:
                request = (run_id, zone, feed, self._maybe(site_id), start, start)
                rows.append(
                    (next(self.ids), *request, *self._attempt(feed, zone, start))
                )
        return rows

    def _pick(self, *options: Any) -> Any:
        return self.chance.choice(options)

    def _maybe(self, value: Any, null_probability: float = 0.05) -> Any:
        return None if self.chance.random() < null_probability else value

    def _garbled(self, value: Any) -> Any:
        corrupt_value = self._pick(None, 1, "x", True, [], [1], {}, {"a.b": [None]})
        return corrupt_value if self.chance.random() < 0.05 else value

    def _number(self) -> float | None:
        random_value = round(self.chance.uniform(-2, 30), self._pick(0, 1, 3))
        return self._maybe(
            self._pick(0.0, 0.1, 0.2, -0.3, 0.3, 2.5, 8.0, 10.0, random_value)
        )

    def _date(self) -> dt.date:
        start = self._pick("2023-01-01", "2023-12-20", "2024-06-10", "2024-12-10")
        return day(start) + dt.timedelta(self.chance.randrange(45))

    def _instant(self, date: dt.date) -> dt.datetime:
        delay = dt.timedelta(
            self._pick(-1, 0, 0, 0, 1, 9, 200), microseconds=self._pick(0, 0, -1)
        )
        return at(date.isoformat()) + delay

    def _history(self, row_count: int, make_values) -> list[tuple]:
        zone_dates = [(self._pick(*ZONES), self._date()) for _ in range(row_count)]
        return [
            (
                next(self.ids),
                zone,
                *make_values(zone, self._maybe(date)),
                self._instant(date),
            )
            for zone, date in zone_dates
        ]

    def _run(self) -> tuple:
        started_at, scheduled_at = (self._instant(day("2025-02-08")) for _ in range(2))
        bounds = self._pick(*CHUNK_STARTS), self._pick(
            day("2025-01-15"), day("2025-02-03")
        )
        run_type = self._pick("daily", "daily", "backfill", "Backfill")
        nullable_fields = [self._maybe(value, 0.2) for value in (scheduled_at, *bounds)]
        feeds = self._pick(None, "all", "grid", "weather", "other")
        return (
            next(self.ids),
            self._pick(*ZONES),
            run_type,
            started_at,
            *nullable_fields,
            feeds,
        )

    def _some(self, make_item, max_items: int) -> Any:
        return self._garbled(
            [
                self._garbled(make_item())
                for _ in range(self.chance.randint(0, max_items))
            ]
        )

    def _measure(self) -> Any:
        return self._pick(
            self._number(), self._number(), 7, "3", "-0.5", "n/d", "1,5", ""
        )

    def _day_text(self, month: str) -> str:
        days = [
            f"{month}-0{day_of_month}T00:00:00+01:00" for day_of_month in range(1, 7)
        ]
        return self._pick(
            *days, *days, f"{month}-32", month, "2024-12-31", "2025-01-01"
        )

    def _grid_payload(self, zone: int, month: str) -> dict:
        def make_point() -> dict:
            value = (
                self._pick(5, "12.5") if zone in PUBLISHABLE_ZONES else self._measure()
            )
            percentage = self._measure()
            return {
                "value": value,
                "percentage": percentage,
                "datetime": self._day_text(month),
            }

        def make_series() -> dict:
            technology = self._pick(*CLASSES)
            attributes = {"title": self._maybe(technology), "type": CLASSES[technology]}
            return {
                "attributes": self._garbled(
                    attributes | {"values": self._some(make_point, 5)}
                )
            }

        return {"included": self._some(make_series, 3)}

    def _weather_answer(self, month: str) -> dict:
        measures = {name: self._some(self._measure, 6) for name in WEATHER_VARIABLES}
        times = self._some(lambda: self._day_text(month), 5)
        return {"daily": self._garbled({"time": times, **measures})}

    def _document(self) -> tuple:
        feed = self._pick(*["demand", "generation", "weather"] * 6, "tides")
        zone = self._pick(*ZONES)
        month = self._pick("2024-12", "2025-01", "2025-02")

        def make_city_entry() -> dict:
            return self._weather_answer(month) | {
                "ciudad": self._maybe(self._pick(*CITIES))
            }

        payload = (
            self._some(make_city_entry, 3)
            if feed == "weather"
            else self._grid_payload(zone, month)
        )
        extracted_at = self._instant(self._pick(day("2025-02-01"), day("2025-09-01")))
        offset = dt.timezone(dt.timedelta(hours=self._pick(0, 1, -5)))
        raw_timestamp = self._garbled(extracted_at.astimezone(offset).isoformat())
        text = self._text(
            {"extracted_at": raw_timestamp, "payload": self._garbled(payload)}
        )
        landed_at = extracted_at + dt.timedelta(hours=self._pick(0, 1, 2))
        return (next(self.ids), zone, feed, month, landed_at, text)

    def _attempt(self, feed: str, zone: int, start: dt.date) -> tuple:
        month = f"{start:%Y-%m}"
        body = (
            self._weather_answer(month)
            if feed == "weather"
            else self._grid_payload(zone, month)
        )
        delay = dt.timedelta(
            minutes=5 * self.chance.randrange(150), microseconds=self._pick(0, 1)
        )
        attempt = self._pick(0, 1, 1, 1, 2, 3, 4)
        status = self._pick(*[200] * 5, None, 429, 500)
        return attempt, at("2025-08-31T20:00") + delay, status, self._text(body)

    def _text(self, content: dict) -> str | None:
        json_options = {
            "ensure_ascii": self._pick(True, False),
            "indent": self._pick(None, None, 1),
        }
        text = json.dumps(content, **json_options)
        return self._pick(
            *[text] * 20, None, "", "[]", text[:-1], f"{text}x", f" {text}"
        )
