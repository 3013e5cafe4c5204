"""Helpers for building small test inputs. All test documents and values are synthetic."""

import datetime as dt
import json
from typing import Any

from pyspark.sql import DataFrame

day = dt.date.fromisoformat


def at(timestamp: str) -> dt.datetime:
    """Parse an ISO-8601 string without an offset as a UTC datetime."""
    return dt.datetime.fromisoformat(timestamp).replace(tzinfo=dt.UTC)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as sorted tuples, with nulls first and UTC timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def envelope(extracted_at: str, payload: Any) -> str:
    """Build the JSON envelope of a raw document, treating `extracted_at` as UTC."""
    return json.dumps(
        {"extracted_at": f"{extracted_at}+00:00", "source": "x", "payload": payload}
    )


def series(
    values_by_date: dict[str, Any], title: str | None = None, kind: str | None = None
) -> dict:
    """Build one series of a grid payload from a mapping of dates to values."""
    points = [
        {"value": x, "datetime": f"{date}T00:00:00+01:00"}
        for date, x in values_by_date.items()
    ]
    return {"attributes": {"title": title, "type": kind, "values": points}}


def grid_payload(*all_series: Any) -> dict:
    """Build a demand or generation payload."""
    return {"included": list(all_series)}


def city(
    name: str | None,
    dates: list,
    mean: Any,
    high: Any = None,
    low: Any = None,
    rain: Any = None,
) -> dict:
    """Build the weather payload entry for one city."""
    daily = {
        "time": dates,
        "temperature_2m_max": high,
        "temperature_2m_min": low,
        "temperature_2m_mean": mean,
        "precipitation_sum": rain,
    }
    return {"ciudad": name, "daily": daily}


def make_document(
    doc_id: int,
    feed: str,
    month: str,
    extracted_at: str,
    payload: Any,
    zone_id: int = 1,
) -> tuple:
    """Build a `raw_documents` row whose landing time equals its extraction time."""
    return (
        doc_id,
        zone_id,
        feed,
        month,
        at(extracted_at),
        envelope(extracted_at, payload),
    )
