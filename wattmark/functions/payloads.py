"""API payload schemas and the expressions that flatten each payload into entries.

Each function maps a variant payload to an array of entries in document order. All feeds share one
entry schema, so documents from different feeds are parsed in a single pass:

    list_index    0-based index of the entry's series or city in the payload
    entry_index   index of the entry within that series or city
    series_name   the technology or city; an empty string for demand
    series_class  the technology's renewable class
    day           the raw date or timestamp string from the API
    measures      the feed's measures, still as variants

An array or object that is missing, null or of the wrong type is treated as empty.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmark.functions.json_values import json_scalar_to_string, json_path

# Field names are defined by the grid and weather APIs.
DEMAND_POINTS_SCHEMA = "array<struct<value: variant, datetime: string>>"
GENERATION_SERIES_SCHEMA = """
    array<struct<attributes: struct<
        title: variant,
        type: string,
        values: array<struct<value: variant, percentage: variant, datetime: string>>>>>
"""
CITY_FIELD = "ciudad"
WEATHER_VARIABLES = (
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "precipitation_sum",
)
WEATHER_CITIES_SCHEMA = f"""
    array<struct<{CITY_FIELD}: variant, daily: struct<
        time: array<string>,
        {", ".join(f"{name}: array<variant>" for name in WEATHER_VARIABLES)}>>>
"""


def flatten_series(payload: Column) -> Column:
    """Return one demand entry per point of the first series. Later series are not demand data."""
    points = json_path(payload, "$.included[0].attributes.values", DEMAND_POINTS_SCHEMA)
    return F.transform(
        _null_to_empty_array(points),
        lambda point, index: _build_entry(
            (F.lit(0), index), F.lit(""), point["datetime"], [point["value"]]
        ),
    )


def flatten_nested_series(payload: Column) -> Column:
    """Return one generation entry per point of every series, with the series name and class."""

    def build_series_entries(attributes: Column, list_index: Column) -> Column:
        return F.transform(
            _null_to_empty_array(attributes["values"]),
            lambda point, index: _build_entry(
                (list_index, index),
                attributes["title"],
                point["datetime"],
                [point["value"], point["percentage"]],
                series_class=attributes["type"],
            ),
        )

    all_series = json_path(payload, "$.included", GENERATION_SERIES_SCHEMA)[
        "attributes"
    ]
    return F.flatten(
        F.transform(_stringify_names(all_series, "title"), build_series_entries)
    )


def flatten_parallel_arrays(payload: Column) -> Column:
    """Flatten a weather payload into a single array of entries for all cities."""
    return F.flatten(F.transform(parse_weather_cities(payload), city_entries))


def parse_weather_cities(payload: Column) -> Column:
    """Parse a weather payload into an array with one struct per city."""
    return _stringify_names(json_path(payload, "$", WEATHER_CITIES_SCHEMA), CITY_FIELD)


def city_entries(city: Column, list_index: Column) -> Column:
    """Zip a city's parallel arrays into entries, padding shorter arrays with nulls."""
    arrays = [
        _null_to_empty_array(city["daily"][name])
        for name in ("time", *WEATHER_VARIABLES)
    ]
    # For unnamed inputs, arrays_zip names the struct fields "0", "1" and so on.
    return F.transform(
        F.arrays_zip(*arrays),
        lambda day, index: _build_entry(
            (list_index, index),
            city[CITY_FIELD],
            day["0"],
            [day[str(n)] for n in range(1, len(arrays))],
        ),
    )


def _stringify_names(elements: Column, field: str) -> Column:
    """Cast the variant name field to string in each struct of an array."""
    return F.transform(
        _null_to_empty_array(elements),
        lambda e: e.withField(field, json_scalar_to_string(e[field])),
    )


def _build_entry(
    indices: tuple[Column, Column],
    series_name: Column,
    day: Column,
    measures: Iterable[Column],
    series_class: Column | None = None,
) -> Column:
    return F.struct(
        indices[0].cast("long").alias("list_index"),
        indices[1].cast("long").alias("entry_index"),
        series_name.alias("series_name"),
        F.lit(series_class).cast("string").alias("series_class"),
        day.alias("day"),
        F.array(*measures).alias("measures"),
    )


def _null_to_empty_array(items: Column) -> Column:
    return F.coalesce(items, F.array())
