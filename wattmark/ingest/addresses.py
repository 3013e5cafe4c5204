"""URL construction for API requests.

A template is an API URL with `{endpoint}` and `{zone_id}` placeholders, such as
`https://grid.example/{zone_id}/{endpoint}`. If `{endpoint}` is omitted, the endpoint is appended to
the path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZONE_FIELD = "{zone_id}"
ENDPOINT_FIELD = "{endpoint}"
# Maps API query parameter names to request columns.
PARAMETERS = {
    "latitude": "latitude",
    "longitude": "longitude",
    "start_date": "start_param",
    "end_date": "end_param",
}


def request_address(template: str) -> Column:
    """Build a request URL by filling in the template and appending URL-encoded query parameters."""
    path, _, template_query = _strip_fragment(template).partition("?")
    if ENDPOINT_FIELD not in template:
        path = f"{path.rstrip('/')}/{ENDPOINT_FIELD}"
    prefix = F.lit(f"{path}?{template_query}&" if template_query else f"{path}?")
    prefix = F.replace(prefix, F.lit(ZONE_FIELD), F.col("zone_id").cast("string"))
    query_params = [
        F.concat(F.lit(f"{name}="), F.url_encode(F.col(column).cast("string")))
        for name, column in PARAMETERS.items()
    ]
    base_url = F.replace(prefix, F.lit(ENDPOINT_FIELD), F.col("endpoint"))
    return F.concat(base_url, F.concat_ws("&", *query_params, "other_params"))


def validate_zone_urls(grid_requests: DataFrame, template: str) -> None:
    """Raise if the requests span multiple zones but the template has no zone placeholder.

    Every zone would otherwise fetch the same series. Weather requests need no such check, because
    they identify their site by coordinates.
    """
    if ZONE_FIELD in _strip_fragment(template):
        return
    min_zone_id, max_zone_id = grid_requests.agg(
        F.min("zone_id"), F.max("zone_id")
    ).first()
    if min_zone_id != max_zone_id:
        raise ValueError(
            f"Several zones need {ZONE_FIELD} in the grid address {template!r}"
        )


def _strip_fragment(template: str) -> str:
    return template.partition("#")[0]
