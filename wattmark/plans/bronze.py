"""Bronze layer: raw documents with parsed envelopes and untyped payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmark.feeds import FEEDS
from wattmark.functions.json_values import (
    allow_duplicate_json_keys,
    json_object_sql,
    to_timestamp_sql,
)
from wattmark.sources.journal import BATCH_NUMBER
from wattmark.sources.landing import PARTITION_COLUMNS, LandingArea
from wattmark.sources.warehouse import BRONZE, Warehouse

_ENVELOPE = json_object_sql(
    "envelope", "struct<extracted_at: string, payload: variant>"
)
# Parse inside a generator so the optimizer does not inline the parsing into each downstream filter.
_PARSE_ONCE = f"explode(array({_ENVELOPE}))"
_EXTRACTED_AT = to_timestamp_sql("opened.extracted_at")
_PAYLOAD = "if(is_variant_null(opened.payload), NULL, opened.payload)"


def parse_envelopes(documents_df: DataFrame) -> DataFrame:
    """Parse each document's `envelope` once and add four columns.

    - `extracted_at`: the extraction timestamp.
    - `payload`: a variant, or null if the field is missing or JSON null.
    - `names_payload`: whether the payload field is present, even if it is JSON null.
    - `defect`: null for a readable document, `bad_json` if the envelope is not a single complete
      JSON object, or `bad_extracted_at` if it has no timestamp with a UTC offset.
    """
    allow_duplicate_json_keys(documents_df.sparkSession)
    defect = F.when(F.col("opened").isNull(), "bad_json").when(
        ~is_readable(), "bad_extracted_at"
    )
    return (
        documents_df.withColumn("opened", F.expr(_PARSE_ONCE))
        .withColumns(
            {"extracted_at": F.expr(_EXTRACTED_AT), "payload": F.expr(_PAYLOAD)}
        )
        .withColumns({"names_payload": F.isnotnull("opened.payload"), "defect": defect})
        .drop("opened")
    )


def is_readable() -> Column:
    """Return a predicate that matches parsed documents that can be loaded."""
    return F.col("extracted_at").isNotNull()


def unreadable_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed landing documents that cannot be loaded, with defect and source file."""
    return parsed_df.filter(~is_readable()).select(
        "doc_id", "run_id", "zone_id", "feed", "month_label", "defect", "source_file"
    )


def publish_bronze(landing: LandingArea, warehouse: Warehouse) -> None:
    """Create one view per feed in the bronze namespace, with one row per readable document."""
    allow_duplicate_json_keys(warehouse.spark)
    deliveries = landing.deliveries
    complete_batches_filter = "".join(
        f" AND {BATCH_NUMBER} != {number}" for number in deliveries.incomplete()
    )
    schema = deliveries.scan([deliveries.last()]).schema
    storage_clause = (
        f"json PARTITIONED BY ({', '.join([BATCH_NUMBER, *PARTITION_COLUMNS])})"
    )
    landing_table = warehouse.register(
        BRONZE, "landed", deliveries.path, schema, storage_clause
    )
    warehouse.spark.catalog.recoverPartitions(landing_table)
    namespace = warehouse.namespace(BRONZE)
    for feed in FEEDS:
        warehouse.spark.sql(f"""
            CREATE OR REPLACE VIEW `{namespace}`.{feed.name} AS
            SELECT doc_id, run_id, zone_id, month_label, source_file,
                   {_EXTRACTED_AT} AS extracted_at, {_PAYLOAD} AS payload
            FROM (SELECT *, _metadata.file_path AS source_file FROM {landing_table})
            LATERAL VIEW {_PARSE_ONCE} AS opened
            WHERE feed = '{feed.name}' AND {_EXTRACTED_AT} IS NOT NULL {complete_batches_filter}
            """)
