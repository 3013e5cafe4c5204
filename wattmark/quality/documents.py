"""Audits of raw documents: validation errors and schema drift in the API payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmark.functions.dates import local_date
from wattmark.functions.json_values import is_present, json_to_double
from wattmark.operators.joins import join_lookup
from wattmark.plans.bronze import is_readable, parse_envelopes
from wattmark.plans.entries import entry_list


def offending_documents(documents: DataFrame) -> DataFrame:
    """Return each invalid document once, adding a `problems` map of error counts by reason.

    A document that is unreadable or has no entries gets a single document-level error. Otherwise,
    invalid entries are counted under `bad_date`, `no_name` and `bad_number`. Validation runs
    map-side, so only invalid documents are shuffled.
    """

    def is_bad_number(measure: Column) -> Column:
        return is_present(measure) & json_to_double(measure).isNull()

    rules = {
        "bad_date": lambda entry: local_date(entry["day"]).isNull(),
        "no_name": lambda entry: entry["series_name"].isNull(),
        "bad_number": lambda entry: F.exists(entry["measures"], is_bad_number),
    }
    counts = F.array(
        *(F.size(F.filter("entries", is_invalid)) for is_invalid in rules.values())
    )
    entry_errors = F.map_filter(
        F.map_from_arrays(F.lit([*rules]), counts), lambda _, n: n > 0
    )
    doc_error = F.coalesce("defect", F.when(F.get("entries", 0).isNull(), "no_entries"))
    errors = F.when(doc_error.isNull(), entry_errors).otherwise(
        F.create_map(doc_error, F.lit(1))
    )
    return (
        parse_envelopes(documents)
        .withColumn("entries", entry_list())
        .withColumn(
            "problems", F.explode(F.filter(F.array(errors), lambda x: F.size(x) > 0))
        )
        .select(*documents.columns, "problems")
        .dropDuplicates(["doc_id"])
    )


def field_inventory(documents: DataFrame) -> DataFrame:
    """Profile each feed's payload field paths and JSON types, with counts and first/last seen times.

    Payloads are parsed and flattened map-side, so only partial counts are shuffled. The counts of a
    duplicated document are then divided by its number of copies.
    """
    payload = F.coalesce("payload", F.parse_json(F.lit("null")))
    max_depth = F.regexp_count("envelope", F.lit(r"[\[{]"))
    field_counts = (
        parse_envelopes(documents)
        .filter(is_readable() & F.col("names_payload"))
        .select(
            "doc_id",
            "feed",
            "extracted_at",
            F.inline(_flatten_scalar_fields(payload, max_depth)),
        )
        .groupBy("doc_id", "feed", "extracted_at", "field_path", "json_type")
        .count()
    )
    copy_counts = documents.groupBy("doc_id").agg(F.count("*").alias("copies"))
    return (
        join_lookup(field_counts, copy_counts, ["doc_id"], "inner")
        .withColumn("value_count", F.expr("count DIV copies"))
        .groupBy("feed", "field_path", "json_type")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.count("*").alias("document_count"),
            F.min("extracted_at").alias("first_seen_at"),
            F.max("extracted_at").alias("last_seen_at"),
        )
    )


def _flatten_scalar_fields(payload: Column, max_depth: Column) -> Column:
    """Traverse a variant breadth-first and return each scalar's `field_path` and `json_type`."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(
            path.alias("path"),
            value.alias("value"),
            value.try_cast("map<string, variant>").alias("fields"),
            value.try_cast("array<variant>").alias("items"),
        )

    def is_scalar(node: Column) -> Column:
        return node["fields"].isNull() & node["items"].isNull()

    def get_children(parent: Column) -> Column:
        fields = F.transform(
            F.map_entries(parent["fields"]),
            lambda field: make_node(
                F.concat_ws(".", parent["path"], field["key"]), field["value"]
            ),
        )
        items = F.transform(
            parent["items"],
            lambda item: make_node(F.concat(parent["path"], F.lit("[]")), item),
        )
        return F.coalesce(fields, items, F.array())

    def describe_scalar(scalar: Column) -> Column:
        type_map = F.str_to_map(F.lit("STRING:string,BOOLEAN:boolean,VOID:null"))
        json_type = F.coalesce(
            type_map[F.schema_of_variant(scalar["value"])], F.lit("number")
        )
        return F.struct(
            scalar["path"].alias("field_path"), json_type.alias("json_type")
        )

    def visit_level(acc: Column, _: Column) -> Column:
        scalars = F.concat(
            acc["found"],
            F.transform(F.filter(acc["level"], is_scalar), describe_scalar),
        )
        next_level = F.flatten(F.transform(acc["level"], get_children))
        next_acc = F.struct(scalars.alias("found"), next_level.alias("level"))
        return F.when(F.size(acc["level"]) > 0, next_acc).otherwise(acc)

    empty_array = F.array().cast("array<struct<field_path: string, json_type: string>>")
    initial_acc = F.struct(
        empty_array.alias("found"),
        F.array(make_node(F.lit("$"), payload)).alias("level"),
    )
    return F.aggregate(F.sequence(F.lit(0), max_depth), initial_acc, visit_level)[
        "found"
    ]
