"""Strict JSON parsing and value extraction using Spark's VARIANT type.

A variant preserves each value's JSON type, so a quoted number stays distinct from a number and an
element of the wrong type does not affect the others. The two `*_sql` functions return SQL strings
rather than columns, because the bronze views in the catalog are defined by the same expressions.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wattmark.functions.dates import ISO_DATE

ISO_TIMESTAMP = (
    ISO_DATE
    + "T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
)
PLAIN_DECIMAL = r"^-?[0-9]+([.][0-9]+)?\z"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default Spark rejects the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_object_sql(text_expr: str, schema: str) -> str:
    """Build SQL that parses exactly one JSON object into the struct or map `schema`, else null.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an array with its own hash, which is the second element only if nothing trails.
    """
    wrapped = (
        f"try_parse_json('[' || {text_expr} || ',' || xxhash64({text_expr}) || ']')"
    )
    hash_matches = f"try_variant_get(frame, '$[1]', 'long') = xxhash64({text_expr})"
    parsed = f"try_variant_get(frame, '$[0]', '{schema}')"
    return (
        f"transform(array({wrapped}), frame -> if({hash_matches}, {parsed}, NULL))[0]"
    )


def to_timestamp_sql(text_expr: str) -> str:
    """Build SQL that parses an ISO-8601 timestamp with an offset. Other input yields null."""
    # Spark's cast requires seconds before the offset and a period as the decimal separator.
    cleaned = (
        f"regexp_replace(replace({text_expr}, ',', '.'), '(?<=T..:..)(?=[Z+-])', ':00')"
    )
    return f"if({text_expr} RLIKE r'^{ISO_TIMESTAMP}\\z', try_cast({cleaned} AS timestamp_ltz), NULL)"


def json_path(value: Column, path: str, schema: str = "variant") -> Column:
    """Extract `path` from a variant and cast it to `schema`. Incompatible values become null."""
    return F.try_variant_get(value, path, schema)


def json_to_double(value: Column) -> Column:
    """Cast a JSON number or plain decimal string to double. Other values become null."""
    skip_format_check = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    is_plain_decimal = value.try_cast("string").rlike(PLAIN_DECIMAL)
    return F.when(skip_format_check | is_plain_decimal, value.try_cast("double"))


def json_scalar_to_string(value: Column) -> Column:
    """Cast a JSON scalar to string. Objects and arrays become null."""
    return F.when(~F.schema_of_variant(value).contains("<"), value.try_cast("string"))


def is_present(value: Column) -> Column:
    """Return whether a variant is neither SQL NULL nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)
