"""Strict parsing and basic serialisation of JSON messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Valid JSON has no uppercase N or I outside strings, so this rejects unquoted NaN and Infinity.
_STRICT_JSON_LITERALS_PATTERN = r'(?s)\A(?:[^"NI]++|"(?:[^"\\]++|\\.)*+")*+\z'


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, regardless of how many downstream filters use it.

    Spark inlines an ordinary projection into each pushed-down predicate, which would parse a
    message once per filtered field. Wrapping the expression in a generator blocks that pushdown.
    """
    return F.explode(F.array(value))


def with_parsed_message(
    df: DataFrame, text: Column, schema: str, *, allow_nan: bool = False
) -> DataFrame:
    """Add a ``message`` struct column, which is null unless ``text`` is exactly one JSON object.

    Keys are case-sensitive and unknown keys are ignored. A numeric or boolean field with the wrong
    JSON type becomes null without affecting other fields. ``allow_nan`` accepts the quoted values
    ``"NaN"`` and ``"Infinity"`` for doubles.
    """
    # from_json ignores anything after the first value. Wrap the text in an array ending in a hash
    # sentinel that the input cannot forge: the parser reaches it only if nothing trails the object.
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
    }
    parsed = F.from_json(wrapped, f"array<struct<{schema}, _seal bigint>>", options)
    if allow_nan:
        # allowNonNumericNumbers also accepts unquoted NaN and Infinity, so reject those here.
        needs_check = text.contains("NaN") | text.contains("Inf") | text.contains("INF")
        parsed = F.when(
            ~needs_check | text.rlike(_STRICT_JSON_LITERALS_PATTERN), parsed
        )
    is_single_value = (F.size("_values") == 2) & (
        F.get("_values", 1)["_seal"] == sentinel
    )
    message = F.when(is_single_value, F.get("_values", 0).dropFields("_seal"))
    parsed_df = df.withColumn("_values", evaluate_once(parsed))
    return parsed_df.withColumn("message", evaluate_once(message)).drop("_values")


def json_string(value: Column) -> Column:
    """Extract a string from a ``variant`` field, or return null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def to_json_message(fields: list[str]) -> Column:
    """Serialise non-null ``fields`` to a JSON object, with UTC timestamps and NaN as ``"NaN"``."""
    return F.to_json(F.struct(*fields), {"timeZone": "UTC", "ignoreNullFields": "true"})
