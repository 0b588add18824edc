"""Schema drift detection: profile the JSON paths and types observed in API responses."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import materialize
from tillhouse.sources.extract import deduplicate_responses, explode_responses

_RECORD_KEY = ["endpoint", "page_no", "response_id", "item_index"]
_LEVELS_PER_PASS = 6

_JSON_TYPE = """
    CASE WHEN members IS NOT NULL THEN 'object' WHEN items IS NOT NULL THEN 'array'
    ELSE coalesce(map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')[schema_of_variant(value)], 'number') END
"""


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count occurrences and distinct records per endpoint, path (e.g. '$.products[].quantity') and JSON type.

    Nested values are flattened iteratively, a few levels per pass, until no objects or arrays remain.
    """
    elements = explode_responses(deduplicate_responses(responses))
    pending = elements.selectExpr(
        *_RECORD_KEY, "'$' AS path", "string(NULL) AS json_type", "element AS value"
    )
    pass_results = []
    while not pass_results or not pending.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            pending = _expand_json_level(pending)
        pass_results.append(materialize(pending, "fields"))
        pending = pass_results[-1].filter("json_type IS NULL")
    fields = reduce(DataFrame.union, (df.drop("value") for df in pass_results)).filter(
        "json_type IS NOT NULL"
    )
    return fields.groupBy("endpoint", "path", "json_type").agg(
        F.expr("count(*) AS occurrences"),
        F.count_distinct(*_RECORD_KEY[1:]).alias("records"),
    )


def _expand_json_level(fields: DataFrame) -> DataFrame:
    """Infer the `json_type` of each unvisited `value` and explode its children into new unvisited rows."""
    parsed = fields.selectExpr(
        "*",
        "try_cast(value AS map<string, variant>) AS members",
        "try_cast(value AS array<variant>) AS items",
    )
    parent = f"struct(path, coalesce(json_type, {_JSON_TYPE}) AS json_type, NULL::variant AS value)"
    child = "struct({} AS path, string(NULL) AS json_type, {} AS value)".format
    members = f"""transform(map_entries(members), member -> {child("path || '.' || member.key", "member.value")})"""
    items = f"""transform(items, item -> {child("path || '[]'", "item")})"""
    return parsed.selectExpr(
        *_RECORD_KEY,
        f"inline(concat(array({parent}), coalesce({members}, {items}, array())))",
    )
