"""Expressions for parsing JSON responses to registry lookups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinfold.functions.text import let, null_if_empty

# JSON path to the requested package's repository name.
BASE_PATH = "$.results[0].PackageBase"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(body: Column) -> Column:
    """Return whether a response body is exactly one JSON value.

    Spark's parsers stop after the first value and ignore trailing content. Parsing
    ``[body, "checksum"]`` forces them to read to the end. The checksum is a safe sentinel because
    no body contains its own checksum.
    """
    checksum = F.md5(body)
    wrapped = F.concat(F.lit("["), body, F.lit(',"'), checksum, F.lit('"]'))
    parsed_checksum = F.get(F.from_json(wrapped, "array<string>", STRICT_JSON), 1)
    return F.coalesce(parsed_checksum == checksum, F.lit(False))


def package_base(body: Column) -> Column:
    """Extract the recipe base from a valid response body; null unless it is a non-empty JSON string."""
    # get_json_object strips quotes from a single match. Duplicate the body to distinguish strings from numbers.
    duplicated_body = F.concat(F.lit("["), body, F.lit(","), body, F.lit("]"))
    is_string = F.get_json_object(
        duplicated_body, BASE_PATH.replace("$", "$[*]")
    ).startswith('["')

    def extract_base(response: Column) -> Column:
        base = F.try_variant_get(response, BASE_PATH, "variant")
        # JSON allows duplicate object keys but VARIANT does not, so fall back to get_json_object.
        fallback = F.when(
            response.isNull(), F.when(is_string, F.get_json_object(body, BASE_PATH))
        )
        return fallback.when(F.schema_of_variant(base) == "STRING", base.cast("string"))

    return null_if_empty(let(F.try_parse_json(body), extract_base))
