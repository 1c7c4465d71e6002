"""Strict, standards-compliant JSON parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliolake.functions.binding import bind_once

_SENTINEL = "_mark_"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Matches non-string JSON values after Spark has coerced them to strings.
_NON_STRING_VALUE_PATTERN = r'\A(?:[\[{]|(?:true|false|"-?Infinity"|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\z)'


def parse_json_object(text: Column, *fields: str) -> Column:
    """Parse the top-level fields (given as DDL), or return null unless the text is exactly one JSON object.

    A type mismatch in a field also yields null; declare the field as ``string`` to accept any value.
    Spark's parser ignores content after the first value, so the text is wrapped in an array between two
    sentinels that must parse intact. The sentinels use the text's own digest, so the text cannot forge them.
    """
    item_schema = ", ".join([*fields, f"{_SENTINEL} string"])

    def parse_with_sentinels(digest: Column) -> Column:
        sentinel = F.concat(F.lit(f'{{"{_SENTINEL}":"'), digest, F.lit('"}'))
        wrapped = F.concat(
            F.lit('{"items":['),
            sentinel,
            F.lit(","),
            text,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        )

        def extract_payload(parsed: Column) -> Column:
            items = parsed["items"]
            has_sentinels = (F.get(items, 0)[_SENTINEL] == digest) & (
                F.get(items, 2)[_SENTINEL] == digest
            )
            return F.when(
                parsed["corrupt"].isNull() & (F.array_size(items) == 3) & has_sentinels,
                F.get(items, 1),
            )

        return bind_once(
            F.from_json(
                wrapped,
                f"items array<struct<{item_schema}>>, corrupt string",
                _JSON_OPTIONS,
            ),
            extract_payload,
        )

    return bind_once(F.substring(F.sha2(text, 256), 1, 32), parse_with_sentinels)


def json_string_or_null(value: Column, text: Column, field: str) -> Column:
    """Return the ``value`` read by `parse_json_object` if ``field`` is a JSON string in ``text``, otherwise null.

    Spark coerces numbers, arrays and other types to their JSON text, so ambiguous values are reparsed to check the type.
    """
    variant_value = F.from_json(text, f"{field} variant", _JSON_OPTIONS)[field]
    return F.when(~value.rlike(_NON_STRING_VALUE_PATTERN), value).when(
        F.schema_of_variant(variant_value) == "STRING", value
    )
