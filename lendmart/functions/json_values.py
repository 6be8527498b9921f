"""Strict parsing of JSON documents and their values.

Leaf values are read as strings and cast afterwards, so an invalid value rejects one record rather than
the whole document, and its raw text can be quarantined. Spark's casts are too lenient (they accept
``2024`` as a date), so values are validated against regular expressions first.

The value parsers return SQL strings: a statement has dozens of fields, and a single ``selectExpr`` is
much faster to plan than the equivalent ``Column`` expression trees.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = (
    r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?"
)
_PATTERNS = {
    "date": rf"{_DATE_PATTERN}(?:T{_TIME_PATTERN})?",
    "timestamp_ntz": rf"{_DATE_PATTERN} \d\d:\d\d:\d\d",
    "decimal": r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?0*\d{1,4})?",
}

# Parse strict JSON without size limits. The parser's maximum nesting depth of 1,000 still applies.
_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit',
    'maxStringLen', '{2**31 - 1}', 'maxNumLen', '{2**31 - 1}')"""
# Sentinel keys, randomized so that input cannot forge them.
_START, _END = (f"key_{uuid.uuid4().hex}" for _ in range(2))
# Match the next number with a fraction or exponent, resuming at the previous match and skipping strings and integers.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def parse_outline(text: str, schema: str) -> Column:
    """Parse a document's structure into two columns: ``is_json``, and ``json``, the text parsed with ``schema``.

    A field that doesn't match the schema becomes null, as does an array with a mismatched element. A string field
    accepts any value. The result is a generator expression, so it is evaluated once per row and never inlined into
    downstream filters. The parser can't distinguish schema mismatches from syntax errors, so both cause a second parse.
    """
    is_json = f"{_is_fully_parsed_sql('parsed')} OR exists(array({_parse_with_sentinel_sql(text, 'string')}), again -> {_is_fully_parsed_sql('again')})"
    result_lambda = f"is_json -> struct(is_json AS is_json, IF(is_json, parsed.{_START}['{_START}'], NULL) AS json)"
    validate_lambda = f"parsed -> transform(array({is_json}), {result_lambda})[0]"
    return expr(
        f"inline(transform(array({_parse_with_sentinel_sql(text, schema)}), {validate_lambda}))"
    )


def parse_values(text: str, schema: str) -> Column:
    """Parse like ``parse_outline``, preserving the exact text of each number in an object or array.

    Fractional numbers are quoted first, since they would otherwise be parsed as doubles and could lose precision.
    """
    return parse_outline(
        f"""regexp_replace({text}, r'{_NEXT_FLOAT_PATTERN}', '$1"$2"')""", schema
    )


def _parse_with_sentinel_sql(text: str, schema: str) -> str:
    """Build SQL that parses JSON with a sentinel key appended to detect trailing content, which Spark would ignore."""
    wrapped = (
        f"""concat('{{"{_START}": {{"{_START}": ', {text}, ', "{_END}": null}}}}')"""
    )
    return f"from_json({wrapped}, '{_START} map<string, {schema}>, misfit string', {_JSON_OPTIONS})"


def _is_fully_parsed_sql(parsed: str) -> str:
    return f"({parsed}.misfit IS NULL AND map_keys({parsed}.{_START}) <=> array('{_START}', '{_END}'))"


def matches_format_sql(text: str, data_type: str) -> str:
    """Build SQL that checks whether ``text`` matches the format of ``data_type``, without checking its range."""
    return rf"{text} RLIKE r'^{_PATTERNS[data_type.partition('(')[0]]}\z'"


def parse_value_sql(text: str, data_type: str) -> str:
    """Build SQL that casts ``text`` to ``data_type``, or null if invalid. Numbers round half away from zero."""
    if data_type == "string":
        return text
    return f"IF({matches_format_sql(text, data_type)}, try_cast({text} AS {data_type}), NULL)"


def parse_error_reason_sql(text: str, data_type: str) -> str:
    """Build SQL for the rejection reason when ``parse_value_sql`` yields null for a non-null date or number."""
    if data_type == "date":
        return "'bad_date'"
    return f"IF({matches_format_sql(text, data_type)}, 'too_large', 'bad_number')"


def reject_sql(reason: str, field: str = "NULL", text: str = "NULL") -> str:
    """Build SQL for a quarantine entry. If ``field`` is omitted, the entry applies to the whole document."""
    return f"struct({field} AS field, {reason} AS reason, {text} AS raw_value)"
