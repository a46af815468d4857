"""Strict parsing of strings into the data contract's types.

Spark's casts are lenient (``'1d'`` is a double, ``'2026-3-1'`` a date), so each string is first
matched against the exact format that the contract allows. Anything else becomes null without
raising, regardless of ANSI mode. The expressions are SQL strings so that rules can be composed
from them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "int": r" *+[+-]?\d++ *+",
    "double": r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+",
    "boolean": "(?i:true|1|false|0)",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r"T\d\d:\d\d:\d\dZ",
}
_END_MARKER = "end of text"

# Unicode noncharacters are reserved for internal use, so they should not appear in source data.
_NUMBER_MARKER = "\ufdd0\ufdd1"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}\]])"

# An unquoted JSON number either follows an object key or appears in an array.
_NUMBER_PREFILTER_PATTERN = r'"\s*+:\s*+[-\d]|\['


def parse_sql(text: str, target_type: str) -> str:
    """Build SQL that casts the expression ``text``, yielding null if missing or unparseable."""
    if target_type == "string":
        return f"CASE WHEN {text} != '' THEN {text} END"
    cast_expr = f"try_cast({text} AS {target_type})"
    if target_type == "double":
        # A large exponent can overflow to infinity, which is not a valid measurement.
        cast_expr = f"CASE WHEN abs({cast_expr}) < double('inf') THEN {cast_expr} END"
    return rf"CASE WHEN {text} RLIKE r'^{_TYPE_PATTERNS[target_type]}\z' THEN {cast_expr} END"


def json_object_sql(text: str, schema: str) -> str:
    """Build SQL that parses ``text`` to a struct, or null unless it is one complete JSON object.

    ``schema`` is DDL whose first field must be a string. ``from_json`` ignores trailing content
    after the first value, so the input is wrapped in an array and followed by a sentinel object.
    The sentinel is parsed as the second and last element only if the input was exactly one value.
    """
    first_field = schema.split()[0]
    wrapped = f"""concat('[', {text}, ',{{"{first_field}":"{_END_MARKER}"}}]')"""
    options = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    parsed = f"from_json({wrapped}, 'array<struct<{schema}>>', {options})"
    is_single_object = (
        f"size(items) = 2 AND get(items, 1).{first_field} = '{_END_MARKER}'"
    )
    return f"transform(array({parsed}), items -> CASE WHEN {is_single_object} THEN items[0] END)[0]"


def json_string_fields_sql(text: str, field_names: Sequence[str]) -> str:
    """Like :func:`json_object_sql`, but read every field as a string in its original format.

    ``from_json`` would normalize ``1.50`` to ``1.5``, so numbers are wrapped in quotes and markers
    before parsing and unwrapped afterwards. All struct fields are null for a malformed object.
    """
    next_number_pattern = (
        rf'\G((?:{_JSON_STRING_PATTERN}|[^"\d-]++)*+)({_JSON_NUMBER_PATTERN})'
    )
    quoted = f"""regexp_replace({text}, r'{next_number_pattern}', '$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"')"""
    preprocessed = f"if({text} RLIKE r'{_NUMBER_PREFILTER_PATTERN}', {quoted}, {text})"
    parsed = json_object_sql(
        preprocessed, ", ".join(f"{name} string" for name in field_names)
    )
    field_exprs = ", ".join(
        f"""if(contains(record.{name}, '{_NUMBER_MARKER}'),
            regexp_replace(record.{name}, '"?{_NUMBER_MARKER}"?', ''), record.{name}) AS {name}"""
        for name in field_names
    )
    return f"transform(array({parsed}), record -> struct({field_exprs}))[0]"


def csv_values_sql(line: str) -> str:
    """Build SQL that splits a CSV line with any number of fields into unquoted values."""
    value_pattern = r""",("(?:[^"]++|"")*+[^,]*+|[^,]*+)"""
    unquoted = (
        """if(v LIKE '"%"', replace(substr(v, 2, length(v) - 2), '""', '"'), v)"""
    )
    return f"transform(regexp_extract_all(concat(',', {line}), r'{value_pattern}'), v -> {unquoted})"


def is_missing_sql(text: str) -> str:
    """Build a SQL predicate for null or empty strings. Whitespace-only strings are not missing."""
    return f"({text} IS NULL OR {text} = '')"


def present_sql(text: str) -> str:
    """Negate :func:`is_missing_sql` in a form that supports Parquet predicate pushdown."""
    return f"({text} IS NOT NULL AND {text} != '')"


def literal_sql(text: str) -> str:
    """Quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list_sql(values: Iterable[str]) -> str:
    """Format strings as the literal list of a SQL ``IN`` clause."""
    return "(" + ", ".join(literal_sql(value) for value in values) + ")"
