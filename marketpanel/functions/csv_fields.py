"""SQL fragments for strict CSV parsing, to be embedded in larger expressions.

Spark's CSV reader silently repairs malformed quoting, skips blank lines, and applies one header to
every file, so it is unsuitable for a load that must account for each line. Here a field must either
contain no quotes or separators, or be fully quoted with its inner quotes escaped by doubling.
"""

from marketpanel.functions.sql import literals

# Tokens treated as null in numeric columns. In string columns they are ordinary values.
MISSING_NUMBER_TOKENS = ("NA", "N/A", "NaN", "null")

YEAR_FORMAT = "[0-9]{1,4}"
NUMBER_FORMAT = r"-?[0-9]{1,15}(\.[0-9]{1,4})?"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = '(?:[^"]++|"")*+'


def split_fields(line: str, separator: str) -> str:
    """Split a line into fields and strip their outer quotes; null if the quoting is malformed."""
    unquoted = f'[^"{separator}]*+'
    line_regex = rf'\A(?:(?:"{_QUOTED_TEXT}"|{unquoted}){separator})*+\z'
    field_regex = f'"?+((?<="){_QUOTED_TEXT}|{unquoted})"?{separator}'
    terminated = f"concat({line}, '{separator}')"
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, '{separator}')
             WHEN {terminated} RLIKE r'{line_regex}' THEN regexp_extract_all({terminated}, r'{field_regex}', 1)
        END"""


def field_at(fields: str, position: str) -> str:
    """Return the field at a 1-based position, or null if it is absent."""
    return f"get({fields}, {position} - 1)"


def as_text(field: str) -> str:
    """Unescape doubled quotes in a field, returning null if it is empty."""
    return f"""if({field} = '', NULL, replace({field}, '""', '"'))"""


def _is_missing_number(field: str) -> str:
    return f"coalesce({field}, '') IN ('', {literals(MISSING_NUMBER_TOKENS)})"


def as_number(field: str, data_type: str) -> str:
    return f"if({_is_missing_number(field)}, NULL, try_cast({field} AS {data_type}))"


def is_invalid_number(field: str, number_format: str) -> str:
    """Check whether a field is neither missing nor a number in the given format."""
    return rf"NOT ({_is_missing_number(field)} OR {field} RLIKE r'\A{number_format}\z')"
