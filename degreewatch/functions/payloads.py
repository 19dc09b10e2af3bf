"""Column expressions that validate a sensor payload and extract its temperature and humidity.

A valid payload begins with a strict JSON object whose only keys are ``temperature`` and
``humidity``; trailing content is ignored. Every value must be null, a number or a quoted number,
and must fit a 32-bit integer once truncated toward zero. For duplicate keys, the last value wins.

Valid objects are flat, so regular expressions can match them exactly. Regexes are faster than
``from_json``, support whole-stage code generation and preserve a number's exact digits. Errors are
classified by a token scan instead, which handles payloads of any length or nesting depth.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

FIELDS = ("temperature", "humidity")

EMPTY_PAYLOAD = "empty payload"
NOT_AN_OBJECT = "not a JSON object"
UNKNOWN_FIELD = "unknown field"
BAD_VALUE = "bad value"


def _json_key_pattern(name: str) -> str:
    """Build a regex for a JSON key, allowing any letter to be written as a Unicode escape."""
    escaped = "".join(rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in name)
    return f"(?:{name}|{escaped})"


# Possessive quantifiers match iteratively, so a very long payload cannot overflow the stack.
_SPACE = r"[ \t\r\n]*+"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_VALUE = rf'null|{_NUMBER}|"(?:[-+.eE\d]|\\u00(?i:3\d|2[bde]|[46]5))++"'
_MEMBER = "|".join(
    rf'"{_json_key_pattern(name)}"{_SPACE}:{_SPACE}({_VALUE})' for name in FIELDS
)
_OBJECT = rf'^{_SPACE}\{{{_SPACE}(?:(?:{_MEMBER}){_SPACE}(?:,{_SPACE}(?=")|(?!")))*+\}}'

# Fast path for the format nearly all sensors send: one temperature, and values with at most two
# integer digits. These payloads are always valid, so one short regex both validates them and
# extracts the integer temperature.
_FAST_PATH_OBJECT = (
    r'^\{"(?:humidity": *[1-9]?\d, *")?temperature": *("?)(-?[1-9]?\d)(?:\.\d+)?\1'
    r'(?:, *"humidity": *\1[1-9]?\d\1)?\}'
)

# Matches each mantissa digit after the 15th significant digit, in a comma-separated number list.
_EXCESS_DIGIT = r"((?:^|,)-?[0.]*+(?:\d\.?){15}|\G(?!^)\.?)\d"

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NEXT_TOKEN = rf"\G{_SPACE}({_STRING}|{_NUMBER}|true|false|null|[\[\]{{}}:,])"
_KNOWN_NAME = rf'^"(?:{"|".join(map(_json_key_pattern, FIELDS))})"\z'
_VALUE_STARTS = '"{[tfn-0123456789'


def usual_temperature(payload: str) -> Column:
    """Extract the temperature from a fast-path payload. Return null for any other payload."""
    return expr(
        f"CAST(nullif(regexp_extract({payload}, r'{_FAST_PATH_OBJECT}', 2), '') AS INT)"
    )


def extract_humidity_fast_path(payload: str) -> Column:
    """Extract the humidity, or 0 if missing, from a payload known to match the fast path."""
    members = f"""concat('"humidity":0,', substring_index({payload}, '}}', 1))"""
    value = (
        f"""substring_index(substring_index({members}, '"humidity":', -1), ',', 1)"""
    )
    return expr(f"""CAST(replace({value}, '"') AS INT)""")


def is_well_formed(payload: str) -> Column:
    """Return whether the payload begins with an object of known keys and number-like values."""
    return expr(f"{payload} RLIKE r'{_OBJECT}'")


def is_absent(payload: str, field: str) -> Column:
    """Return whether a field of a well-formed payload is missing or null."""
    return expr(f"{_last_value_sql(payload, field)} IN ('', 'null')")


def extract_measurement(payload: str, field: str) -> Column:
    """Extract a field from a valid payload as an integer, defaulting to 0 if missing or null."""
    raw_value = f"""replace(regexp_replace({_last_value_sql(payload, field)}, '^(null)?$', '0'), '"')"""
    return expr(_to_int_sql(raw_value))


def has_valid_values(payload: str) -> Column:
    """Return whether every value in a well-formed payload is null or fits a 32-bit integer.

    Values overwritten by a duplicate key are also checked.
    """
    values = rf"""regexp_extract_all(substring_index({payload}, '}}', 1), r':\s*+"?([^",\s]+)')"""
    numbers = _normalize_numbers_sql(
        f"replace(concat_ws(',', '0', {values}), 'null', '0')"
    )
    integers = (
        f"try_cast(try_cast(split({numbers}, ',') AS ARRAY<DOUBLE>) AS ARRAY<INT>)"
    )
    return expr(f"sort_array({integers})[0] IS NOT NULL")


def reject_reason(payload: str) -> Column:
    """Return the rejection reason for a payload that is known to be invalid."""
    unknown_field_sql = (
        f"IF(state.name RLIKE r'{_KNOWN_NAME}', NULL, '{UNKNOWN_FIELD}')"
    )
    return coalesce(
        _scan_for_first_error(payload, unknown_field_sql)["problem"], lit(BAD_VALUE)
    )


def find_first_error(payload: str) -> Column:
    """Return an invalid payload's first error as a struct of ``problem`` and ``field``.

    ``field`` is the raw key of the first invalid top-level field. ``problem`` reports an unknown
    field or the type of bad value. If the payload is not a JSON object, ``problem`` is the
    rejection reason and ``field`` is null.
    """
    error_sql = rf"""CASE
        WHEN state.name NOT RLIKE r'{_KNOWN_NAME}' THEN '{UNKNOWN_FIELD}'
        WHEN token = 'null' THEN NULL
        WHEN token IN ('true', 'false') THEN 'boolean'
        WHEN token = '[' THEN 'array'
        WHEN token = '{{' THEN 'object'
        WHEN startswith(token, '"') AND {unquote_json_sql("token")} NOT RLIKE r'^{_NUMBER}\z'
            THEN 'non-numeric string'
        WHEN {_to_int_sql("""replace(token, '"')""")} IS NULL THEN 'out of range' END"""
    return _scan_for_first_error(payload, error_sql)


def unquote_json_sql(json_string: str) -> str:
    """Build SQL that unquotes and unescapes a JSON string."""
    return f"CAST(try_parse_json({json_string}) AS STRING)"


def _scan_for_first_error(payload: str, error_sql: str) -> Column:
    """Validate a payload's syntax token by token and record the first field ``error_sql`` flags.

    ``error_sql`` is a SQL expression over ``state.name`` and the value's first ``token``. In the
    parser state, ``closers`` is the stack of pending closing brackets. ``expects`` holds the valid
    first characters of the next token, and is empty after a syntax error or the end of the object.
    """
    first_char = "left(token, 1)"
    is_key = """state.expects IN ('"', '"}')"""
    is_top_level_value = f"state.closers = '}}' AND state.expects = '{_VALUE_STARTS}'"
    closers = f"""CASE WHEN NOT contains(state.expects, {first_char}) THEN state.closers
        WHEN token IN ('{{', '[') THEN translate(token, '{{[', '}}]') || state.closers
        WHEN token IN ('}}', ']') THEN substr(state.closers, 2) ELSE state.closers END"""
    expects = f"""CASE WHEN NOT contains(state.expects, {first_char}) OR token = state.closers THEN ''
        WHEN token = '{{' THEN '"}}'
        WHEN token = '[' THEN '{_VALUE_STARTS}]'
        WHEN token IN ('}}', ']') THEN ',' || substr(state.closers, 2, 1)
        WHEN token = ',' AND startswith(state.closers, '}}') THEN '"'
        WHEN token IN (',', ':') THEN '{_VALUE_STARTS}'
        WHEN {is_key} THEN ':' ELSE ',' || left(state.closers, 1) END"""
    return expr(rf"""aggregate(
            regexp_extract_all(coalesce({payload}, ''), r'{_NEXT_TOKEN}'),
            struct('' AS closers, '{{' AS expects, string(NULL) AS name, string(NULL) AS problem),
            (state, token) -> struct(
                {closers} AS closers,
                {expects} AS expects,
                IF({is_key} AND state.problem IS NULL, token, state.name) AS name,
                coalesce(state.problem, IF({is_top_level_value}, {error_sql}, NULL)) AS problem),
            state -> CASE
                WHEN coalesce({payload}, '') RLIKE r'^{_SPACE}\z'
                    THEN struct('{EMPTY_PAYLOAD}' AS problem, string(NULL) AS field)
                WHEN state.closers <> '' OR {payload} NOT RLIKE r'^{_SPACE}\{{'
                    THEN struct('{NOT_AN_OBJECT}' AS problem, string(NULL) AS field)
                ELSE struct(state.problem AS problem, state.name AS field) END)""")


def _to_int_sql(raw_value: str) -> str:
    """Build SQL that truncates a value to a 32-bit integer; null if non-numeric or out of range."""
    return f"try_cast(try_cast({_normalize_numbers_sql(raw_value)} AS DOUBLE) AS INT)"


def _normalize_numbers_sql(raw_values: str) -> str:
    """Build SQL that unescapes comma-separated numbers; empty if any value is non-numeric.

    Digits beyond double precision are zeroed so that 23.99999999999999999 does not round up to 24.
    """
    unescaped = unquote_json_sql(f"""concat('"', {raw_values}, '"')""")
    numbers = rf"regexp_extract({unescaped}, r'^{_NUMBER}(?:,{_NUMBER})*+\z', 0)"
    return rf"regexp_replace({numbers}, r'{_EXCESS_DIGIT}', r'$1\0')"


def _last_value_sql(payload: str, field: str) -> str:
    """Build SQL that extracts a field's last value as raw JSON; empty if the field is missing."""
    return f"regexp_extract({payload}, r'{_OBJECT}', {FIELDS.index(field) + 1})"
