"""Column expressions for parsing URLs. Parts are empty if the URL is null or has no ``://``."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, translate

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def lower_ascii_column(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url_column: str) -> Column:
    """Extract and lowercase the text between the first ``://`` and the path, query or fragment."""
    return lower_ascii_column(_extract_url_part(url_column, 1))


def extract_path(url_column: str) -> Column:
    """Extract the text between the host and the query or fragment."""
    return _extract_url_part(url_column, 2)


def _extract_url_part(url_column: str, group: int) -> Column:
    return coalesce(
        regexp_extract(col(url_column).cast("string"), _HOST_AND_PATH, group), lit("")
    )
