"""Extract the host and path from a URL. Both are empty if the URL has no ``://``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, translate

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the text between the host and the query or fragment, without normalization."""
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
