"""Parse object keys, file names and storage URIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STORAGE_SCHEME = "s3://"
_SAFE_NAME_LENGTH = 80


def base_name(path: Column | str) -> Column:
    """Return the part after the last `/`, or the whole path if it has none."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the part before the last `/`, or an empty string if the path has none."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def extension(name: Column | str) -> Column:
    """Return the file extension with its dot, or an empty string. Leading dots are ignored."""
    has_extension = F.ltrim(name, F.lit(".")).contains(".")
    suffix = F.concat(F.lit("."), F.substring_index(name, ".", -1))
    return F.when(has_extension, suffix).otherwise("")


def stem(name: Column | str) -> Column:
    """Return the file name without its extension."""
    return F.left(name, F.length(name) - F.length(extension(name)))


def parse_s3_uri(uri: Column) -> tuple[Column, Column]:
    """Split an `s3://` URI into bucket and key.

    Both are null for any other scheme, and the key is null if nothing follows the bucket.
    """
    path = F.substr(uri, F.lit(len(_STORAGE_SCHEME) + 1))
    parts = F.when(uri.startswith(_STORAGE_SCHEME), F.split(path, "/", 2))
    return F.get(parts, 0), F.get(parts, 1)


def name_with_digest(label: Column, unique_key: Column) -> Column:
    """Build a file name from the sanitized label plus a hash of `unique_key` for uniqueness."""
    sanitized = F.left(
        F.regexp_replace(label, "[^A-Za-z0-9_-]", "_"), F.lit(_SAFE_NAME_LENGTH)
    )
    # Spark and Hadoop treat files that start with an underscore as hidden.
    return F.concat_ws(
        "-", F.ltrim(sanitized, F.lit("_")), F.left(F.md5(unique_key), F.lit(16))
    )


def sanitize_name(value: Column) -> Column:
    """Return the value if it is a portable directory name, else sanitize it and append a hash."""
    is_safe = value.rlike(rf"\A[A-Za-z0-9][A-Za-z0-9_-]{{0,{_SAFE_NAME_LENGTH}}}\z")
    return F.when(is_safe, value).otherwise(name_with_digest(value, value))
