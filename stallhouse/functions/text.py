"""String predicates and normalisation. Only U+0020 counts as a space; tabs are not trimmed."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_present(text: Column | str) -> Column:
    """Check that the text is not null, empty or all spaces. Never returns null."""
    return F.isnotnull(text) & (F.rtrim(text) != "")


def fold(text: Column | str) -> Column:
    """Normalise descriptive text for comparison by lowercasing and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def is_one_of(text: Column | str, values: Iterable[str]) -> Column:
    """Check whether the text is in ``values``, ignoring case and the text's trailing spaces."""
    return fold(text).isin([value.lower() for value in values])


def visible_length(text: Column | str) -> Column:
    """Return the length in code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def page_of(url: Column | str) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def safe_folder_name(owner_id: Column) -> Column:
    """Return the id if it is a collision-free name on every file system, otherwise its hash."""
    is_safe = owner_id.rlike(r"\A[a-z0-9-]{1,100}\z")
    return F.when(is_safe, owner_id).otherwise(
        F.concat(F.lit("sha_"), F.sha2(owner_id, 256))
    )
