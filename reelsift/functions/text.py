"""Text expressions: slugs from page URLs, search-text normalisation, stripping, metadata split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Where the movie slug starts in a review page URL on the scraped site.
DEFAULT_MOVIE_PREFIX = "https://www.filmcritics.example/m/"


def movie_slug(url: Column, prefix: str = DEFAULT_MOVIE_PREFIX) -> Column:
    """Text after the first ``prefix`` up to the next ``/``; NULL when absent or empty."""
    pattern = r"\Q" + prefix.replace(r"\E", r"\E\\E\Q") + r"\E([^/]*)"
    return F.nullif(F.regexp_extract(url, pattern, 1), F.lit(""))


def collapse_spaces(text: Column) -> Column:
    """Replace each run of spaces and newlines by one space; tabs, CR and case are kept."""
    return F.regexp_replace(text, "[ \n]+", " ")


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (like Python's ``str.strip``)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


# The label in front of the grade in the second part of a review's metadata.
SCORE_LABEL = "Original Score:"


def metadata_columns(additional: Column) -> tuple[Column, Column, Column]:
    """Split ``a | b | c`` metadata into ``(grade_raw, date, error)``.

    Three parts: the second holds ``Original Score:`` then one or more spaces then the raw grade,
    the third is the date. Two parts: the second is the date and there is no grade. Any other
    count, or a missing label, is an error and both values are NULL.
    """
    parts = F.transform(F.split(additional, r"\|", -1), strip_ws)
    n = F.size(parts)
    second = F.get(parts, 1)
    third = F.get(parts, 2)
    label = r"\Q" + SCORE_LABEL + r"\E +(.+)"
    has_label = second.rlike("(?s)" + label)
    error = (F.when(additional.isNull(), "no_metadata")
             .when(~n.isin(2, 3), "part_count")
             .when((n == 3) & ~has_label, "no_score_label"))
    grade_raw = F.when(error.isNull() & (n == 3), F.regexp_extract(second, "(?s)" + label, 1))
    date = F.when(error.isNull(), F.when(n == 3, third).otherwise(second))
    return grade_raw, date, error
