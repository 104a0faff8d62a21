"""Review cleaning: flatten scraped pages, split metadata, find the movie, normalise grades.

All steps are row-local built-in expressions, so a cleaning job is one stage with no shuffle and
runs the same on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.grades import with_grades
from reelsift.functions.text import DEFAULT_MOVIE_PREFIX, metadata_columns, movie_slug
from reelsift.sources.scrape import dedup_object, last_entry_per_key, line_error, parsed_pages, scan_scraped_pages

# Keys that cleaning derives and writes over any scraped value of the same name.
DERIVED_KEYS = ["date", "grade", "movie"]


def flatten_reviews(pages: DataFrame) -> DataFrame:
    """One row per review object: ``(line_id, url_pos, url, pos, fields)``; empty lists vanish."""
    return pages.select("line_id", "url_pos", "url",
                        F.posexplode("reviews").alias("pos", "fields"))


def extract_movie_slug(df: DataFrame, prefix: str = DEFAULT_MOVIE_PREFIX,
                       url_col: str = "url") -> DataFrame:
    return df.withColumn("movie", movie_slug(F.col(url_col), prefix))


def split_review_metadata(reviews: DataFrame) -> DataFrame:
    """Add ``additional``, ``grade_raw``, ``date`` and ``error`` from the ``additional`` field."""
    additional = F.try_element_at(F.col("fields"), F.lit("additional"))
    grade_raw, date, error = metadata_columns(F.col("additional"))
    return (reviews.withColumn("additional", additional)
            .withColumn("error", error)
            .withColumn("grade_raw", grade_raw)
            .withColumn("date", date))


def normalize_grades(df: DataFrame, raw_col: str = "grade_raw") -> DataFrame:
    """Add ``grade``, ``grade_score`` and ``grade_kind`` (rules in ``reelsift.functions.grades``)."""
    return with_grades(df, raw_col)


def unparsed_grades(graded: DataFrame) -> DataFrame:
    """Distinct grade texts no rule recognised, with how many reviews carry each."""
    return (graded.where(F.col("grade_kind") == "unparsed")
            .groupBy("grade").agg(F.count(F.lit(1)).alias("n_reviews")))


def grade_kind_counts(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("grade_kind").agg(F.count(F.lit(1)).alias("n_reviews"))


def _field(name: str):
    return F.try_element_at(F.col("fields"), F.lit(name))


def split_and_clean(lines: DataFrame, prefix: str = DEFAULT_MOVIE_PREFIX) -> DataFrame:
    """Every review object with its metadata split, movie found and grade normalised."""
    flat = flatten_reviews(scan_scraped_pages(lines))
    split = split_review_metadata(flat)
    return normalize_grades(extract_movie_slug(split, prefix))


def clean_reviews(lines: DataFrame, prefix: str = DEFAULT_MOVIE_PREFIX,
                  keep_fields: bool = False) -> DataFrame:
    """Cleaned reviews: one row per review object whose metadata splits.

    Columns: line_id, url_pos, url, pos, critic, publication, state, review, movie, date, grade,
    grade_score, grade_kind (and the scraped ``fields`` map when ``keep_fields``).
    """
    cleaned = split_and_clean(lines, prefix).where(F.col("error").isNull())
    cols = [F.col("line_id"), F.col("url_pos"), F.col("url"), F.col("pos"),
            _field("critic").alias("critic"), _field("publication").alias("publication"),
            _field("state").alias("state"), _field("review").alias("review"),
            F.col("movie"), F.col("date"), F.col("grade"), F.col("grade_score"),
            F.col("grade_kind")]
    if keep_fields:
        cols.append(F.col("fields"))
    return cleaned.select(*cols)


def clean_rejects(lines: DataFrame, prefix: str = DEFAULT_MOVIE_PREFIX) -> DataFrame:
    """Review objects whose metadata cannot be split, with the reason."""
    return (split_review_metadata(flatten_reviews(scan_scraped_pages(lines)))
            .where(F.col("error").isNotNull())
            .select("line_id", "url_pos", "url", "pos", "additional", "error"))


def scrape_load_report(lines: DataFrame) -> DataFrame:
    """What became of every scrape line: ``line_id, error, n_pages, n_reviews, n_accepted, n_rejected``.

    A line with an error counts for nothing, even if some of its pages are sound.
    """
    def problem(review):
        return metadata_columns(F.try_element_at(dedup_object(review), F.lit("additional")))[2]

    pages = last_entry_per_key(F.map_entries(parsed_pages(F.col("line"))))
    problems = F.flatten(F.transform("pages", lambda p: F.transform(p["value"], problem)))
    found = (lines.select("line_id", "line", line_error(F.col("line")).alias("error"))
             .select("line_id", "error", F.when(F.col("error").isNull(), pages).alias("pages"))
             .select("line_id", "error", F.size(F.coalesce("pages", F.array())).alias("n_pages"),
                     F.coalesce(problems, F.array()).alias("problems")))
    rejected = F.size(F.filter("problems", lambda x: x.isNotNull()))
    return found.select("line_id", "error", *(c.cast("long").alias(name) for name, c in {
        "n_pages": F.col("n_pages"), "n_reviews": F.size("problems"),
        "n_accepted": F.size("problems") - rejected, "n_rejected": rejected}.items()))


def review_object_json(cleaned: DataFrame) -> DataFrame:
    """Add ``value``: the scraped object with derived date, grade and movie, as UTF-8 JSON.

    Every member is written, nulls included; derived keys replace scraped ones.
    """
    derived = F.create_map(*[e for k in DERIVED_KEYS for e in (F.lit(k), F.col(k))])
    merged = F.map_concat(
        F.map_filter("fields", lambda k, v: ~k.isin(*DERIVED_KEYS)), derived)
    return cleaned.withColumn("value", F.encode(F.to_json(merged), "UTF-8"))
