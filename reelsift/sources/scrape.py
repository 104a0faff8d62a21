"""Scrape files: JSON lines whose keys are page URLs, each holding a list of review objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.payloads import single_json_value
from reelsift.schemas import SCRAPE_PAGE_MAP


def read_scrape_lines(spark: SparkSession, path: str) -> DataFrame:
    """A scrape table of ``(line_id, line)``; a folder of text files is numbered by position."""
    if path.endswith(".parquet"):
        return spark.read.parquet(path).select("line_id", "line")
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return lines.withColumn("line_id", F.monotonically_increasing_id()).select("line_id", "line")


def last_entry_per_key(entries: Column) -> Column:
    """Drop map entries whose key occurs again later (JSON objects: the last occurrence counts).

    ``entries`` is bound once to a lambda argument, so an expensive input (a parsed line) is
    evaluated once per row, not once per entry.
    """
    def keep_last(es: Column) -> Column:
        indexed = F.transform(es, lambda e, i: F.struct(i.alias("i"), e.alias("e")))
        kept = F.filter(indexed, lambda x: ~F.exists(
            indexed, lambda y: (y["e"]["key"] == x["e"]["key"]) & (y["i"] > x["i"])))
        return F.transform(kept, lambda x: F.struct(x["i"].alias("url_pos"),
                                                    x["e"]["key"].alias("key"),
                                                    x["e"]["value"].alias("value")))

    return F.transform(F.array(entries), keep_last)[0]


def dedup_object(m: Column) -> Column:
    """A map parsed from one JSON object, with a repeated key keeping its last value."""
    kept = last_entry_per_key(F.map_entries(m))
    return F.map_from_entries(F.transform(kept, lambda x: F.struct(x["key"], x["value"])))


def line_error(line: Column) -> Column:
    """Why a scrape line can't be read: not_json, not_object or not_reviews; NULL if it can.

    A readable line is one JSON object, and each of its values a list that holds only objects. Of a key
    that repeats, the last value counts.
    """
    def is_object(value: Column) -> Column:
        return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()

    def holds_objects(value: Column) -> Column:
        return F.coalesce(F.forall(F.try_variant_get(value, "$", "array<variant>"), is_object), F.lit(False))

    def classify(value: Column) -> Column:
        pages = F.try_variant_get(value, "$", "map<string,variant>")
        return (F.when(value.isNull(), "not_json").when(pages.isNull(), "not_object")
                .when(~F.forall(F.map_values(pages), holds_objects), "not_reviews"))

    return F.transform(F.array(single_json_value(line)), classify)[0]


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """Whole lines that can't be read, each with the ``error``."""
    return lines.select("line_id", "line", line_error(F.col("line")).alias("error")).where("error IS NOT NULL")


def parsed_pages(line: Column) -> Column:
    """The map from URLs to reviews that a line holds, with repeated URLs; NULL if it can't be read.

    Where the first of two values of a URL is no list of reviews, the line is read again with the last alone.
    """
    def pages(text: Column) -> Column:
        return F.from_json(text, SCRAPE_PAGE_MAP, {"allowSingleQuotes": "false"})

    return F.coalesce(pages(line), pages(F.to_json(F.try_parse_json(line))))


def scan_scraped_pages(lines: DataFrame) -> DataFrame:
    """One row per distinct URL of each line: ``(line_id, url_pos, url, reviews)``.

    ``reviews`` is the URL's list in order, each object a text map (JSON null -> NULL value,
    numbers and booleans as their JSON text, unknown keys kept). An empty list stays an empty
    array. Parsing is row-local, so the scan needs no shuffle.
    """
    parsed = lines.select(
        "line_id",
        F.explode(last_entry_per_key(F.map_entries(parsed_pages(F.col("line"))))).alias("p"),
    )
    return parsed.select(
        "line_id",
        F.col("p.url_pos").alias("url_pos"),
        F.col("p.key").alias("url"),
        F.transform(F.coalesce(F.col("p.value"), F.array()), dedup_object).alias("reviews"),
    )
