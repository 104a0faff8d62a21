"""Accounts of scrape lines, and scrape files cleaned as a stream, with broken lines and a restart."""

import json

from pyspark.sql import functions as F

from reelsift.operators.cleaning import clean_rejects, clean_reviews, scrape_load_report
from reelsift.plans import table_jobs
from reelsift.session import use_json_settings

URL = "https://www.filmcritics.example/m/alpha/reviews"
GOOD, BAD = {"critic": "Ann", "additional": "Full Review | May 5"}, {"critic": "Bo", "additional": "no date"}
#: Made-up lines, most of them broken on purpose, with their error and number of pages, reviews and rejects.
LINES = [
    (json.dumps({URL: [GOOD, BAD, GOOD], "other": []}), None, 2, 3, 1), ("{}", None, 0, 0, 0), (" {} ", None, 0, 0, 0),
    (f'{{"a": [1], "a": [{json.dumps(BAD)}]}}', None, 1, 1, 1), ("", "not_json", 0, 0, 0), (None, "not_json", 0, 0, 0),
    ('{"a": [', "not_json", 0, 0, 0), ("{} {}", "not_json", 0, 0, 0), ("[]", "not_object", 0, 0, 0),
    ("null", "not_object", 0, 0, 0), ('"{}"', "not_object", 0, 0, 0), ('{"a": [{}], "b": 1}', "not_reviews", 0, 0, 0),
    ('{"a": null}', "not_reviews", 0, 0, 0), ('{"a": [{}, null]}', "not_reviews", 0, 0, 0), ('{"a": [[]]}', "not_reviews", 0, 0, 0),
    ('{"a": "[{}]"}', "not_reviews", 0, 0, 0),
]


def lines(spark):
    return spark.createDataFrame([(i, line[0]) for i, line in enumerate(LINES)], "line_id long, line string")


def test_every_line_is_accounted_for(spark, small_dir):
    use_json_settings(spark)
    found = {r.line_id: tuple(r)[1:] for r in scrape_load_report(lines(spark)).collect()}
    assert found == {i: (error, pages, n, n - bad, bad) for i, (_, error, pages, n, bad) in enumerate(LINES)}
    given = spark.read.parquet(f"{small_dir}/scrape_lines.parquet")
    total = table_jobs.scrape_load_report(spark, small_dir).agg(F.sum("n_accepted"), F.sum("n_rejected"), F.count("error")).first()
    assert tuple(total) == (clean_reviews(given).count(), clean_rejects(given).count(), 0)


def test_stream_sends_what_batch_cleaning_accepts(spark, small_dir):
    sent = table_jobs.scrape_stream(spark, small_dir).drop("value")
    want = table_jobs.clean_reviews(spark, small_dir).select(sent.columns)
    assert sent.count() == want.count() and sent.exceptAll(want).count() == 0
