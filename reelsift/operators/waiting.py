"""When requests got their answers: the first fitting answer after each, and exact percentiles of waits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN_SECONDS = 600    # requests and answers of one key are matched in spans of time
BINS_PER_DOUBLING = 64


def first_after(requests: DataFrame, answers: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Add to each request the first ``answer`` of its key that isn't before it, or NULL.

    ``requests`` has ``key, at, request`` and ``answers`` has ``key, answer``, a struct that starts with a
    time ``at`` and sorts by what comes first. Each key is cut into spans of time, so a key that most rows
    have is matched in many tasks; what a span lacks comes from the next span with an answer, of which
    there is a row for each key and span. NULL keys match nothing.
    """
    def span(at: Column) -> Column:
        return F.floor(F.unix_micros(at) / F.lit(span_seconds * 1_000_000))

    answers = answers.where("key IS NOT NULL").select("key", span(F.col("answer.at")).alias("span"), "answer")
    asked = requests.select("key", span(F.col("at")).alias("span"), "at", "request")
    empty = F.lit(None).cast(answers.schema["answer"].dataType)
    events = asked.withColumns({"asks": F.lit(True), "answer": empty}).unionByName(answers.select(
        "key", "span", F.col("answer.at").alias("at"), F.lit(False).alias("asks"), "answer",
        F.lit(None).cast(requests.schema["request"].dataType).alias("request")))
    back = Window.partitionBy("key", "span").orderBy(F.desc("at"), "asks", F.desc("answer"))
    own = (events.withColumn("answer", F.last("answer", ignorenulls=True).over(back.rowsBetween(
        Window.unboundedPreceding, 0))).where("asks").drop("asks"))

    spans = (answers.groupBy("key", "span").agg(F.min("answer").alias("first"))
             .unionByName(asked.where("key IS NOT NULL").select("key", "span").distinct(), allowMissingColumns=True)
             .groupBy("key", "span").agg(F.min("first").alias("first")))
    later = Window.partitionBy("key").orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("key", "span", F.last("first", ignorenulls=True).over(later).alias("next"))
    return own.join(spans, ["key", "span"], "left").select(
        "key", "at", "request", F.coalesce("answer", "next").alias("answer"))


def exact_percentiles(values: DataFrame, group_col: str, value_col: str, percents: dict[str, int]) -> DataFrame:
    """Per group and named percent, the smallest value that at least that share of values doesn't exceed.

    ``value_col`` holds whole numbers from 0. Equal values are counted first. Counts in bins that grow with
    the value tell in which bin a percentile lies, so only the values of that bin are put in order.
    """
    bin_of = F.floor(F.log2(F.col(value_col) + 1) * BINS_PER_DOUBLING)
    counted = values.where(F.col(value_col).isNotNull()).groupBy(group_col, value_col).count().withColumn("bin", bin_of)
    by_group = Window.partitionBy(group_col)
    before = by_group.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (counted.groupBy(group_col, "bin").agg(F.sum("count").alias("n"))
            .withColumns({"before": F.coalesce(F.sum("n").over(before), F.lit(0)), "total": F.sum("n").over(by_group)}))
    wanted = F.array(*(F.struct(F.lit(name).alias("name"), F.expr(f"({int(percent)} * total + 99) div 100").alias("place"))
                       for name, percent in percents.items()))
    bins = (bins.select(group_col, "bin", "n", "before", F.inline(wanted))
            .where("place > before AND place <= before + n").drop("n"))
    upto = Window.partitionBy(group_col, "name").orderBy(value_col)
    found = counted.join(bins, [group_col, "bin"]).withColumn("upto", F.col("before") + F.sum("count").over(upto))
    found = found.where("upto >= place").groupBy(group_col, "name").agg(F.min(value_col).alias("value"))
    return found.groupBy(group_col).agg(*(F.min(F.when(F.col("name") == name, F.col("value"))).alias(name)
                                          for name in percents))


def search_service_report(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Per day (UTC) of the requests: how many came, how many were answered, and how long users waited.

    A request is answered by the earliest message with its query as key that isn't older than itself.
    Waits are in seconds; the median and the 95th percentile are waits that occurred.
    """
    asked = requests.select(F.encode("query", "UTF-8").alias("key"), F.col("submitted_at").alias("at"),
                            F.struct(F.lit(0)).alias("request"))
    found = first_after(asked, results.select("key", F.struct(F.col("timestamp").alias("at")).alias("answer")))
    day = F.date_from_unix_date(F.floor(F.unix_micros("at") / F.lit(86_400_000_000)).cast("int"))
    waits = found.select(day.alias("day"), (F.unix_micros("answer.at") - F.unix_micros("at")).alias("wait"))
    counts = waits.groupBy("day").agg(F.count("*").alias("n_requests"), F.count("wait").alias("n_answered"))
    percentiles = exact_percentiles(waits, "day", "wait", {"median_wait": 50, "p95_wait": 95})
    return counts.join(percentiles, "day", "left").select(
        "day", "n_requests", "n_answered", *((F.col(c) / 1e6).alias(c) for c in ("median_wait", "p95_wait")))
