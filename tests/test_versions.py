"""Review tables that are replaced as a whole."""

import pytest
from pyspark.sql import functions as F

from reelsift.schemas import REVIEW_FIELDS, REVIEW_TABLE
from reelsift.sources.versions import compact_review_table, current_version, read_version, write_version


def test_copies_leave_the_table_and_its_index(spark, tmp_path):
    table, index = f"{tmp_path}/reviews", f"{tmp_path}/index"
    fields = [None, "p", "s", "text", None, "", "m"]
    rows = [(9, *fields), (4, *fields), (5, *[f or None for f in fields]), (6, *["Text" if f == "text" else f for f in fields]), (7, *fields)]
    assert current_version(spark, table) is None
    with pytest.raises(FileNotFoundError):
        read_version(spark, table)
    write_version(spark.createDataFrame(rows, REVIEW_TABLE), table)
    write_version(spark.createDataFrame([(r[0], [1.0]) for r in rows], "id long, embedding array<double>"), index)
    old = read_version(spark, table)
    for _ in range(2):  # a second run removes nothing
        kept = compact_review_table(spark, table, index)
        assert {(r.id, r.n_copies) for r in kept.collect()} == {(4, 3), (5, 1), (6, 1)}
        assert {r.id for r in read_version(spark, index).collect()} == {4, 5, 6}
    assert old.count() == 5 and current_version(spark, table).max_id == 6

    broken = old.withColumn("id", F.raise_error(F.lit("made up")).cast("long"))
    with pytest.raises(Exception, match="made up"):
        write_version(broken, table)
    assert read_version(spark, table).select(REVIEW_FIELDS).count() == 3
