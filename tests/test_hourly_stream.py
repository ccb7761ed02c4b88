"""Hourly counts of a score stream, over a stop and a restart."""

from datetime import datetime, timezone

from specklepair.streaming.scores import scores_per_hour_stream

SCHEMA = "run_id string, row_id string, scored_at timestamp, prob_original double"


def at(hour, minute=0, day=1):
    return datetime(2024, 5, day, hour, minute, tzinfo=timezone.utc)


def test_hours_are_appended_once_and_late_rows_dropped(spark, tmp_path):
    # scores made up for the test; each list lands as one file
    before_stop = [
        [("a", "r1", at(1, 5), 0.5), ("a", "r1", at(2, 10), 0.75), ("a", "r2", at(1, 20), float("nan"))],
        [("a", "r2", at(2, 30), 0.25), ("b", "r1", at(2, 40), None)],
    ]
    after_restart = [
        [("a", "r1", at(12), 1.0)],
        [("b", "r1", at(13), 0.5)],  # the watermark drops late rows from the batch after next on
        [("a", "r3", at(3), 0.9)],
        [(None, None, at(0, day=3), None)],  # closes all hours
    ]
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    for files in (before_stop, after_restart):
        for rows in files:
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        scores_per_hour_stream(stream, table, checkpoint).awaitTermination()
    found = {(r.run_id, r.window_start.hour): (r.rows, r.rescored, r.nan_rows, r.mean_prob)
             for r in spark.read.parquet(table).collect()}
    assert found == {("a", 1): (2, 0, 1, 0.5), ("a", 2): (2, 2, 0, 0.5), ("b", 2): (1, 0, 0, None),
                     ("a", 12): (1, 1, 0, 1.0), ("b", 13): (1, 1, 0, 0.5)}
