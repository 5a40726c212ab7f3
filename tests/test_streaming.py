"""Streaming jobs give the batch results for any split into files, with restarts and replays."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import as_tuples, event, image, log
from tidemark.operators import history, normalize
from tidemark.operators.audit import batch_profile
from tidemark.sources import changelog
from tidemark.sources.tables import Workspace, session_conf, write_parquet
from tidemark.streaming import BatchMergeStream, HistoryStream, ProfileStream, SilverStream


def _rows():
    k, j = image("k"), image("j")
    return [
        event(1, 1, "c", None, k, 1000),
        event(2, 1, "u", k, image("k", 11.0), 5000),
        event(2, 1, "u", k, image("k", 11.0), 5000),
        event(3, 1, None, None, j, 2000),
        event(4, 2, "c", None, j, 700_000_000),
        event(5, 2, "u", k, image("k", 12.0), 3000),
        event(5, 2, "u", k, image("k", 12.0), 3000),
        event(6, 2, "d", image("j"), None, 800_000_000),
        event(7, 3, "u", image(None), image(None), 900_000_000),
    ]


def _land(spark, path, rows, parts):
    write_parquet(log(spark, rows).repartition(parts), path, mode="append")


def test_streams_match_batch_results_across_restarts(spark):
    ws = Workspace(spark, "stream-test")
    src = ws.table("landing")
    rows = _rows()
    streams = [cls(spark, src, ws.table("out"), max_files_per_trigger=1) for cls in (SilverStream, HistoryStream, ProfileStream)]
    # Copies of seq 2 and seq 5 arrive in separate files; every landing restarts the streams.
    for chunk in (rows[:2], rows[2:5], rows[5:]):
        _land(spark, src, chunk, 2)
        for s in streams:
            s.run_available()
    silver, hist, prof = streams
    full = log(spark, rows)
    assert as_tuples(silver.silver()) == as_tuples(normalize.flatten(full))
    assert as_tuples(silver.quarantined()) == as_tuples(normalize.quarantine(full))
    assert as_tuples(hist.history()) == as_tuples(history.build_versions(normalize.changes(full).drop("batch_id")))
    cols = ["batch_id", "op", "rows", "events", "trips", "late"]
    assert as_tuples(prof.profile(), cols) == as_tuples(batch_profile(full), cols)


def test_batches_are_merged_once_however_often_they_arrive(spark):
    ws = Workspace(spark, "merge-test")
    landing = ws.table("landing")
    rows = [r for r in _rows() if r[1] != 3]
    for batch in (1, 1, 2, 1, 2):
        changelog.land(log(spark, rows).where(F.col("batch_id") == batch), landing, batch)
        changelog.announce(spark, landing, batch)
        if batch == 2:
            BatchMergeStream(spark, landing, ws.table("out")).run_available()
    merged = BatchMergeStream(spark, landing, ws.table("out"))
    assert as_tuples(merged.history()) == as_tuples(history.batch_fold(normalize.changes(log(spark, rows))))


def test_tasks_share_the_rows_of_one_file(spark):
    ws = Workspace(spark, "shared-file")
    _land(spark, ws.table("landing"), [event(seq, 1, None, None, image("k"), 1000) for seq in range(40)], 1)
    stream = SilverStream(spark, ws.table("landing"), ws.table("out"))
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stream.run_available()
    assert stream.quarantined().count() == 40
    assert ws.read("out/quarantine").select(F.input_file_name()).distinct().count() > 1
