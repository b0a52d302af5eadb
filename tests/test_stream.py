"""The change stream equals the whole feed applied at once, across a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators import changes
from skyledger.plans import jobs
from skyledger.plans.tables import CleanTables
from skyledger.schema import CHANGE_SCHEMAS, CLEAN_SCHEMAS
from skyledger.streaming.change_stream import ChangeStream, state_dir


def stored_bytes(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet"))


@pytest.mark.parametrize("compact_every", [2, 10])
def test_stream_survives_restart(spark, small_dir, tmp_path, compact_every):
    t = CleanTables(spark, small_dir)
    feed = t.changes("flight_changes")
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    third = feed.withColumn("part", F.ntile(3).over(Window.orderBy("received_at", "seq")))
    parts = [third.where(F.col("part") == i).drop("part") for i in (1, 2, 3)]

    work = str(tmp_path / "work")
    names = ["flights", "ticket_flights", "boarding_passes"]
    initial = jobs._write_initial(t, names, work)
    initial["id_mark"] = jobs._write_id_mark(t.flights.select(F.col("flight_id").alias("id")),
                                             os.path.join(work, "initial", "id_mark"))
    schemas = {n: CLEAN_SCHEMAS[n] for n in names} | {"id_mark": jobs.ID_MARK_SCHEMA}

    def stream():
        return ChangeStream(spark, landing, CHANGE_SCHEMAS["flight_changes"], initial, schemas,
                            changes.FLIGHT_REMOVALS, jobs._apply_flights, work, compact_every=compact_every)

    for i in (0, 1):
        parts[i].coalesce(1).write.parquet(os.path.join(landing, f"tmp{i}"))
        src = [f for f in os.listdir(os.path.join(landing, f"tmp{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(landing, f"tmp{i}", src), os.path.join(landing, f"feed{i}.parquet"))
    stream().run(max_files_per_trigger=1)
    assert os.path.isdir(state_dir(work, 1)) and not os.path.isdir(state_dir(work, 2))

    # Restart with the same checkpoint after a third file lands: only it is processed.
    parts[2].coalesce(1).write.parquet(os.path.join(landing, "tmp2"))
    src = [f for f in os.listdir(os.path.join(landing, "tmp2")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(landing, "tmp2", src), os.path.join(landing, "feed2.parquet"))
    s = stream()
    s.run(max_files_per_trigger=1)
    assert os.path.isdir(state_dir(work, 2)) and not os.path.isdir(state_dir(work, 3))

    streamed = s.outcomes(jobs.FLIGHT_OUTCOME_SCHEMA).select("seq", "op", "flight_id", "outcome")
    assert streamed.count() == feed.count()
    f, legs, passes, whole = changes.apply_flight_changes(t.flights, t.legs, t.passes, feed)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, whole.collect()))
    for name, want in (("flights", f), ("ticket_flights", legs), ("boarding_passes", passes)):
        final = s.latest_state(name, 2)
        assert sorted(map(tuple, final.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    # Only every second batch writes whole tables here, and none within ten batches.
    whole = [os.path.isdir(os.path.join(state_dir(work, b), "flights", "base")) for b in range(3)]
    assert whole == [False, compact_every == 2, False]
    assert stored_bytes(os.path.join(state_dir(work, 2), "ticket_flights")) < 0.2 * stored_bytes(initial["ticket_flights"])


def test_stream_with_no_feed_files_reports_nothing(spark, small_dir, tmp_path):
    t = CleanTables(spark, small_dir)
    landing = str(tmp_path / "empty")
    os.makedirs(landing)
    work = str(tmp_path / "work")
    names = ["flights", "ticket_flights", "boarding_passes"]
    initial = jobs._write_initial(t, names, work)
    initial["id_mark"] = jobs._write_id_mark(t.flights.select(F.col("flight_id").alias("id")),
                                             os.path.join(work, "initial", "id_mark"))
    schemas = {n: CLEAN_SCHEMAS[n] for n in names} | {"id_mark": jobs.ID_MARK_SCHEMA}
    s = ChangeStream(spark, landing, CHANGE_SCHEMAS["flight_changes"], initial, schemas,
                     changes.FLIGHT_REMOVALS, jobs._apply_flights, work)
    s.run()
    assert s.outcomes(jobs.FLIGHT_OUTCOME_SCHEMA).count() == 0


@pytest.mark.parametrize("job, feed", [(jobs.flight_change_stream, "flight_changes"), (jobs.doc_booking_change_stream, "booking_changes")])
def test_feed_in_a_folder_of_parts_equals_the_single_file(spark, small_dir, tmp_path, job, feed):
    for name in os.listdir(small_dir):
        if name != f"{feed}.parquet":
            os.symlink(os.path.join(small_dir, name), tmp_path / name)
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path))
    spark.read.parquet(f"{small_dir}/{feed}.parquet").repartition(3).write.parquet(f"{tmp_path}/{feed}.parquet")
    assert sorted(map(tuple, job(spark, str(tmp_path)).collect())) == sorted(map(tuple, job(spark, small_dir).collect()))
