import datetime as dt
import random

from chorus.operators.quality import stage_times, stalled_runs
from chorus.schemas import RUN_STAGE_ORDER, RUN_STAGES
from chorus.session import new_run_dir
from chorus.sources.store import Store
from chorus.streaming.monitors import stream_stalled_runs

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def at(minute):
    return T0 + dt.timedelta(minutes=minute)


def by_hand(lines):
    """Stalls found line by line from ``(run_id, stage, ok, minute)``."""
    lines = [(run, stage.strip().lower(), ok, minute) for run, stage, ok, minute in lines if stage.strip().lower() in RUN_STAGE_ORDER]
    latest, found = max(line[3] for line in lines), set()
    for run, _, _, t in lines:
        own = [line for line in lines if line[0] == run]
        done = {line[1] for line in own if line[2] and line[3] <= t}
        later = [line[3] for line in own if line[3] > t]
        if len(done) < 6 and (min(later) > t + 30 if later else latest > t + 30):
            found.add((run, at(t), max((line[1] for line in own if line[3] == t), key=RUN_STAGE_ORDER.index), len(done)))
    return found


def rows(df):
    return {(r.run_id, r.stalled_at.astimezone(dt.timezone.utc), r.last_stage, r.stages_done) for r in df.collect()}


def test_stalls_equal_a_search_line_by_line(spark):
    draw = random.Random(9)  # log lines made up for this test
    lines = [(draw.randrange(12), draw.choice([*RUN_STAGE_ORDER, " STORE ", "other"]), draw.choice([True, True, False, None]), draw.randrange(0, 400, 10))
             for _ in range(150)]
    log = spark.createDataFrame([(r, s, ok, at(m)) for r, s, ok, m in lines], RUN_STAGES)
    assert rows(stalled_runs(stage_times(log))) == by_hand(lines) != set()


def test_each_silence_is_reported_once_while_the_log_grows(spark):
    root, out = new_run_dir(spark, "test"), new_run_dir(spark, "test")
    lines = [(1, "resolve_input", True, 0), (2, "resolve_input", True, 20), (1, "fetch_videos", True, 100), (2, "store", False, 101),
             (3, "report", True, 200)]
    reported = []
    for part in (lines[:2], lines[2:4], [], lines[4:] + lines[:1]):
        if part:
            spark.createDataFrame([(r, s, ok, at(m)) for r, s, ok, m in part], RUN_STAGES).write.mode("append").parquet(f"{root}/run_stages")
        found = stream_stalled_runs(spark, root, out)
        reported.append(rows(Store(spark, f"{out}/alerts").read("new_alerts")))
    assert reported[0] == reported[2] == set() and len(reported[1]) == 2 and len(reported[3]) == 2
    assert rows(found) == by_hand(lines) == reported[1] | reported[3]
