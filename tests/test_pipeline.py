"""Channel ids, handles, titles and comment texts in these tests are made up for the tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from chorus.operators import quality as Q
from chorus.schemas import RUN_STAGES


class ContainsLetterScorer:
    """A fixed JVM-side rule standing in for a model, so pipeline results are exact."""

    def score(self, df, col):
        pos = F.instr(F.lower(F.col(col)), "a") > 0
        return df.withColumn("sentiment_label", F.when(pos, "POSITIVE").otherwise("NEGATIVE")) \
            .withColumn("sentiment_score", F.when(pos, 0.75).otherwise(0.6))


def _log(spark, rows):
    t0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(r, s, ok, t0 + dt.timedelta(minutes=m)) for r, s, ok, m in rows], RUN_STAGES)


STAGES = ["resolve_input", "fetch_videos", "fetch_comments", "store", "score", "report"]


def test_completion_resume_and_status(spark):
    rows = [(1, s, True, i) for i, s in enumerate(STAGES)]
    rows += [(1, "store", True, 3)]                                            # repeated line
    rows += [(2, " Resolve_Input ", True, 0), (2, "fetch_videos", False, 1)]  # failed at stage two
    rows += [(3, "resolve_input", True, 0), (3, "fetch_videos", None, 1)]     # stopped, ok unknown
    rows += [(4, s, True, i) for i, s in enumerate(STAGES) if s != "store"]
    rows += [(4, "store", False, 10), (4, "store", True, 20)]                 # restarted later
    rows += [(5, "other", True, 0)]
    log = _log(spark, rows)
    c = Q.completion_rate(log).first()
    assert (c.runs, c.completed, c.completion_rate) == (5, 2, 0.4)
    resume = {r.run_id: (r.next_stage, r.stages_done, r.failed) for r in Q.resume_stopped_runs(log).collect()}
    assert resume == {2: ("fetch_videos", 1, True), 3: ("fetch_videos", 1, False), 5: ("resolve_input", 0, False)}
    status = {r.run_id: (r.stages_done, r.status, r.restarts) for r in Q.run_status(log).collect()}
    assert status == {1: (6, "complete", 0), 2: (1, "failed", 0), 3: (1, "stopped", 0), 4: (6, "complete", 1),
                      5: (0, "stopped", 0)}


def test_repeated_failed_line_counts_one_restart(spark):
    rows = [(7, s, True, i) for i, s in enumerate(STAGES) if s != "score"]
    rows += [(7, "score", False, 10), (7, "score", False, 10), (7, " SCORE", False, 12)]
    rows += [(7, "score", True, 20)]
    status = {r.run_id: (r.stages_done, r.status, r.restarts) for r in Q.run_status(_log(spark, rows)).collect()}
    # The line at minute 10 arrives twice and counts once; the untrimmed name at minute 12 is a second failure.
    assert status == {7: (6, "complete", 2)}
