import os
import tempfile
from chorus.operators import summaries as S
from chorus.sources.tables import Tables
from tests.conftest import table_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summaries_stay_on_the_jvm_with_pushed_filters(spark):
    t = Tables(spark, table_root("sf0.001"))
    vs = S.video_summary(t.comments, t.videos)
    plan = _plan(vs) + _plan(S.channel_summary(vs))
    assert "Python" not in plan
    formatted = spark._jvm.PythonSQLUtils.explainString(vs._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [IsNotNull(is_valid), EqualTo(is_valid,1), IsNotNull(video_id)]" in formatted
    assert "ReadSchema: struct<video_id:string,sentiment_label:string,sentiment_score:double,is_valid:int>" in formatted
