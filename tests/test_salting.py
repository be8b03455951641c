"""Small data has no hot keys, so here every repeated key is declared hot."""

from functools import partial

from stallbook.analytics import queries as analytics
from stallbook.models import queries as models
from stallbook.plans import queries as plans
from stallbook.session import run_concurrently
from stallbook.streaming import queries as streaming
from tests.support import final_plan, rows_of

SALTING_JOBS = [
    plans.build_warehouse,
    plans.rejected_lines,
    plans.append_new_customers,
    plans.replay_rejected_lines,
    analytics.seller_scorecard,
    analytics.copurchase_groups,
    streaming.repeat_buyers,
    streaming.order_line_join,
    models.next_purchase_offers,
]


def test_no_result_depends_on_which_keys_are_hot(spark, dirty_dir, monkeypatch):
    def result(job):
        return rows_of(job(spark, dirty_dir))

    plain = run_concurrently(spark, [partial(result, job) for job in SALTING_JOBS])
    monkeypatch.setattr("stallbook.operators.joins._SAMPLE_SHARE", 1.0)
    monkeypatch.setattr("stallbook.operators.joins._TELLING_COUNT", 2)
    monkeypatch.setattr("stallbook.operators.joins._HOT_PER_PARTITION", 1000)
    assert "_salt" in final_plan(analytics.seller_scorecard(spark, dirty_dir))
    salted = run_concurrently(spark, [partial(result, job) for job in SALTING_JOBS])

    for job, expected, actual in zip(SALTING_JOBS, plain, salted):
        assert expected, job.__name__
        assert actual == expected, job.__name__
