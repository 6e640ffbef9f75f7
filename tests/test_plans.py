"""Physical-plan properties the jobs rely on to scale."""

from touchline.plans import  linkage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_name_folding_runs_once_per_side(spark, sf001):
    plan = _plan(linkage.run_link_match_rate(spark, sf001))
    assert plan.count("ArrowEvalPython") == 2
    assert "NestedLoop" not in plan and "Cartesian" not in plan
