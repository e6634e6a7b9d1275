"""Choice of fine-tuning actions, on a Q-table made up for these tests."""

import math

from lanewatch.operators import drift as R

STEPS = 20_000


def test_actions_follow_the_policy_unless_they_explore(spark):
    best = {"low": R.ACTIONS[2], "tied": R.ACTIONS[1]}
    values = [("low", a, float(a == best["low"])) for a in R.ACTIONS]
    values += [("tied", a, float(a != R.ACTIONS[0])) for a in R.ACTIONS]
    q = spark.createDataFrame(values, "state string, action string, q double")
    state = "CASE step % 3 WHEN 0 THEN 'low' WHEN 1 THEN 'tied' ELSE 'unseen' END AS state"
    steps = spark.range(STEPS).selectExpr("id AS step", "id AS g").selectExpr("*", state)
    found = R.choose_actions(steps, q, STEPS).toPandas().set_index("step").sort_index()
    again = R.choose_actions(steps.repartition(5), q, STEPS).toPandas().set_index("step").sort_index()
    assert found.equals(again)

    for step in (0, STEPS // 2, STEPS - 1):
        share = step / (STEPS - 1)
        expected = R.EPS_END + (R.EPS_START - R.EPS_END) * math.exp(-R.EPS_K * share)
        assert math.isclose(found.epsilon[step], expected)
    greedy = found[~found.explore]
    assert (greedy.action == greedy.state.map(best).fillna(R.ACTIONS[0])).all()
    assert abs(found.explore.mean() - found.epsilon.mean()) < 0.02
    drawn = found[found.explore].action.value_counts(normalize=True)
    assert set(drawn.index) == set(R.ACTIONS) and drawn.between(0.2, 0.3).all()
