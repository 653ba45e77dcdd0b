"""Calibrated weights and steadied county rates on made-up people and areas."""

from __future__ import annotations

import numpy as np
import pytest

from microtab.plans import equity
from tests.test_known_answers import people


def estimates(spark, targets):
    rows = [(s, "x", "state", s, v, 2011, e, None) for s, pair in targets.items() for v, e in zip(("B00001_001", "B00002_001"), pair)]
    return spark.createDataFrame(
        rows, "GEOID string, NAME string, geography string, state string, variable string, year int, estimate double, moe double"
    )


def household(serial, state, persons, weight):
    return [(1, {"SERIAL": serial, "STATEFIP": state, "PERNUM": n + 1, "HHWT": weight}) for n in range(persons)]


def test_inequality_takes_one_running_sum(spark):
    def homes(state, *incomes):
        return [(1, {"SERIAL": 100 * state + i, "STATEFIP": state, "HHINCOME": x, "HHWT": w}) for i, (x, w) in enumerate(incomes)]

    groups = homes(1, (0, 1), (30, 3)) + homes(2, (7, 2), (7, 5)) + homes(3, (-10, 1), (20, 1)) + homes(4, (-5, 1), (5, 1)) + homes(5, (9999999, 1), (8, 0), (None, 1))
    found = equity.household_income_inequality(spark, {"person_records": people(spark, *groups)})
    rows = {r.STATEFIP: (r.households, r.mean_income, r.gini) for r in found.collect()}
    assert rows == {1: (2, 22.5, pytest.approx(0.25)), 2: (2, 7.0, 0.0), 3: (2, 5.0, pytest.approx(1.5)), 4: (2, 0.0, None)}
    # What the running sum needs is all that is shuffled with the incomes.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("unboundedpreceding$(), -1") == 1


def test_calibrated_weights_meet_both_targets(spark):
    groups = []
    for i, (state, persons, weight) in enumerate([(6, 1, 10), (6, 2, 30), (6, 5, 20), (6, 2, 0), (12, 1, 4), (12, 3, 4), (13, 2, 5), (36, 1, 1), (36, 3, 1), (8, 2, 7), (8, 3, 7)]):
        groups += household(i, state, persons, weight)
    data = {
        "person_records": people(spark, *groups),
        # State 12 has no target for households, 36 a household size larger than any, 8 one equal to the largest.
        "area_estimates": estimates(spark, {"06": (1e6, 3e5), "12": (10.0, None), "13": (20.0, 10.0), "36": (40.0, 10.0), "08": (30.0, 10.0)}),
    }
    found = equity.household_weight_calibration(spark, data).collect()
    assert len(found) == 10 and all(r.new_weight is None for r in found if r.STATEFIP != 6)
    six = [r for r in found if r.STATEFIP == 6]
    assert sum(r.new_weight for r in six) == pytest.approx(3e5, rel=1e-9)
    assert sum(r.new_weight * r.persons for r in six) == pytest.approx(1e6, rel=1e-9)
    # The factor's logarithm is a straight line in the household size.
    size, factor = np.array([r.persons for r in six]), np.log([r.new_weight / float(r.HHWT) for r in six])
    assert np.polyval(np.polyfit(size, factor, 1), size) == pytest.approx(factor)


def _county(county, state, owners, renters, serial):
    return [
        (1, {"COUNTYFIP": county, "STATEFIP": state, "SERIAL": serial + i, "HHWT": 1 + i % 3, "OWNERSHP": 1 if i < owners else 2})
        for i in range(owners + renters)
    ]


def test_small_counties_move_towards_their_state(spark):
    groups = _county(1, 6, 9, 1, 0) + _county(3, 6, 1, 1, 100) + _county(5, 6, 2, 20, 200) + _county(1, 12, 3, 5, 300) + _county(0, 6, 5, 5, 400)
    found = {r.GEOID: r for r in equity.county_ownership_rates_smoothed(spark, {"person_records": people(spark, *groups)}).collect()}
    assert {g: r.persons for g, r in found.items()} == {6001: 10, 6003: 2, 6005: 22, 12001: 8}
    weights = {6001: [1 + i % 3 for i in range(10)], 6003: [1, 2], 6005: [1 + i % 3 for i in range(22)], 12001: [1 + i % 3 for i in range(8)]}
    owners = {6001: 9, 6003: 1, 6005: 2, 12001: 3}
    rate = {g: sum(w[: owners[g]]) / sum(w) for g, w in weights.items()}
    p = sum(sum(w[: owners[g]]) for g, w in weights.items()) / sum(map(sum, weights.values()))
    v = {g: p * (1 - p) * sum(x * x for x in w) / sum(w) ** 2 for g, w in weights.items()}
    a = {g: (r.smoothed_rate - r.state_mean) / (r.rate - r.state_mean) for g, r in found.items() if g != 12001}
    between = [v[g] * share / (1 - share) for g, share in a.items()]
    assert between == pytest.approx([between[0]] * 3) and between[0] > 0
    assert all(found[g].rate == pytest.approx(rate[g]) for g in rate)
    assert sum((rate[g] - found[g].state_mean) ** 2 / (between[0] + v[g]) for g in rate) == pytest.approx(2)
    assert found[12001].smoothed_rate == pytest.approx(rate[12001])


def test_rates_stay_where_everyone_owns(spark):
    found = equity.county_ownership_rates_smoothed(spark, {"person_records": people(spark, *_county(1, 6, 3, 0, 0), *_county(3, 6, 2, 0, 9))})
    assert {(r.rate, r.state_mean, r.smoothed_rate) for r in found.collect()} == {(1.0, 1.0, 1.0)}
