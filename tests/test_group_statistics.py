"""Statistics attached to the rows they come from, and rows at the edge of what
can be computed.  All people, loans and areas here are made up."""

from __future__ import annotations

import re

import pytest

from microtab.functions.geo import area_km2
from microtab.plans import comparisons, households, housing, immigrants, metros
from tests.test_known_answers import labelled, people


def final_plan(df) -> str:
    """The plan as it ran, without the one Spark started from."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def shuffles_of_people(df) -> int:
    return len(re.findall(r"(?<!\], )Exchange hashpartitioning\(person_id", final_plan(df)))


def test_people_without_a_state_get_the_rate_of_their_group(spark):
    table = people(spark, (3, {"STATEFIP": None}), (1, {"STATEFIP": None, "INCWELFR": 10, "SERIAL": 2}), (2, {"STATEFIP": 6}))
    data = {"person_records": table.union(table)}
    found = housing.welfare_rate_on_persons(spark, data)
    assert sorted((r.STATEFIP or 0, r.welfare, r.state_rate) for r in found.collect()) == [
        (0, 0, 0.25), (0, 0, 0.25), (0, 0, 0.25), (0, 1, 0.25), (6, 0, 0.0), (6, 0, 0.0)]
    assert shuffles_of_people(found) == 1
    errors = {r.STATEFIP: r for r in households.welfare_rate_errors(spark, data).collect()}
    # Two households of weight 3 and 1, of which the second receives welfare: residuals of 0.75 each way.
    assert errors[None].rate == 0.25 and errors[None].std_error == pytest.approx((2 * 2 * 0.75**2) ** 0.5 / 4)


def test_people_without_a_region_get_the_rate_of_their_group(spark):
    data = labelled(spark, (1, {"REGION": None}), (3, {"REGION": None, "OWNERSHPD": 13}), (2, {}))
    found = immigrants.outright_rate_on_people(spark, data)
    assert sorted((r.REGION or 0, r.HomeownershipRate) for r in found.collect()) == [(0, 0.25)] * 4 + [(4, 1.0)] * 2
    assert shuffles_of_people(found) == 1


def test_households_are_built_in_one_shuffle(spark):
    table = people(
        spark, (1, {"PERNUM": 2, "AGE": 9, "INCWELFR": 99999}), (1, {"INCWELFR": 30}), (1, {"PERNUM": 3, "INCWELFR": 12, "HHWT": 2}),
        (1, {"YEAR": 2012, "INCWELFR": 99999}), (2, {"SERIAL": None, "HHINCOME": None, "PERNUM": None}),
    )
    found = households.household_table(spark, {"person_records": table.union(table).union(table.filter("AGE = 9"))})
    rows = {(r.YEAR, r.SERIAL): (r.head_id, r.HHINCOME, r.persons, r.children, r.welfare_income, r.consistent) for r in found.collect()}
    assert rows == {
        (2011, 1): (100_000, 50000, 3, 1, 42, False), (2012, 1): (300_000, 50000, 1, 0, None, True), (2011, None): (400_000, None, 2, 0, 0, True)}
    plan = final_plan(found)
    assert len(re.findall(r"\bExchange ", plan)) == 1 and len(re.findall(r"\bSort ", plan)) == 1
    # Ages are not shuffled, only who is a child.
    assert "AGE#" not in plan.split("Exchange ")[0]


def test_top_earners_shuffle_only_people_above_the_cut(spark):
    groups = [(500, {"AGE": 33, "INCTOT": i}) for i in range(5)] + [(2, {"AGE": 33, "INCTOT": 9}), (4, {"AGE": 33, "INCTOT": 8})]
    table = people(spark, *groups, (1, {"AGE": 50, "INCTOT": None}))
    found = metros.top_earners_by_age_band(spark, {"person_records": table.union(table)})
    assert sorted((r.INCTOT, r["rank"]) for r in found.collect()) == [(8, 3)] * 4 + [(9, 1)] * 2
    plan = final_plan(found)
    # Below the one shuffle of people stands the join that drops everyone under the cut.
    below = plan[plan.index("Exchange hashpartitioning(person_id") :]
    assert shuffles_of_people(found) == 1 and "_cut" in below.split("Scan")[0]


@pytest.mark.parametrize("amount, income, base", [("100", None, "5"), (None, "60", "5"), (None, None, "2")])
def test_odds_are_null_when_the_loans_determine_none(spark, amount, income, base):
    loans = [
        (i, "1", "1", "13"[i % 3 == 0], amount or str(50 + i * 7 % 90), base if i % 2 else "3", income or str(30 + i * 11 % 70), "0")
        for i in range(60)
    ]
    columns = ["loan_purpose", "property_type", "action_taken", "loan_amount_000s", "applicant_race_1", "applicant_income_000s", "msamd"]
    data = {"loan_applications": spark.createDataFrame(loans, "loan_id bigint, " + ", ".join(f"{c} string" for c in columns))}
    found = comparisons.approval_odds(spark, data).collect()
    assert {"intercept", "log_income", "log_amount"} <= {r.term for r in found}
    assert all(r.odds_ratio is None and r.std_error is None for r in found)


def test_a_part_without_rings_has_no_area(spark):
    square = [[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]]
    shapes = spark.createDataFrame(
        [(1, [square]), (2, [[], square]), (3, [[]]), (4, []), (5, None), (6, [square, [[(0.0, None)]]])],
        "id int, shape array<array<array<struct<lon double, lat double>>>>",
    )
    area = {r.id: r.area for r in shapes.select("id", area_km2("shape").alias("area")).collect()}
    assert area[1] == area[2] == pytest.approx(12_364, rel=0.01)
    assert area[3] == area[4] == 0 and area[5] is None and area[6] is None
