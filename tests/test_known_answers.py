"""Analyses over small hand-built tables whose answers are known, with groups on
both sides of every threshold.  All people, loans and areas here are made up."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from microtab.plans import comparisons, counties, deliveries, housing, immigrants, metros
from microtab.sources.codebook import CODEBOOK_SCHEMA

# A complete housing-sample respondent who owns a home free and clear.
PERSON = {
    "YEAR": 2011, "SERIAL": 1, "REGION": 4, "STATEFIP": 6, "COUNTYFIP": 63, "MET2013": 12060, "CITY": 0, "PERNUM": 1,
    "HHWT": 1, "PERWT": 1, "AGE": 30, "HHINCOME": 50000, "INCWELFR": 0, "INCTOT": 20000, "POVERTY": 50, "OWNERSHP": 1,
    "OWNERSHPD": 12, "BPLD": 20000, "OCC": 10,
}
TYPES = {"HHWT": "decimal(10,2)", "PERWT": "decimal(10,2)", "SERIAL": "bigint"}

LABELS = {
    "OWNERSHPD": {"12": "Owned free and clear", "13": "Owned with mortgage"},
    "BPLD": {"20000": "Mexico", "20001": "Mexico", "25000": "Cuba"},
    "STATEFIP": {"06": "California", "12": "Florida"},
    "REGION": {"04": "West"},
}


def people(spark, *groups):
    """Groups of equal respondents, each given by its size and what differs from ``PERSON``."""
    parts = [
        spark.range(n).select(
            (F.col("id") + i * 100_000).alias("person_id"),
            *[F.lit(v).cast(TYPES.get(k, "int")).alias(k) for k, v in {**PERSON, **different}.items()],
        )
        for i, (n, different) in enumerate(groups)
    ]
    return reduce(lambda a, b: a.union(b), parts)


def labelled(spark, *groups):
    codebook = [(name, name, 1, 5, 0, "numeric", list(codes.items())) for name, codes in LABELS.items()]
    return {"person_records": people(spark, *groups), "codebook": spark.createDataFrame(codebook, CODEBOOK_SCHEMA)}


def areas(spark, names):
    rows = [(geoid, name, "county", geoid[:2], v, 2011, 10.0, 1.0) for geoid, name in names.items() for v in ("B00001_001", "B00002_001")]
    return spark.createDataFrame(
        rows, "GEOID string, NAME string, geography string, state string, variable string, year int, estimate double, moe double"
    )


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_outright_owners_by_origin_need_more_than_a_hundred(spark):
    data = labelled(
        spark, (60, {}), (41, {"BPLD": 20001}), (100, {"BPLD": 25000}), (150, {"OWNERSHPD": 13}), (101, {"BPLD": 500}),
    )
    out = immigrants.outright_owners_by_origin_state_year(spark, data)
    assert rows(out, "*") == [("Mexico", "West", "California", "Owned free and clear", 2011, 101)]


def test_birthplaces_need_more_than_two_thousand(spark):
    data = labelled(spark, (2001, {"BPLD": 25000}), (2002, {}), (2000, {"YEAR": 2012}))
    assert rows(immigrants.immigrants_by_birthplace_year(spark, data), "*") == [("Cuba", 2011, 2001), ("Mexico", 2011, 2002)]
    stacked = immigrants.stacked_birthplace_counts(spark, data)
    assert rows(stacked, "birthplace_label", "lower", "upper") == [("Cuba", 2002, 4003), ("Mexico", 0, 2002)]


def test_stacked_owners_add_up_states(spark):
    data = labelled(spark, (101, {}), (102, {"STATEFIP": 12}), (103, {"BPLD": 25000}), (99, {"BPLD": 25000, "STATEFIP": 12}))
    out = immigrants.stacked_outright_owner_counts(spark, data)
    assert rows(out, "YEAR", "birthplace_label", "count", "lower", "upper") == [
        (2011, "Cuba", 103, 203, 306), (2011, "Mexico", 203, 0, 203),
    ]


def test_owners_by_state_need_five_hundred_in_the_shown_years(spark):
    data = labelled(spark, (500, {}), (499, {"STATEFIP": 12}), (500, {"YEAR": 2005}), (500, {"OWNERSHPD": 13, "YEAR": 2012}))
    assert rows(immigrants.outright_owners_by_state_year(spark, data), "*") == [("California", 2011, 500)]


def test_youngest_metros_are_large(spark):
    data = {"person_records": people(
        spark, (1, {"MET2013": 1, "PERWT": 1_000_000, "AGE": 5}), (1, {"MET2013": 2, "PERWT": 600_000, "AGE": 20}),
        (1, {"MET2013": 2, "PERWT": 500_000, "AGE": 30}), (1, {"MET2013": 3, "PERWT": 1_000_001, "AGE": 24}),
    )}
    out = metros.youngest_large_metros(spark, data)
    assert rows(out, "position", "MET2013", "mean_age") == [(1, 3, 24.0), (2, 2, 25.0)]


def test_county_shares_use_the_right_total(spark):
    georgia = {"STATEFIP": 13}
    data = {
        "person_records": people(
            spark, (1, georgia), (1, {**georgia, "COUNTYFIP": 67, "PERWT": 3}), (1, {**georgia, "POVERTY": 101, "PERWT": 4}),
            (1, {**georgia, "POVERTY": 501, "PERWT": 5}), (1, {**georgia, "OWNERSHP": 2, "PERWT": 6}), (9, {**georgia, "COUNTYFIP": 1}),
        ),
        "area_estimates": areas(spark, {"13063": "Clayton County, Georgia", "13067": "Cobb County, Georgia"}),
    }
    # At or below the line: 1 owner and 6 renters of the first county, 3 people of the second.
    low = counties.county_low_band_shares(spark, data)
    assert rows(low, "GEOID", "popshare") == [("13063", 0.7), ("13067", pytest.approx(0.3))]
    # Owners only, within each county.
    shares = {(g, b): s for g, b, s in rows(counties.county_band_owner_shares(spark, data), "GEOID", "band", "shares")}
    assert sorted(shares.values()) == [0.1, 0.4, 0.5, 1.0]
    assert shares[13063, "At or Below the Poverty Line"] == 0.1


def test_clean_delivery_reaches_state_rates(spark, scratch):
    widths = {"YEAR": 4, "STATEFIP": 2, "MET2013": 5, "PERNUM": 1, "AGE": 2, "HHINCOME": 7, "INCWELFR": 5, "POVERTY": 3, "HHWT": 5}
    starts = np.cumsum([1, *widths.values()]).tolist()
    layout = [(n, n, s, w, 2 if n == "HHWT" else 0, "numeric", None) for (n, w), s in zip(widths.items(), starts)]
    first = {**PERSON, "STATEFIP": 13, "HHWT": 100, "INCWELFR": 900}
    sent = [first, {**first, "HHWT": 300, "INCWELFR": 0}, {**first, "STATEFIP": 12}, {**first, "AGE": 15}]
    lines = [(i, "".join(str(p[n]).zfill(w) for n, w in widths.items()) + "\r", "extract") for i, p in enumerate(sent)]
    data = {
        "codebook": spark.createDataFrame(layout, CODEBOOK_SCHEMA),
        "microdata_lines": spark.createDataFrame([*lines, lines[0]], "line_id bigint, line string, extract string"),
    }
    out = deliveries.delivery_welfare_rates(spark, data, f"{scratch}/delivery")
    assert rows(out, "*") == [(1, 12, 1, 1.0), (2, 13, 2, 0.25)]


def test_analyses_take_respondents_from_anywhere(spark):
    data = {"person_records": people(spark, (1, {"INCWELFR": 10}), (3, {}), (1, {"STATEFIP": 12, "HHWT": Decimal("2.5")}))}
    assert rows(housing.welfare_rate_by_state(spark, data), "*") == [(1, 6, 0.25), (2, 12, 0.0)]


def test_approval_odds_match_newton_steps(spark):
    rng = np.random.default_rng(3)
    race, income, amount = rng.choice([3, 5, 2], 600), rng.integers(20, 200, 600), rng.integers(50, 900, 600)
    approved = rng.random(600) < 1 / (1 + np.exp(1 - 0.02 * income + 0.8 * (race == 3)))
    loans = [
        (i, "1", "1", "1" if a else "3", str(m), str(r), str(n), "0") for i, (r, n, m, a) in enumerate(zip(race, income, amount, approved))
    ]
    # A race with one outcome only has no finite odds.
    loans += [(1000 + i, "1", "1", "1", "100", "4", "50", "0") for i in range(5)]
    columns = ["loan_purpose", "property_type", "action_taken", "loan_amount_000s", "applicant_race_1", "applicant_income_000s", "msamd"]
    data = {"loan_applications": spark.createDataFrame(loans, "loan_id bigint, " + ", ".join(f"{c} string" for c in columns))}
    found = {r["term"]: r for r in comparisons.approval_odds(spark, data).collect()}

    x = np.column_stack([np.ones(600), np.log(income), np.log(amount), race == 2, race == 3]).astype(float)
    w = np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        information = x.T @ (x * (p * (1 - p))[:, None])
        w += np.linalg.solve(information, x.T @ (approved - p))
    errors = np.sqrt(np.diag(np.linalg.inv(information)))
    assert set(found) == {"intercept", "log_income", "log_amount", "race_2", "race_3"}
    for term, b, error in zip(["intercept", "log_income", "log_amount", "race_2", "race_3"], w, errors):
        assert found[term]["odds_ratio"] == pytest.approx(np.exp(b), rel=1e-6), term
        assert found[term]["std_error"] == pytest.approx(error, rel=1e-6), term
    assert found["race_3"]["n"] == (race == 3).sum() and found["intercept"]["n"] == 600


def test_density_of_all_counties_leaves_out_those_without_boundary(spark, sf001):
    shapes = spark.read.parquet(f"{sf001}/area_bounds.parquet").filter("geography = 'county' and geometry is not null").limit(2).collect()
    first, second = (r["GEOID"] for r in shapes)
    bounds = spark.read.parquet(f"{sf001}/area_bounds.parquet").withColumn("geometry", F.when(F.col("GEOID") == first, F.col("geometry")))
    data = {
        "person_records": people(spark, (2, {"STATEFIP": int(first[:2]), "COUNTYFIP": int(first[2:]), "PERWT": 50})),
        "area_estimates": areas(spark, {first: "One County, State", second: "Two County, State"}),
        "area_bounds": bounds,
    }
    (only,) = counties.county_owner_density_all(spark, data).collect()
    assert (only["GEOID"], only["name"], only["pop"]) == (int(first), "One", 100)
    assert only["density"] == pytest.approx(100 / only["area_km2"])
