"""Six-state ownership on a small person table built here: a poverty status
whose rows all have tenure N/A gives no status rate, while the band rates
count those rows as not owning; copies and unknown tenure change nothing."""

from __future__ import annotations

from decimal import Decimal

import pytest

from microtab.plans import housing
from microtab.sources.tables import read_table

STATUS_LOW, STATUS_HIGH = "Impoverished", "Not Poverished"
LOW, MID, HIGH = (
    "At or Below the Poverty Line", "Making Up to 4x Above the Poverty Line", "Making More Than 5x the Poverty Line",
)


def _person(pid, state, poverty, tenure, weight):
    return {
        "person_id": pid, "YEAR": 2011, "STATEFIP": state, "MET2013": 100, "PERNUM": 1, "AGE": 40,
        "HHINCOME": 50000, "INCWELFR": 0, "POVERTY": poverty, "OWNERSHP": tenure, "HHWT": Decimal(weight),
    }


# Made-up respondents for the test.
PEOPLE = [
    _person(1, 6, 50, 1, 10),
    _person(1, 6, 50, 1, 10),      # the same respondent delivered twice
    _person(2, 6, 50, 2, 30),
    _person(3, 6, 300, 0, 20),     # tenure N/A
    _person(4, 6, 501, 1, 5),
    _person(5, 6, 50, None, 99),   # tenure unknown
    _person(6, 48, 80, 0, 7),      # the only poor Texan has tenure N/A
    _person(7, 48, 200, 1, 3),
]

EXPECTED = {
    (6, STATUS_LOW, 0.25, LOW, 0.25), (6, STATUS_LOW, 0.25, MID, 0.0), (6, STATUS_LOW, 0.25, HIGH, 1.0),
    (6, STATUS_HIGH, 1.0, LOW, 0.25), (6, STATUS_HIGH, 1.0, MID, 0.0), (6, STATUS_HIGH, 1.0, HIGH, 1.0),
    (48, STATUS_HIGH, 1.0, LOW, 0.0), (48, STATUS_HIGH, 1.0, MID, 1.0),
}


@pytest.fixture
def people_dir(spark, sf0001, scratch):
    schema = read_table(spark, sf0001, "person_records").schema
    rows = [{f.name: p.get(f.name) for f in schema.fields} for p in PEOPLE]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/person_records.parquet")
    read_table(spark, sf0001, "area_estimates").write.parquet(f"{scratch}/area_estimates.parquet")
    return scratch


def test_six_states_status_and_band_rates_by_hand(spark, people_dir):
    out = housing.ownership_six_states(spark, people_dir).collect()
    got = {(r.GEOID, r.imp, r.buyshare, r.beans, r.ownershare) for r in out if r.GEOID in (6, 48)}
    assert got == EXPECTED
    others = [r for r in out if r.GEOID not in (6, 48)]
    assert all(r.imp is None and r.beans is None for r in others)
