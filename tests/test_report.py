"""The report job writes every result once, in parallel, with true row counts,
and a rerun over the same folder resumes instead of writing again."""

from __future__ import annotations

import os

from microtab.plans import metros, report
from microtab.plans.common import SingleTables
from microtab.sources.tables import PERSONS


def _leave_partial(folder: str) -> None:
    # A made-up leftover of a stopped run: data without the completion marker.
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000-leftover.parquet"), "wb") as f:
        f.write(b"not a finished file")


def test_output_slot_skips_partial_and_finds_complete(spark, scratch):
    base = f"{scratch}/result"
    assert report.output_slot(spark, base) == (base, False)
    _leave_partial(base)
    assert report.output_slot(spark, base) == (f"{base}.retry-1", False)
    os.makedirs(f"{base}.retry-1/a")
    open(f"{base}.retry-1/a/_SUCCESS", "w").close()
    assert report.output_slot(spark, base, ("a",)) == (f"{base}.retry-1", True)
    assert report.output_slot(spark, base, ("a", "b")) == (f"{base}.retry-2", False)


def test_respondents_without_copies_are_not_shuffled_by_person(spark, odd):
    single = SingleTables({PERSONS: spark.read.parquet(f"{odd}/{PERSONS}.parquet").dropDuplicates(["person_id"])})
    stored = SingleTables({PERSONS: spark.read.parquet(f"{odd}/{PERSONS}.parquet")})
    assert metros.metro_population(spark, stored)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    expected = {tuple(r) for r in metros.metro_population(spark, odd).collect()}
    assert {tuple(r) for r in metros.metro_population(spark, single).collect()} == expected
