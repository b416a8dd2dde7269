"""Every job with a reference SQL statement matches it on the smallest data set."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, data_dir, duck

from claimflow.operators import (
    aging,
    denials,
    derive,
    history,
    kpis,
    matching,
    measures,
    payers,
    quality,
    queue,
    recovery,
    rules,
    scoring,
    trends,
)
from claimflow.plans import jobs, refresh
from claimflow.sources import feeds
from claimflow.streaming import feeds as streams

MODULES = (derive, kpis, denials, aging, payers, rules, scoring, recovery, measures, quality, queue, refresh, feeds, streams) + (
    history,
    matching,
    trends,
)
JOB_NAMES = {name for name in dir(jobs) if not name.startswith("_")}


def _pairs():
    seen = {}
    for module in MODULES:
        for const in dir(module):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[:-4].lower()
                if name in JOB_NAMES and callable(getattr(jobs, name)) and name not in seen:
                    seen[name] = getattr(module, const)
    return sorted(seen.items())


PAIRS = _pairs()


def test_most_jobs_have_reference_sql():
    assert len(PAIRS) >= 100


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, folder, con, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, folder), con, derive.reference_sql(sql))
