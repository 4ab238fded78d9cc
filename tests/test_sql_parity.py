"""Every job that has reference SQL returns exactly what the SQL returns, on two data sets:
the smallest scale and a small copy with nulls, repeated rows and repeated keys."""

import importlib
import os

import pytest

from logpulse.testing.compare import diff

MODULES = [
    "logpulse.plans.counts", "logpulse.plans.requests", "logpulse.plans.traffic", "logpulse.plans.results",
    "logpulse.plans.files", "logpulse.plans.quality", "logpulse.plans.timeline", "logpulse.plans.loads", "logpulse.plans.exports", "logpulse.plans.trends",
    "logpulse.streaming.analysis", "logpulse.streaming.landing", "logpulse.streaming.views",
    "logpulse.streaming.board", "logpulse.streaming.windows", "logpulse.streaming.silences",
]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                out.append(pytest.param(name, attr[:-4].lower(), attr, id=attr[:-4].lower()))
    return out


PAIRS = _pairs()


def test_every_plan_module_has_sql_pairs():
    assert len(PAIRS) >= 75


@pytest.mark.parametrize("module,fn_name,sql_name", PAIRS)
@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, module, fn_name, sql_name, data_set):
    mod = importlib.import_module(module)
    data_dir = os.path.join(data_root, data_set)
    problem = diff(getattr(mod, fn_name)(spark, data_dir), getattr(mod, sql_name), data_dir)
    assert problem is None, problem
