"""Tests that each plan's output columns match the documentation."""

import re
from pathlib import Path

from clickweir.plans.registry import PLANS
from tests.support import parametrize_plans

PLANS_DOC = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
    encoding="utf-8"
)
DOCUMENTED_RETURNS = dict(
    re.findall(r"### `(\w+)`.*?- Returns (.*?)(?:\n\n|\Z)", PLANS_DOC, re.DOTALL)
)


@parametrize_plans(*PLANS)
def test_plan_returns_documented_columns(db, plan):
    assert db.sql("FROM result").columns == re.findall(r"\w+", DOCUMENTED_RETURNS[plan])
