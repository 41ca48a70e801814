"""Rows that hardly repeat are dealt out before they are grouped, so that no task groups its whole input."""

import re

from small_catalogue import build
from ratebook.operators import reports, upkeep, validate


def steps_from_last_table(df) -> list[str]:
    """The exchanges and groupings that the rows of the plan's last table pass, in that order."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [found[0] for line in reversed(plan) if (found := re.findall(r"Exchange|Aggregate", line))]


def test_lines_are_dealt_out_before_they_are_counted(spark):
    cat = build(spark)
    assert steps_from_last_table(reports.line_status_summary(cat.tariff_files, cat.tariff_lines))[0] == "Exchange"


def test_prices_are_dealt_out_before_versions_are_grouped(spark):
    plan = upkeep.price_history(build(spark))._jdf.queryExecution().executedPlan().toString()
    below = plan.split("partial_max(value", 1)[1].splitlines()[1:]
    assert re.search("Exchange|Join", "".join(below))[0] == "Exchange"


def test_validation_sends_lines_around_once(spark):
    cat = build(spark)
    suspects = validate.suspect_keys(cat.tariff_lines, cat.tariff_mapping, cat.tariff_files, cat.tariff_mapping.limit(0))
    plan = suspects._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(file_id#\d+L?, service", plan)
