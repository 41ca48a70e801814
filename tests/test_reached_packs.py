"""Applying a file works on the packs it reaches and leaves the rest of the catalogue aside."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratebook.operators import resolve
from ratebook.plans import apply as apply_plan
from small_catalogue import several_packs, stored


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalogue") / "tables")
    cat = stored(several_packs(spark, {1: (dt.datetime(2024, 6, 1), {2: "1.5"})}), folder).catalogue()
    return apply_plan.apply_files(cat, cat.tariff_files)


def test_only_reached_packs_are_kept(result):
    assert {r.pack_id for r in result.reached.rate_entries.collect()} == {2}
    assert {r.element_id // 100 for r in result.reached.rate_params.collect()} == {2}


def test_only_the_mapping_of_reached_packs_is_kept(result):
    assert {r.service for r in result.reached.tariff_mapping.collect()} == {"S2"}


def test_rows_are_not_sent_around_to_find_a_few_of_them(result):
    cells = result.reached.rate_params
    found = resolve.only(cells, cells.limit(1), ["element_id"])
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_new_ids_are_above_those_of_all_packs(result):
    # The highest ids belong to pack 5, which the file doesn't reach.
    assert result.published["entries"].agg(F.min("entry_id")).first()[0] == 511
    assert result.published["elements"].agg(F.min("element_id")).first()[0] == 512
