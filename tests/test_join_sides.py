"""Tables that grow with the catalogue are joined by sorting both sides, however small their files are."""

import re

import pytest

from small_catalogue import build, stored
from ratebook.operators import draft, reports, upkeep, validate
from ratebook.plans import apply
from ratebook.sources.scratch import saved


@pytest.fixture
def cat(spark, tmp_path):
    return stored(build(spark), str(tmp_path)).catalogue()


def copied_by(df) -> set[str]:
    """The first key of every join for which one side is copied to all executors."""
    return set(re.findall(r"BroadcastHashJoin \[(\w+)#", df._jdf.queryExecution().executedPlan().toString()))


def test_draft_cells_are_not_copied_to_executors(cat):
    assert not copied_by(draft.draft_cells(cat))


def test_mapping_targets_are_not_copied_to_executors(cat):
    assert "service" not in copied_by(draft.rate_mismatches(cat, cat.tariff_files))


def test_lost_targets_do_not_copy_all_entries_to_executors(cat):
    plan = reports.lost_targets(cat)._jdf.queryExecution().executedPlan().toString()
    entry = ", ".join(rf"{key}#\d+L" for key in draft.ENTRY_KEY)
    assert re.search(rf"SortMergeJoin \[{entry}, version", plan)
    assert not re.search(rf"BroadcastHashJoin \[{entry}, version", plan)


def test_copying_versions_does_not_copy_whole_tables_to_executors(spark, cat):
    sources = spark.createDataFrame([(10, 1, 2)], "pack_id long, source_version int, version int")
    extended = cat.replace(pack_zones=cat.pack_zones.unionByName(cat.pack_zones))
    assert not copied_by(upkeep.copied_versions(extended, sources)["pack_zones"])


def test_moved_entries_are_not_copied_to_executors(cat):
    moves = saved(upkeep.moves_to_current_maps(cat), "moves")
    drafts = upkeep.moved_to_current_maps(cat, moves, "u", None)["drafts"]
    assert "entry_id" not in copied_by(drafts)


def test_orphans_are_found_without_copying_all_parents_to_executors(cat):
    assert not copied_by(reports.catalogue_orphans(cat)) & {"entry_id", "element_id"}


def test_orphans_are_found_without_copying_pack_headers_to_executors(cat):
    assert not copied_by(reports.catalogue_orphans(cat))


def test_validation_does_not_copy_source_keys_to_executors(cat):
    shared = cat.tariff_mapping.limit(0)
    assert "service" not in copied_by(validate.suspect_keys(cat.tariff_lines, cat.tariff_mapping, cat.tariff_files, shared))


def test_packs_that_files_reach_are_not_copied_to_executors(cat):
    files = cat.tariff_files.select("file_id", "effective_at")
    requests = apply.read_requests(cat, files)
    affected = apply.judge(cat, requests, files).affected
    for rows in (requests.reach, affected):
        assert not copied_by(cat.pack_versions.select("pack_id").join(rows, "pack_id"))
