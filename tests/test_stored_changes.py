"""Jobs that change tables leave the change in their store, on a small hand-built catalogue."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.operators import upkeep, validate, versions
from ratebook.plans import jobs
from ratebook.sources import scratch, store, tables
from small_catalogue import build

D = dt.datetime


@pytest.fixture
def stored(spark, tmp_path):
    """Writes a catalogue to a folder and gives (its path, an empty store over it)."""
    def write(cat):
        for name, rows in cat.frames().items():
            rows.write.parquet(tables.table_path(str(tmp_path), name))
        return str(tmp_path), store.Store(spark, scratch.new_work_folder(spark, "store"), base=str(tmp_path))
    return write


def pending(cat):
    return cat.replace(tariff_files=cat.tariff_files.withColumn("status", F.lit(0)))


def statuses(kept):
    return [r.status for r in kept.read("tariff_lines").collect()], [r.status for r in kept.read("tariff_files").collect()]


def test_applied_file_is_published_and_a_preview_stores_nothing(spark, stored):
    root, kept = stored(build(spark))
    assert tuple(jobs.apply_file(spark, root, kept, preview=True).first()) == (1, 100, 1, 1)
    assert kept.read("pack_versions").count() == 2 and statuses(kept) == ([None], [2])
    assert tuple(jobs.apply_file(spark, root, kept).first()) == (1, 100, 1, 1)
    assert statuses(kept) == ([None], [100])
    assert sorted((r.version, r.valid_from) for r in kept.read("pack_versions").collect()) == [
        (0, D(2024, 6, 1)), (1, D(2024, 1, 1)), (2, D(2024, 6, 1))]
    assert [kept.read(t).count() for t in ("pack_zones", "rate_entries", "rate_elements", "rate_params")] == [3, 3, 3, 12]
    prices = kept.read("rate_params").filter("slot = 4 AND tier = 1").orderBy("element_id").collect()
    assert [r.value for r in prices] == [Decimal("1"), Decimal("1.5"), Decimal("1.5")]


def test_line_without_mapping_is_flagged(spark, stored):
    cat = pending(build(spark))
    root, kept = stored(cat.replace(tariff_mapping=cat.tariff_mapping.filter("false")))
    assert tuple(jobs.validate_mapping(spark, root, kept).first()) == (1, 0, 1)
    assert statuses(kept) == ([10], [0])
    jobs.validate_pending_files(spark, root, kept)
    assert statuses(kept) == ([10], [10])


def test_lines_with_several_tariffs_are_flagged(spark, stored):
    cat = pending(build(spark))
    other = cat.tariff_lines.withColumn("tariff", F.lit(Decimal("7")).cast(schemas.TARIFF))
    root, kept = stored(cat.replace(tariff_lines=cat.tariff_lines.union(other)))
    assert tuple(jobs.validate_unique_tariff(spark, root, kept).first()) == (1, 1, 2)
    assert statuses(kept) == ([40, 40], [0])


def test_price_that_the_draft_cannot_take_is_flagged_and_listed(spark, stored):
    cat = pending(build(spark))
    # The published version lacks the cells, so nothing patches the draft.
    root, kept = stored(cat.replace(rate_params=cat.rate_params.filter("element_id = 2001")))
    assert [tuple(r) for r in jobs.verify_draft(spark, root, kept).collect()] == [(1, "Voice", "ALFA")]
    assert statuses(kept) == ([30], [0])
    listed = kept.read("draft_mismatches").orderBy("tier").collect()
    assert [(r.pack_id, r.tier, r.tariff, r.value) for r in listed] == [
        (10, t, Decimal("1.5"), Decimal("1")) for t in (1, 2)]


def test_stranded_file_returns_to_the_queue(spark, stored):
    root, kept = stored(build(spark))
    assert [jobs.requeue_stranded_files(spark, root, kept).first().was_stranded for _ in range(2)] == [True, False]
    assert statuses(kept)[1] == [0]


def test_five_publish_steps_store_what_applying_the_file_stores(spark, stored):
    root, kept = stored(pending(build(spark)))
    whole = store.Store(spark, scratch.new_work_folder(spark, "store"), base=root)
    whole.commit(jobs._apply(whole.catalogue()).changes)
    assert jobs.publish_params(spark, root, kept).count() == jobs.publish_params(spark, root, kept).count() == 4
    assert {r.new_id for r in jobs.relink_children(spark, root, kept).collect()} == {2001, 2002}
    for step in (jobs.publish_zones, jobs.publish_headers, jobs.publish_elements):
        assert step(spark, root, kept).count() == 1
    assert statuses(kept)[1] == [0]
    jobs.publish_entries(spark, root, kept)
    for table in schemas.CATALOGUE_TABLES:
        assert sorted(map(repr, kept.read(table).collect())) == sorted(map(repr, whole.read(table).collect()))
    assert statuses(kept)[1] == [100]


def test_a_report_leaves_the_file_to_be_published(spark, stored):
    root, kept = stored(pending(build(spark)))
    report = jobs.run_report(spark, root, kept).first()
    assert (report.pack_id, report.action, report.prior_version, report.new_version) == (10, "ADD", 1, 2)
    file = kept.read("tariff_files").first()
    assert file.status == 0 and file.error_text == "ready to be published: 10 add 2024-01-01"
    assert jobs.load_pending_files(spark, root, kept).first().status == 100
    assert kept.read("pack_versions").filter("version = 2").count() == 1


def test_a_file_can_be_chosen(spark, stored):
    cat = pending(build(spark))
    row = lambda name, *rows: getattr(cat, name).union(spark.createDataFrame(rows, schemas.TABLES[name]))
    root, kept = stored(cat.replace(
        tariff_files=row("tariff_files", (2, "f2", D(2024, 5, 1), D(2024, 7, 1), 2, None)),
        tariff_lines=row("tariff_lines", (2, "Voice", "ALFA", Decimal("2.5"), None))))
    assert {r.rate for r in jobs.proposed_rates(spark, root, file_id=2).collect()} == {Decimal("2.5")}
    assert tuple(jobs.apply_file(spark, root, kept, file_id=2).first()) == (2, 100, 1, 1)
    with pytest.raises(validate.FileNotValidated):
        jobs.apply_file(spark, root, kept, file_id=1)


def test_draft_edits_are_reset_once(spark, stored):
    cat = build(spark)
    edited = F.when(F.col("element_id") == 2001, F.lit(9)).otherwise(F.col("value")).cast(schemas.VALUE)
    root, kept = stored(cat.replace(rate_params=cat.rate_params.withColumn("value", edited)))
    assert jobs.reset_draft_prices(spark, root, kept).filter("changed").count() == 4
    assert jobs.reset_draft_prices(spark, root, kept).filter("changed").count() == 0
    assert kept.read("rate_params").filter("value = 9").count() == 0


def test_missing_draft_is_opened_once(spark, stored):
    cat = build(spark)
    root, kept = stored(cat.replace(**{t: getattr(cat, t).filter("version > 0")
                                       for t in ("pack_versions", "pack_zones", "rate_entries")}))
    assert tuple(jobs.open_missing_drafts(spark, root, kept).first()) == (10, 1, 1, 1, 1, 4)
    assert jobs.open_missing_drafts(spark, root, kept).count() == 0
    entry = kept.read("rate_entries").filter("version = 0").first()
    element = kept.read("rate_elements").filter(F.col("entry_id") == entry.entry_id).first()
    assert entry.entry_id > 1000 and element.element_id > 2001
    assert kept.read("rate_params").filter(F.col("element_id") == element.element_id).count() == 4


def test_an_undone_publication_no_longer_applies(spark, stored):
    root, kept = stored(build(spark))
    jobs.apply_file(spark, root, kept)
    undone = jobs.undo_publications(spark, root, jobs.RUN_TIME, kept).collect()
    assert [tuple(r) for r in undone] == [(10, 1, 3, D(2024, 6, 1), 1, 1, 1, 4)]
    cat = kept.catalogue()
    assert {r.value for r in versions.price_cells(cat.rate_entries, cat.pack_versions, cat.map_versions, cat.rate_elements, cat.rate_params)
            .filter("side = 'published'").collect()} == {Decimal("1")}
    assert [r.version for r in upkeep.applied_versions(cat.pack_versions).orderBy("version").collect()] == [1, 3]


def test_entries_left_on_old_maps_move_once_and_keep_their_prices(spark, stored):
    cat = build(spark)
    row = lambda name, *rows: getattr(cat, name).union(spark.createDataFrame(rows, schemas.TABLES[name]))
    rival = (900, 10, 1, 1, None, 100, 1, 1, 1, 1, 1, "Y", Decimal("1"), False)
    root, kept = stored(cat.replace(
        map_versions=row("map_versions", ("zone_map", 1, 3, None), ("time_map", 1, 2, None)),
        rate_entries=row("rate_entries", rival)))
    history = lambda: sorted((r.zone_id, r.tier, r.valid_from, r.valid_to, r.price) for r in upkeep.price_history(kept.catalogue()).collect())
    before = history()
    moved = jobs.move_to_current_maps(spark, root, kept).collect()
    assert sorted(map(tuple, moved)) == [(1000, 10, 2, 3, 2), (2000, 10, 0, 3, 2)]
    assert jobs.move_to_current_maps(spark, root, kept).count() == 0
    assert history() == before
    entries = {r.entry_id: (r.version, r.zone_map_version, r.time_map_version) for r in kept.read("rate_entries").collect()}
    assert entries == {900: (1, None, 1), 1000: (1, 1, 1), 2000: (0, 3, 2), 2001: (2, None, 1), 2002: (2, 3, 2)}
    zones = sorted((r.version, r.zone_map_version) for r in kept.read("pack_zones").collect())
    assert zones == [(0, 1), (0, 3), (1, 1), (2, 1), (2, 3)]
    assert [(r.version, r.valid_from) for r in kept.read("pack_versions").filter("version = 2").collect()] == [(2, D(2024, 1, 1))]
    assert kept.read("rate_params").count() == 12
    # A tariff reaches the moved cells again.
    assert tuple(jobs.apply_file(spark, root, kept).first()) == (1, 100, 1, 1)


def test_unfinished_commit_is_ignored(spark, stored):
    root, kept = stored(build(spark))
    kept.read("tariff_files").limit(0).write.parquet(f"{kept.root}/run-000001/tariff_files.parquet")
    assert kept.read("tariff_files").count() == 1
    jobs.requeue_stranded_files(spark, root, kept)
    assert statuses(kept)[1] == [0]
