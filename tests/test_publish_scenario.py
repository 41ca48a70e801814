"""One validated file publishes a new pack version."""

import datetime as dt

from ratebook.plans import apply as apply_plan
from small_catalogue import build, stored

D = dt.datetime


def test_file_publishes_new_version_with_its_price(spark, tmp_path):
    store = stored(build(spark), tmp_path)
    cat = store.catalogue()
    result = apply_plan.apply_files(cat, apply_plan.files_frame(cat, [1]), user="tester", now=D(2024, 6, 2))
    assert [(r.file_id, r.status, r.new_versions) for r in result.outcomes.collect()] == [(1, 100, 1)]
    headers = result.published["headers"].collect()
    assert [(h.pack_id, h.version, h.valid_from) for h in headers] == [(10, 2, D(2024, 6, 1))]
    counts = {r.step: r.row_count for r in result.counts.collect()}
    assert counts == {"stale_lines": 0, "patched_cells": 2, "mismatch_lines": 0, "headers": 1, "zones": 1, "entries": 1,
                      "elements": 1, "params": 4}
    store.commit(result.changes)
    new = store.catalogue()
    v2_entries = new.rate_entries.filter("version = 2").collect()
    assert len(v2_entries) == 1 and v2_entries[0].entry_id > 2000
    v2_elements = new.rate_elements.filter(f"entry_id = {v2_entries[0].entry_id}").collect()
    assert len(v2_elements) == 1 and v2_elements[0].element_id > 2001
    cells = sorted((r.slot, r.tier, float(r.value)) for r in
                   new.rate_params.filter(f"element_id = {v2_elements[0].element_id}").collect())
    assert cells == [(1, 1, 60.0), (1, 2, 60.0), (4, 1, 1.5), (4, 2, 1.5)]
    draft = sorted((r.slot, r.tier, float(r.value)) for r in new.rate_params.filter("element_id = 2001").collect())
    assert draft == cells
    assert new.pack_versions.filter("pack_id = 10 and version = 0").first().valid_from == D(2024, 6, 1)
