"""The pending-file run: which files are settled, and that rounds end like one file after another."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ratebook.functions import columns as C
from ratebook.plans import jobs
from ratebook.sources import scratch
from ratebook.sources.store import Store

D = dt.datetime


def state(store):
    """Everything a run changes, with prices by the cell's place instead of by new ids."""
    cat = store.catalogue()
    prices = (cat.rate_entries.join(cat.rate_elements, "entry_id").join(cat.rate_params, "element_id")
              .select("pack_id", "version", "zone_id", "slot", "tier", "value"))
    frames = [prices, cat.pack_versions, cat.pack_zones, cat.tariff_lines, cat.tariff_files]
    return [sorted(map(repr, frame.collect())) for frame in frames]


def test_preview_equals_commit(spark, data_dir):
    store = Store(spark, scratch.new_work_folder(spark, "store"), base=str(data_dir / "sf0.001"))
    preview = sorted(map(tuple, jobs.preview_pending_files(spark, "", store).collect()))
    assert store.read("tariff_files").filter(F.col("status") == C.PENDING).count() == len(preview) > 0
    assert preview == sorted(map(tuple, jobs.load_pending_files(spark, "", store).collect()))
