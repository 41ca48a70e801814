"""Delimited files with quotes, short records and a missing header."""

import datetime as dt
from decimal import Decimal

from ratebook.plans import jobs
from small_catalogue import build, stored

D = dt.datetime


def test_files_are_staged_once_and_faulty_records_quarantined(spark, tmp_path):
    store = stored(build(spark), tmp_path)
    folder = tmp_path / "arrived"
    folder.mkdir()
    head = "service,destination,tariff\n"
    (folder / "a.csv").write_bytes((head + 'Voice,ALFA,1.23456\n" Data, ""4\\G""\r\n","line\nbreak",\nVoice,BETA\nVoice,BETA,1,2\n'
                                    'Msg,*,x\n,*,1\nMsg,A,1\nMsg,A,2\n').encode())
    (folder / "b + é%20.csv").write_text("Voice,ALFA,.5\nVoice,BETA,")
    rows = sorted(map(tuple, jobs.load_delimited_files(spark, "", str(folder), D(2025, 1, 1), store).collect()))
    assert rows == [
        ("a.csv", 1, "Voice", "ALFA", Decimal("1.2346"), None), ("a.csv", 2, ' Data, "4\\G"\r\n', "line\nbreak", None, None),
        ("a.csv", 3, "Voice", "BETA", None, "malformed"), ("a.csv", 4, "Voice", "BETA", None, "malformed"),
        ("a.csv", 5, "Msg", "*", None, "bad_number"), ("a.csv", 6, None, "*", None, "missing_key"),
        ("a.csv", 7, "Msg", "A", None, "repeated_key"), ("a.csv", 8, "Msg", "A", None, "repeated_key"),
        ("b + é%20.csv", 1, "Voice", "ALFA", Decimal("0.5"), None), ("b + é%20.csv", 2, "Voice", "BETA", None, None)]
    files = store.read("tariff_files").filter("file_id > 1").orderBy("file_id").collect()
    assert [(f.file_id, f.file_name, f.effective_at, f.status) for f in files] == [
        (2, "a.csv", D(2025, 1, 1), 0), (3, "b + é%20.csv", D(2025, 1, 1), 0)]
    assert store.read("tariff_lines").groupBy("file_id").count().filter("file_id > 1").count() == 2
    assert store.read("upload_quarantine").count() == 6
    assert jobs.load_delimited_files(spark, "", str(folder), D(2025, 1, 1), store).count() == 0
    assert store.read("tariff_files").count() == 3
