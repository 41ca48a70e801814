"""How tables lie in XML documents."""

from ratebook import schemas
from ratebook.sources import xml


def test_rows_with_equal_texts_lie_side_by_side(spark, tmp_path):
    rows = [(n, service, "*", None, None) for n, service in enumerate(["b", "a", "b", "a"])]
    lines = spark.createDataFrame(rows, schemas.TARIFF_LINES).coalesce(1)
    counts = xml.export_xml_tables({"tariff_lines": lines}, str(tmp_path)).collect()
    back = xml.read_xml_table(spark, str(tmp_path), "tariff_lines").collect()
    assert [row.service for row in back] == ["a", "a", "b", "b"]
    assert sorted(map(tuple, back), key=lambda row: row[0]) == rows and counts[0].row_count == 4
