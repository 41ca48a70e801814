"""Each query with reference SQL returns the SQL's rows, on regular and on odd tables."""

from pathlib import Path

import pytest

from compare import compare
from ratebook.plans import jobs

SQL_DIR = Path(jobs.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_dir, folder, name):
    root = data_dir / folder
    if not root.exists():
        root = data_dir.parent / folder
    sql = (SQL_DIR / f"{name}.sql").read_text()
    df = getattr(jobs, name)(spark, str(root))
    assert compare(df, str(root), sql) is None
