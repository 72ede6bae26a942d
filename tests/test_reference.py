"""Every query with reference SQL gives the same rows in Spark and in DuckDB."""

import pytest

from refinery.plans import entrypoints as E
from refinery.plans import reference_sql as R
from tests.compare import diff, duck_connection, rows_of_duck, rows_of_spark

NAMES = sorted(
    n[: -len("_SQL")].lower()
    for n in dir(R)
    if n.endswith("_SQL") and hasattr(E, n[: -len("_SQL")].lower())
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landing(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck_connection(path)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, landing, name):
    path, con = landing
    df = getattr(E, name)(spark, path)
    cols = [c for c in df.columns if not c.endswith("_timestamp")]
    only_spark, only_duck = diff(rows_of_spark(df, cols), rows_of_duck(con, getattr(R, name.upper() + "_SQL"), cols))
    assert not only_spark and not only_duck, (only_spark, only_duck)
