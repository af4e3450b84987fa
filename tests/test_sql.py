"""Each job that has a DuckDB statement of its result is compared with it on the smallest tables and the odd copy."""

import os

import duckdb
import pytest

from tests.helpers import rows, tuples
from tidewater.plans import  parcels


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_pass_fold_matches_sql(spark, data_root, folder):
    from tidewater.operators.status import status_as_of, status_history

    path = os.path.join(data_root, folder)
    con = _duck(path)
    msgs = spark.read.parquet(f"{path}/status_batches.parquet")
    assert rows(status_as_of(msgs)) == tuples(con.execute(parcels.PARCEL_STATUS_STATE_SQL).fetchall())
    assert rows(status_history(msgs)) == tuples(con.execute(parcels.PARCEL_STATUS_HISTORY_SQL).fetchall())
