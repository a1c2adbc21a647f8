"""Logins that follow brute force, against pandas and on one very busy address."""

import pandas as pd

from seclog.operators import detect
from seclog.plans import queries as q
from seclog.sources.tables import read_table
from tests.helpers import assert_same_rows, rows_of


def test_matches_pandas(spark, data_dir):
    events = read_table(spark, data_dir, "auth_events").select("source_ip", "action", "timestamp", "target_user").toPandas()
    failed = events[events.action == "Failed Login"].groupby("source_ip").timestamp.agg(["size", "min", "max"])
    failed = failed[failed["size"] > 5].reset_index()
    pairs = failed.merge(events[events.action == "Successful Login"], on="source_ip")
    pairs = pairs[pairs.timestamp >= pairs["min"]]
    columns = ["source_ip", "size", "min", "max", "timestamp", "target_user"]
    expected = [
        tuple(v.isoformat(sep=" ") if isinstance(v, pd.Timestamp) else v for v in row)
        for row in pairs[columns].itertuples(index=False)
    ]
    assert_same_rows(rows_of(q.hunt_compromise(spark, data_dir)), expected)


def test_one_busy_address_is_split(spark):
    successes = "case when id % 10 = 0 then concat('10.0.0.', id % 250) else '10.9.9.9' end"
    auth = spark.range(200_000).selectExpr(
        f"{successes} as source_ip",
        "case when id % 1000 < 20 then 'Failed Login' else 'Successful Login' end as action",
        "timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) as timestamp",
        "concat('user', id) as target_user",
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = detect.compromise(auth)
        out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in plan
