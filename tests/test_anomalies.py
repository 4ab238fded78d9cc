"""503 anomalies over a span with long silent stretches, against a brute-force median."""

import datetime as dt
import os
import statistics
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from logpulse.plans.timeline import zone_503_anomalies

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                    ("key", pa.binary()), ("value", pa.string()), ("timestamp", pa.timestamp("us", tz="UTC")),
                    ("batch_id", pa.int64())])


def test_silent_hours_count_as_zero(spark):
    # Made-up traffic: a few busy hours for -0400 spread over about 40 days, silent in between.
    hours = {0: (3, 1), 5: (2, 0), 400: (40, 30), 401: (4, 2), 960: (12, 11)}
    rows, off = [], 0
    for h, (n, n503) in hours.items():
        when = dt.datetime(2026, 1, 1) + dt.timedelta(hours=h)
        local = (when - dt.timedelta(hours=4)).strftime("%d/%b/%Y:%H:%M:%S")
        for i in range(n):
            status = 503 if i < n503 else 200
            line = f'h{i} - - [{local} -0400] "GET /a HTTP/1.1" {status} 10'
            rows.append({"topic": "raw_access_logs", "partition": 0, "offset": off, "key": off.to_bytes(4, "big"),
                         "value": line, "timestamp": T0, "batch_id": 0})
            off += 1
    folder = tempfile.mkdtemp(prefix="anomaly-")
    pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMA), os.path.join(folder, "raw_log_records.parquet"))

    dense = [hours.get(h, (0, 0))[1] for h in range(0, 961)]
    m = statistics.median(dense)
    a = statistics.median(abs(c - m) for c in dense)
    want = {(h, c) for h, c in enumerate(dense) if c >= 10 and c > m + 5 * max(a, 1)}
    got = zone_503_anomalies(spark, folder).collect()
    assert {(int((r.hour - dt.datetime(2026, 1, 1)).total_seconds() // 3600), r.n_503) for r in got} == want
    assert want and all(r.baseline == m and r.spread == a for r in got)
