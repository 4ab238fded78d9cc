"""Jobs whose answers are estimates or random draws, checked against brute force."""

import math
import os

import numpy as np
import pytest

from logpulse.plans import quality, traffic


def test_approx_distinct_hosts_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    est = {r.tz: (r.hosts_estimate, r.requests) for r in traffic.approx_distinct_hosts_per_zone(spark, data_dir).collect()}
    exact = {r.tz: (r.hosts, r.requests) for r in traffic.distinct_hosts_per_zone(spark, data_dir).collect()}
    assert est.keys() == exact.keys()
    for tz, (h, n) in exact.items():
        assert abs(est[tz][0] - h) <= 0.05 * h and est[tz][1] == n


def test_heavy_hitters_meet_their_bounds(spark, sf_dir):
    exact = {r.host: r.requests for r in traffic.top_hosts(spark, sf_dir, k=1_000_000).collect()}
    total = sum(exact.values())
    got = {r.host: r.requests_estimate for r in traffic.heavy_hitter_hosts(spark, sf_dir).collect()}
    assert {h for h, c in exact.items() if c >= 0.01 * total} <= got.keys()
    for h, est in got.items():
        assert exact[h] >= 0.005 * total and abs(est - exact[h]) <= 0.005 * total


def test_quantiles_within_rank_error(spark, sf_dir):
    from logpulse.plans.requests import valid_requests

    sizes = {}
    for r in valid_requests(spark, sf_dir).select("status", "bytes").collect():
        sizes.setdefault(r.status, []).append(r.bytes)
    for r in traffic.bytes_quantiles_by_status(spark, sf_dir).collect():
        values = sorted(sizes[r.status])
        n = len(values)
        assert r.requests == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_reject_samples_are_distinct_quarantined_records(spark, sf_dir):
    q = {(r.topic, r.partition, r.offset): r.reason for r in quality.invalid_line_quarantine(spark, sf_dir).collect()}
    s = quality.reject_samples(spark, sf_dir).collect()
    assert len({(r.topic, r.partition, r.offset) for r in s}) == len(s)
    for r in s:
        assert q[(r.topic, r.partition, r.offset)] == r.reason
    for reason in set(q.values()):
        assert sum(1 for r in s if r.reason == reason) == min(3, sum(1 for v in q.values() if v == reason))
