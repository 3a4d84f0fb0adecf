"""The first links of each role, merged from many buckets, against sorting all of them."""

from __future__ import annotations

import random

from jobsignal.operators.topics import first_links_per_role


def test_first_links_do_not_depend_on_the_buckets(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["hot", "hot", "hot", "small", "unranked"]), f"link {draw.randint(0, 3000):04}") for _ in range(3000)]
    clean = spark.createDataFrame(rows, "search_position string, job_link string")
    ranked = spark.createDataFrame([("hot",), ("small",), ("none",)], "job_role string")
    want = {(role, link, i) for role in ("hot", "small") for i, link in enumerate(sorted(x for r, x in rows if r == role)[:700], start=1)}
    for buckets in (1, 5, 64, 130):
        assert {tuple(r) for r in first_links_per_role(clean, ranked, 700, buckets).collect()} == want
