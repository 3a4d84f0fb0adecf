"""The live ranking equals the ranking of the latest versions, in any order of arrival and after restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from jobsignal.operators.postings import latest_posting_per_link
from jobsignal.operators.topics import score_topics
from jobsignal.streaming import ingest

from .conftest import data_dir


def test_later_versions_replace_earlier_ones(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "job_postings.parquet"))
    # Made for this test: a third of the postings move to another role, employer and city a day later.
    moved = raw.filter(F.pmod(F.xxhash64("job_link"), F.lit(3)) == 0).withColumns({
        "last_processed_time": F.col("last_processed_time") + F.expr("interval 1 day"), "search_position": F.lit("Moved Role"),
        "company": F.lit("Moved Company"), "search_city": F.lit("Moved City"),
    })
    early, late = raw.randomSplit([0.5, 0.5], seed=2)
    arrived = []
    # Some later versions arrive before the earlier ones, some rows twice.
    for part, rows in enumerate((early, moved, late, early)):
        rows.coalesce(1).write.parquet(os.path.join(source, f"job_postings-{part}.parquet"))
        arrived.append(rows)
        ingest.start_latest_postings(spark, source, out, files_per_trigger=1).awaitTermination()
        known = arrived[0]
        for more in arrived[1:]:
            known = known.union(more)
        want = sorted(map(tuple, score_topics(latest_posting_per_link(known), 3).select(ingest.RANKING_COLUMNS).collect()))
        assert sorted(map(tuple, ingest.current_ranking(spark, out, 3).collect())) == want and want
