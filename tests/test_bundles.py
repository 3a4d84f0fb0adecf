"""Skill bundles against counting every combination."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

from jobsignal.operators.bundles import skill_bundles


def plain_bundles(rows, percent, least):
    sets = [sorted({s.strip() for s in row.split(",") if s.strip()}) for row in rows if row]
    sets = [s for s in sets if s]
    counts = Counter(c for s in sets for size in (1, 2, 3) for c in itertools.combinations(s, size))
    n = len(sets)
    return {
        ",".join(c): (len(c), k, k / n, (k / n) / math.prod(counts[(x,)] / n for x in c))
        for c, k in counts.items()
        if len(c) > 1 and k >= least and 100 * k >= percent * n
    }


def test_bundles_equal_counting_all_combinations(spark):
    draw = random.Random(6)
    skills = [f"skill {c}" for c in "abcdefghijklmnop"]
    rows = [", ".join(draw.choices(skills, weights=range(1, 17), k=draw.randint(0, 9))) for _ in range(400)]
    # One row with many skills, of which late ones count as well; and rows without any skill.
    rows += [",".join(f"tool {i:03}" for i in range(200)) + ", skill a, skill p"] * 3 + ["", None, " , "]
    frame = spark.createDataFrame([(str(i), r) for i, r in enumerate(rows)], "job_link string, job_skills string")
    for percent, least in ((2, 5), (10, 5), (0, 20)):
        got = {r["skills"]: (r["size"], r["row_count"], r["share"], r["lift"]) for r in skill_bundles(frame, percent, least).collect()}
        want = plain_bundles(rows, percent, least)
        assert got.keys() == want.keys() and want
        assert percent > 2 or any(size == 3 for size, *_ in want.values())
        assert all(got[k][:2] == want[k][:2] and math.isclose(got[k][3], want[k][3]) for k in want)
    assert skill_bundles(frame.limit(0)).count() == 0


def test_skill_cells_are_read_once(spark, scratch_dir):
    spark.createDataFrame([(str(i), "python, sql, spark") for i in range(9)], "job_link string, job_skills string").write.parquet(f"{scratch_dir}/cells")
    bundles = skill_bundles(spark.read.parquet(f"{scratch_dir}/cells"))
    assert bundles.count() == 4
    assert bundles.inputFiles() and not any(f"{scratch_dir}/cells" in file for file in bundles.inputFiles())
