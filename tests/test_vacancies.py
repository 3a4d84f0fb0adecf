"""Vacancies against going through each job's postings day by day."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from jobsignal.operators.adverts import vacancies
from jobsignal.plans.tables import JobTables

from .conftest import data_dir

CLEAN = "job_link string, company string, job_title string, job_location string, first_seen timestamp"


def plain_vacancies(rows):
    jobs = defaultdict(list)
    for r in rows:
        job = tuple(" ".join(t.lower().split()) for t in (r.company, r.job_title, r.job_location))
        if r.first_seen and not {"", "unknown"} & set(job):
            jobs[job].append((r.first_seen.date(), r.job_link))
    found = []
    for job, adverts in jobs.items():
        adverts.sort()
        start = 0
        for i in range(1, len(adverts) + 1):
            if i == len(adverts) or (adverts[i][0] - adverts[i - 1][0]).days > 30:
                part = adverts[start:i]
                found.append((*job, part[0][0], part[-1][0], len({link for _, link in part})))
                start = i
    return sorted(found)


def test_vacancies_equal_going_through_the_days(spark):
    draw = random.Random(8)
    first = dt.datetime(2024, 1, 1, 13)
    rows = [
        (f"l{draw.randrange(150)}", draw.choice(["Acme", "ACME ", "B  Co", "Unknown", ""]), draw.choice(["nurse", "Nurse"]), draw.choice(["X", "Y"]),
         draw.choice([None, first + dt.timedelta(days=draw.choice([0, 30, 60, 61, 91, 92, 130, 200]), hours=draw.randrange(24))]))
        for _ in range(300)
    ]
    # One job with most of the rows, scraped again and again.
    rows += [(f"hot{i % 50}", "Acme", "driver", "X", first + dt.timedelta(days=40 * (i % 3))) for i in range(900)]
    made = spark.createDataFrame(rows, CLEAN)
    assert sorted(map(tuple, vacancies(made).collect())) == plain_vacancies(made.collect())
    assert vacancies(made.limit(0)).count() == 0
    clean = JobTables(spark, data_dir("odd")).clean
    want = plain_vacancies(clean.collect())
    assert sorted(map(tuple, vacancies(clean).collect())) == want and want
