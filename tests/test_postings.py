"""Cleaning, quarantine, duplicates, latest versions and the quality profile."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from jobsignal import schemas
from jobsignal.operators import postings
from jobsignal.sources.feeds import read_table

from .conftest import data_dir, norm_rows


def raw_rows(spark, rows):
    """Raw postings from tuples (job_link, search_position, job_title, company, first_seen, job_type)."""
    full = []
    for i, (link, role, title, company, first_seen, job_type) in enumerate(rows):
        full.append((link, dt.datetime(2024, 3, 1, 12, 0, i), title, company, "Austin, TX", first_seen,
                     "Austin", "United States", role, "Mid senior", job_type))
    return spark.createDataFrame(full, schemas.JOB_POSTINGS)


def test_clean_rules_on_inline_rows(spark):
    rows = [
        ("l1", " Data Analyst ", "  Senior Analyst ", " Acme ", "2024-02-30", "Remote"),
        ("l2", "NA", "x", "y", "2024-01-01", "Remote"),
        ("N/A", "Data Analyst", "x", "y", "2024-01-01", "Remote"),
        ("l3", "  River ", "x", "y", "2024-01-01", "Remote"),
        ("l4", "Stand  In", "x", "y", "2024-01-01", "Remote"),
        ("l5", "Nurse", None, "None", "2024-01-05 10:11:12", "   "),
        ("l6", "Nurse", "NA", "N/A", "15/01/2024", None),
        ("l7", "Nurse", " NA ", "", "2024-1-5", "nan"),
    ]
    raw = raw_rows(spark, rows)
    clean = {r.job_link: r for r in postings.clean_postings(raw).collect()}
    assert set(clean) == {"l1", "l5", "l6", "l7"}
    assert clean["l1"].search_position == "Data Analyst"
    assert clean["l1"].job_title == "senior analyst"
    assert clean["l1"].company == "Acme"
    assert clean["l1"].first_seen is None
    assert clean["l5"].job_title == "unknown" and clean["l5"].company == "Unknown"
    assert clean["l5"].job_type == ""
    assert clean["l5"].first_seen == dt.datetime(2024, 1, 5, 10, 11, 12)
    assert clean["l6"].job_type == "Unknown" and clean["l6"].first_seen is None
    assert clean["l7"].job_title == "na" and clean["l7"].first_seen is None
    reasons = {r.job_link: r.reject_reason for r in postings.rejected_postings(raw).collect()}
    assert reasons == {"l2": "missing_key", "N/A": "missing_key", "l3": "noise_role", "l4": "noise_role"}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_clean_and_rejected_partition_the_feed(spark, folder):
    raw = read_table(spark, data_dir(folder), "job_postings")
    n_clean = postings.clean_postings(raw).count()
    n_rej = postings.rejected_postings(raw).count()
    assert n_clean + n_rej == raw.count()
    assert n_rej > 0


def test_duplicate_report_against_pandas(spark):
    raw = read_table(spark, data_dir("odd"), "job_postings")
    pdf = pd.DataFrame(raw.collect(), columns=raw.columns)
    want = {}
    for link, g in pdf.groupby("job_link", dropna=False):
        if len(g) >= 2:
            distinct = len({tuple(r) for r in g.astype(object).where(g.notna(), None).itertuples(index=False)})
            want[link] = (len(g), distinct, g.last_processed_time.min(), g.last_processed_time.max())
    got = {r.job_link: (r.row_count, r.distinct_rows, r.first_processed, r.last_processed)
           for r in postings.posting_duplicate_report(raw).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2]
        assert pd.Timestamp(got[k][2]) == want[k][2] and pd.Timestamp(got[k][3]) == want[k][3]


def test_latest_version_per_link_and_merge(spark):
    raw = read_table(spark, data_dir("odd"), "job_postings")
    latest = postings.latest_posting_per_link(raw)
    rows = latest.collect()
    assert len(rows) == len({r.job_link for r in rows})
    clean = postings.clean_postings(raw, keep_processed_time=True).collect()
    best = {}
    for r in clean:
        best[r.job_link] = max(best.get(r.job_link, r.last_processed_time), r.last_processed_time)
    assert {r.job_link: r.last_processed_time for r in rows} == best
    # Merging a later batch into an earlier result equals one run over both batches.
    a, b = raw.randomSplit([0.5, 0.5], seed=7)
    merged = postings.merge_latest(postings.latest_posting_per_link(a), b)
    assert sorted(merged.collect()) == sorted(rows)


def test_quality_profile_against_pandas(spark):
    raw = read_table(spark, data_dir("odd"), "job_postings")
    prof = {r.column_name: r for r in postings.posting_quality_profile(raw).collect()}
    assert list(prof) == postings.RAW_COLUMNS
    pdf = pd.DataFrame(raw.collect(), columns=raw.columns)
    na = {"NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "<NA>", "#N/A"}
    for c in postings.RAW_COLUMNS:
        s = pdf[c]
        r = prof[c]
        assert r.rows_total == len(s)
        assert r.null_count == int(s.isna().sum())
        assert r.distinct_count == s.dropna().nunique()
        if c != "last_processed_time":
            vals = s.dropna()
            assert r.na_text_count == int(vals.isin(na).sum())
            assert r.blank_count == int((vals.str.strip() == "").sum())
    assert prof["first_seen"].unparsed_count > 0
    assert prof["job_title"].unparsed_count == 0


def test_orphan_rows_are_links_without_clean_posting(spark):
    from jobsignal.plans import jobs

    base = data_dir("odd")
    orphans = jobs.orphan_feed_rows(spark, base).collect()
    clean_links = {r.job_link for r in jobs.clean_postings(spark, base).select("job_link").collect()}
    assert orphans and all(r.job_link not in clean_links for r in orphans)
    assert {r.feed for r in orphans} <= {"job_skills", "job_summaries"}


def test_current_postings_merge_in_batches(spark, scratch_dir):
    from jobsignal.plans.tables_io import CurrentPostings

    raw = read_table(spark, data_dir("odd"), "job_postings")
    early, late = raw.randomSplit([0.6, 0.4], seed=5)
    table = CurrentPostings(spark, scratch_dir + "/current")
    table.merge(early)
    got = table.merge(late).collect()
    want = postings.latest_posting_per_link(raw).collect()
    assert norm_rows(got) == norm_rows(want)
