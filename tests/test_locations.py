"""Location parsing against a direct Python reading of the rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobsignal.functions.location import GeoAreas
from jobsignal.operators import locations, postings
from jobsignal.sources.feeds import read_table

from .conftest import data_dir

KIND_COUNTRY = {"us_state": "United States", "ca_province": "Canada", "au_state": "Australia", "uk_nation": "United Kingdom"}


def brute_parse(loc, countries, names):
    def clean(t):
        t = re.sub(r"\s+", " ", t).strip()
        return "" if t.lower() in ("", "nan", "none") else t

    toks = [clean(t) for t in (loc or "").split(",")]
    toks = [t for t in toks if t]
    country = ""
    if toks and toks[-1] in countries:
        country = toks.pop()
    infer = lambda t, kinds: next((KIND_COUNTRY[k] for k in kinds if t in names.get(k, ())), "")
    if not toks:
        return "", "", country
    if len(toks) == 1:
        t = toks[0]
        if t in names["us_state"]:
            return "", t, country or "United States"
        return t, "", country or infer(t, ["ca_province", "au_state", "uk_nation"])
    city, tail = toks[0], toks[-1]
    if tail.upper() in names["us_state_code"]:
        return city, tail.upper(), country or "United States"
    return city, tail, country or infer(tail, ["us_state", "ca_province", "au_state", "uk_nation"])


def test_parse_matches_rules_on_odd_rows(spark):
    base = data_dir("odd")
    clean = postings.clean_postings(read_table(spark, base, "job_postings"))
    areas = GeoAreas.from_table(read_table(spark, base, "geo_areas"))
    countries = {r[0] for r in clean.select("search_country").distinct().collect()}
    got = locations.parse_job_locations(clean, areas).collect()
    assert len(got) == clean.count()
    for r in got:
        assert (r.city, r.state, r.country) == brute_parse(r.job_location, countries, areas.names), r


def test_inline_locations(spark):
    areas = GeoAreas({"us_state": ("Texas",), "us_state_code": ("TX",), "ca_province": ("Ontario",), "au_state": (), "uk_nation": ("Wales",)})
    rows = [("a", "Austin, tx"), ("b", "Texas"), ("c", "Toronto, Ontario"), ("d", "Ontario"), ("e", " , "), ("f", "Cardiff, Wales, United Kingdom"), ("g", "nan, Austin, Texas")]
    df = spark.createDataFrame([(k, l, "United Kingdom") for k, l in rows], "job_link string, job_location string, search_country string")
    got = {r.job_link: (r.city, r.state, r.country) for r in locations.parse_job_locations(df, areas).collect()}
    assert got == {
        "a": ("Austin", "TX", "United States"), "b": ("", "Texas", "United States"), "c": ("Toronto", "Ontario", "Canada"),
        "d": ("Ontario", "", "Canada"), "e": ("", "", ""), "f": ("Cardiff", "Wales", "United Kingdom"),
        "g": ("Austin", "Texas", "United States"),
    }


def test_toplists_follow_counts(spark):
    base = data_dir("sf0.01")
    clean = postings.clean_postings(read_table(spark, base, "job_postings"))
    areas = GeoAreas.from_table(read_table(spark, base, "geo_areas"))
    out = locations.location_toplists(clean, areas).collect()
    cities = clean.groupBy("search_city").count().orderBy(F.desc("count"), "search_city").limit(25).collect()
    kept = {(r.search_city, r["count"]) for r in cities if r.search_city not in ("", "Unknown")}
    assert {(r.name, r.volume) for r in out if r.location_type == "city"} == kept
    parsed = locations.parse_job_locations(clean, areas)
    states = parsed.filter("state != ''").groupBy("state").count().collect()
    top = sorted(((-r["count"], r.state) for r in states))[:25]
    assert sorted((-r.volume, r.name) for r in out if r.location_type == "state") == top


_AREAS = GeoAreas({
    "us_state": ("Texas", "New York"), "us_state_code": ("TX", "NY"), "ca_province": ("Ontario",),
    "au_state": ("Victoria",), "uk_nation": ("Wales",),
})
_COUNTRIES = {"United States", "Canada", "Unknown"}
# Made-up location tokens mixing region names, codes, countries, junk and odd spacing.
_TOKENS = ["Austin", "Texas", "tx", "TX", "New  York", "Ontario", "Victoria", "Wales", "Canada", "United States",
           "Unknown", "nan", "None", " ", "", "Metro Area", " Toronto"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(_TOKENS), min_size=0, max_size=4), min_size=1, max_size=60))
def test_parse_property(spark, token_lists):
    locs = [",".join(t) for t in token_lists]
    rows = [(f"l{i}", loc, c) for i, (loc, c) in enumerate(zip(locs, sorted(_COUNTRIES) * 30))]
    df = spark.createDataFrame(rows, "job_link string, job_location string, search_country string")
    countries = {r[2] for r in rows}
    got = {r.job_link: (r.city, r.state, r.country) for r in locations.parse_job_locations(df, _AREAS).collect()}
    for link, loc, _ in rows:
        assert got[link] == brute_parse(loc, countries, _AREAS.names), loc
