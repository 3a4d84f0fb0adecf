"""Posting locations: parsed city/state/country and the published top lists.

The set of known countries is data-driven (distinct search countries). It is joined on the last
location token - an equi-join, broadcast only after its row count is checked - instead of being
collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.location import GeoAreas, location_tokens, parse_location
from .common import top_k

TOP_K = 25


def _known_countries(clean: DataFrame) -> DataFrame:
    countries = clean.select(F.col("search_country").alias("_last")).distinct().withColumn("_known", F.lit(True))
    return countries


def parse_locations(df: DataFrame, known_countries: DataFrame, areas: GeoAreas, location_col: str = "job_location") -> DataFrame:
    """Add a ``loc`` struct (city, state, country) parsed from ``location_col``."""
    toks = df.withColumn("_toks", location_tokens(F.col(location_col)))
    toks = toks.withColumn("_last", F.try_element_at(F.col("_toks"), F.lit(-1)))
    joined = toks.join(known_countries, "_last", "left")
    return joined.withColumn("loc", parse_location(F.col("_toks"), F.col("_known"), areas)).drop("_toks", "_last", "_known")


def parse_job_locations(clean: DataFrame, areas: GeoAreas) -> DataFrame:
    """One row per cleaned posting: link, raw location and the parsed city, state, country."""
    parsed = parse_locations(clean.select("job_link", "job_location"), _known_countries(clean), areas)
    return parsed.select("job_link", "job_location", "loc.city", "loc.state", "loc.country")


def location_toplists(clean: DataFrame, areas: GeoAreas, top_k_n: int = TOP_K) -> DataFrame:
    """Top search cities, search countries and parsed states by postings, as one table.

    One grouping-sets aggregation counts postings per city, per country and per raw location in a
    single pass. City and country lists take the top ``k`` first and only then drop '' and
    'Unknown', so they may hold fewer than ``k`` rows. Locations are read once per distinct value,
    with the distinct countries of the same aggregation as the known-country list.
    """
    order = [F.col("volume").desc(), F.col("name").asc()]
    dims = ["search_city", "search_country", "job_location"]
    counts = clean.groupingSets([[d] for d in dims], *dims).agg(
        F.count(F.lit(1)).alias("volume"), F.grouping_id().alias("_gid")
    )
    # grouping_id bits follow the column order: 0b011 = by city, 0b101 = by country, 0b110 = by location.
    by_city = counts.filter(F.col("_gid") == 3).select(F.col("search_city").alias("name"), "volume")
    by_country = counts.filter(F.col("_gid") == 5).select(F.col("search_country").alias("name"), "volume")
    by_location = counts.filter(F.col("_gid") == 6).select("job_location", "volume")

    def top_of(named: DataFrame, kind: str) -> DataFrame:
        top = top_k(named, top_k_n, order)
        return top.filter(~F.col("name").isin("", "Unknown")).select(F.lit(kind).alias("location_type"), "name", "volume")

    known = by_country.select(F.col("name").alias("_last")).withColumn("_known", F.lit(True))
    states = (
        parse_locations(by_location, known, areas)
        .filter(F.col("loc.state") != "")
        .groupBy(F.col("loc.state").alias("name"))
        .agg(F.sum("volume").cast("bigint").alias("volume"))
    )
    state_top = top_k(states, top_k_n, order).select(F.lit("state").alias("location_type"), "name", "volume")
    return top_of(by_city, "city").unionByName(top_of(by_country, "country")).unionByName(state_top)
