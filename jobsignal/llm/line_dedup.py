"""Line dedup by site-relative frequency: drop lines that too many pages of one host share.

For every host, the pages that hold a line are divided by all pages of the host; a line above the
boilerplate ratio goes from every page of that host. Pages are counted once per distinct text, so
copies of one page do not make its own lines look like boilerplate (whole copies are the business
of document dedup).

Boilerplate may stand on one page in a hundred of a host, such as the notice of a section. The ratio
is half of that, so chance does not decide from host to host. Where it means only a few pages,
``min_pages`` pages must share the line, and on hosts too small for that more than two thirds of all
pages, and at least two.

Counting moves one hash per distinct line and page, reduced before the shuffle. A host can have at
most (lines of an average page / ratio) boilerplate lines, so they are kept as one array per host.
They are stored once and joined to the pages; Spark sees the stored size and chooses the join.

Defined cases: a null text stays null, a null host is a host of its own; blank lines are never
dropped and never counted; a page whose lines all go keeps an empty text; a host with one distinct
page keeps all its lines; repeated rows stay; an empty table stays empty; all columns stay, and
``length`` names one to set to the new text's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import WHITE_SPACE, let, store, unused

BOILERPLATE_RATIO = 0.005
MIN_PAGES = 5


def is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE)) == ""


def line_hashes(text: Column) -> Column:
    """A 64-bit hash of each distinct line that is not blank."""
    return F.array_distinct(F.transform(F.filter(F.split(text, "\n"), lambda x: ~is_blank(x)), lambda x: F.xxhash64(x)))


def boilerplate(pages: DataFrame, host: str, text: str, ratio: float, min_pages: int) -> DataFrame:
    """One row per host that has boilerplate: site, and its boilerplate lines' hashes."""
    site = F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit("")).alias("site")
    distinct = pages.select(site, F.xxhash64(F.col(text)).alias("page"), line_hashes(F.col(text)).alias("lines"))
    distinct = distinct.groupBy("site", "page").agg(F.first("lines").alias("lines"))
    totals = distinct.groupBy("site").agg(F.count(F.lit(1)).alias("total"))
    lines = distinct.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages"))
    most = F.greatest(F.lit(2), F.floor(F.col("total") * 2 / 3) + 1)
    return (
        lines.filter("pages > 1")
        .join(totals, "site")
        .filter((F.col("pages") >= F.least(F.lit(min_pages), most)) & (F.col("pages") > ratio * F.col("total")))
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(
    pages: DataFrame,
    host: str = "source",
    text: str = "text",
    length: str | None = None,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``pages`` with the boilerplate lines of their host taken out of ``text``."""
    site, found = unused(pages, "site", "boilerplate")
    known = store(boilerplate(pages, host, text, ratio, min_pages), "host-boilerplate")
    known = known.withColumnsRenamed({"site": site, "boilerplate": found})
    of = F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit(""))
    # The host's list is looked through once per page, not once per line.
    kept = let(
        F.array_intersect(line_hashes(F.col(text)), F.col(found)),
        lambda gone: F.filter(F.split(F.col(text), "\n"), lambda x: ~F.array_contains(gone, F.xxhash64(x)) | is_blank(x)),
    )
    cleaned = F.when(F.col(found).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    joined = pages.withColumn(site, of).join(known, site, "left").withColumn(text, cleaned)
    if length:
        joined = joined.withColumn(length, F.length(text).cast(pages.schema[length].dataType))
    return joined.select(*[F.col(f"`{c}`") for c in pages.columns])
