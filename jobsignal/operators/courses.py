"""Courses by the skills of a role: roles that one course can serve, and the best portfolio of courses.

Both start from the same counts: the postings of each role that ask for each skill, next to all postings
that do. A posting is a distinct link with at least one cleaned skill; it counts for every role it was found
under. Repeated postings, skill rows and phrases count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .skills import skills_by_link

MIN_LINKS = 20
SIMILAR_ROLES = 5
SKILLS_TAUGHT, SKILLS_NEEDED, COURSES = 10, 3, 10
# Roles that one task compares with each other, and skills it holds of them at a time.
ROLES_PER_BLOCK, SKILLS_AT_ONCE, SKILL_BUCKETS = 1024, 2048, 16


@dataclass
class RoleSkills:
    """``asked``: the distinct ``skills`` of each job_link. ``counts``: per (job_role, skill) the role's postings that ask for
    it (``c``), the role's postings (``n_links``) and all postings that ask for it (``total``)."""

    asked: DataFrame
    counts: DataFrame
    n: int


def role_skills(clean: DataFrame, tokens: DataFrame, min_links: int = MIN_LINKS) -> RoleSkills:
    """Skill counts of all roles with at least ``min_links`` postings.

    ``tokens``: one row per skill of a link, repeats allowed, or one row per link with its distinct
    ``skills``. A link's skills stay in one row until they are counted.
    """
    asked = stored(skills_by_link(tokens), "asked-skills")
    found = clean.select("job_link", F.col("search_position").alias("job_role")).distinct()
    sizes = found.join(asked.select("job_link").hint("shuffle_hash"), "job_link", "left_semi").groupBy("job_role").agg(F.count(F.lit(1)).alias("n_links"))
    each = asked.join(found.hint("shuffle_hash"), "job_link").select("job_role", F.explode("skills").alias("skill"))
    per_role = each.groupBy("job_role", "skill").agg(F.count(F.lit(1)).alias("c"))
    counts = per_role.join(sizes.filter(F.col("n_links") >= min_links), "job_role").join(skill_totals(asked), "skill")
    return RoleSkills(asked, stored(counts, "role-skills"), asked.count())


def skill_totals(asked: DataFrame) -> DataFrame:
    """How many links ask for each skill."""
    return asked.select(F.explode("skills").alias("skill")).groupBy("skill").agg(F.count(F.lit(1)).alias("total"))


def _surplus(n: int) -> Column:
    """By how much a skill's share of the role exceeds its share of all postings, times both numbers of
    postings: a whole number, so equal shares compare as equal."""
    exact = "decimal(18,0)"
    return F.col("c").cast(exact) * F.lit(n).cast(exact) - F.col("total").cast(exact) * F.col("n_links").cast(exact)


def _common_skills(counts: DataFrame) -> DataFrame:
    """(a, b, common) for every pair of roles a < b: the sum over skills of the product of their counts.

    Roles are compared in blocks, as matrix products over one bucket of skills at a time; the buckets'
    sums are added up afterwards. A row without a skill brings every role into the first bucket, so roles
    that share no skill are paired too.
    """
    roles = counts.select("job_role").distinct()
    blocks = -(-max(roles.count(), 1) // ROLES_PER_BLOCK)
    entries = counts.select("job_role", "skill", "c", F.pmod(F.xxhash64("skill"), F.lit(SKILL_BUCKETS)).alias("bucket"))
    entries = entries.union(roles.select("job_role", F.lit(""), F.lit(0), F.lit(0)))
    entries = entries.withColumn("block", F.pmod(F.xxhash64("job_role"), F.lit(blocks)))
    dealt = entries.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("other")

    def multiply(key: tuple, table: pa.Table) -> pa.Table:
        names, role = np.unique(table["job_role"].to_numpy().astype(str), return_inverse=True)
        skill = table["skill"].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(skill, kind="stable")
        role, skill, c = role[order], skill[order], table["c"].to_numpy()[order]
        block = np.zeros(len(names), np.int64)
        block[role] = table["block"].to_numpy()[order]
        common = np.zeros((len(names), len(names)))
        for start in range(0, int(skill[-1]) + 1, SKILLS_AT_ONCE):
            part = slice(*np.searchsorted(skill, [start, start + SKILLS_AT_ONCE]))
            held = np.zeros((len(names), SKILLS_AT_ONCE))
            held[role[part], skill[part] - start] = c[part]
            common += held @ held.T
        bucket, first, second = (k.as_py() for k in key)
        wanted = np.triu(np.ones_like(common, bool) if bucket == 0 else common > 0, 1)
        if first != second:
            wanted &= block[:, None] != block
        a, b = np.nonzero(wanted)
        return pa.table({"a": pa.array(names[a].tolist(), pa.string()), "b": pa.array(names[b].tolist(), pa.string()), "common": common[a, b]})

    found = dealt.groupBy("bucket", "first", "second").applyInArrow(multiply, "a string, b string, common double")
    return found.groupBy("a", "b").agg(F.sum("common").alias("common"))


def similar_roles(clean: DataFrame, tokens: DataFrame, min_links: int = MIN_LINKS, k: int = SIMILAR_ROLES) -> DataFrame:
    """The ``k`` roles whose skill profile is most similar to each role's.

    A profile holds, for every skill, its share of the role's postings minus its share of all postings;
    similarity is the cosine of two profiles, 0 where one is all zeros. It is computed once per pair from
    sums of whole numbers, so both directions agree; values equal to twelve places are a tie.
    """
    found = role_skills(clean, tokens, min_links)
    n, total = float(found.n), F.col("total").cast("double")
    all_skills = skill_totals(found.asked).select(F.col("total").cast("double"))
    squares, distinct = all_skills.agg(F.coalesce(F.sum(F.col("total") * F.col("total")), F.lit(0.0)), F.count(F.lit(1))).first()
    spread = squares / max(n * n, 1)
    c = F.col("c").cast("double")
    profiles = found.counts.groupBy("job_role", "n_links").agg(
        F.sum(c * total).alias("with_all"), F.sum(c * c).alias("own"), F.count_if(_surplus(found.n) == 0).alias("zeros")
    )
    size = F.col("n_links")
    shared = F.col("with_all") / size / n
    length = F.sqrt(F.greatest(F.col("own") / size / size - 2 * shared + spread, F.lit(0.0)))
    profiles = profiles.select("job_role", size, shared.alias("shared"), F.when(F.col("zeros") < distinct, length).alias("length"))

    def side(x: str) -> DataFrame:
        return profiles.select(F.col("job_role").alias(x), *(F.col(v).alias(f"{v}_{x}") for v in ("n_links", "shared", "length")))

    pairs = _common_skills(found.counts).join(side("a"), "a").join(side("b"), "b")
    product = F.col("common") / F.col("n_links_a") / F.col("n_links_b") - (F.col("shared_a") + F.col("shared_b")) + spread
    cosine = F.coalesce(F.try_divide(product, F.col("length_a") * F.col("length_b")), F.lit(0.0))
    pairs = pairs.select("a", "b", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)).alias("similarity"))
    both = pairs.select(F.col("a").alias("job_role"), F.col("b").alias("similar_role"), "similarity").union(pairs.select("b", "a", "similarity"))
    best = Window.partitionBy("job_role").orderBy(F.round("similarity", 12).desc(), "similar_role")
    ranked = both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("job_role", F.col("rank").cast("bigint").alias("rank"), "similar_role", "similarity")


def serving_courses(asked: DataFrame, roles: list[str], taught: list[tuple[str, str]]) -> DataFrame:
    """For each link that any course serves, the places in ``roles`` of all courses that do (``courses``).

    ``taught``: (job_role, skill) of every course, a few rows per role. A link's skills are matched with
    them where the link is read, so the many pairs of links and roles are never grouped or moved.
    """
    number = {role: i for i, role in enumerate(roles)}
    by_skill: dict[str, list[int]] = {}
    for role, skill in taught:
        by_skill.setdefault(skill, []).append(number[role])
    known, sizes = list(by_skill), np.array([len(x) for x in by_skill.values()], np.int64)
    teachers, starts = np.array([r for x in by_skill.values() for r in x], np.int64), np.cumsum(sizes) - sizes
    n_roles, needed = len(roles), SKILLS_NEEDED

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(known, pa.string())
        for batch in batches:
            lists = batch.column("skills")
            skill = pc.fill_null(pc.index_in(lists.flatten(), value_set=names), -1).to_numpy()
            link = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())[skill >= 0]
            skill = skill[skill >= 0]
            many = sizes[skill]
            at = np.arange(many.sum()) + np.repeat(starts[skill] - (np.cumsum(many) - many), many)
            pairs, shared = np.unique(np.repeat(link, many) * n_roles + teachers[at], return_counts=True)
            pairs = pairs[shared >= needed]
            ends = np.flatnonzero(np.diff(pairs // n_roles, append=-1)) + 1
            courses = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(pairs % n_roles, pa.int32()))
            yield pa.RecordBatch.from_arrays([courses], ["courses"])

    return asked.select("skills").mapInArrow(run, "courses array<int>")


def course_portfolio(clean: DataFrame, tokens: DataFrame, min_links: int = MIN_LINKS, courses: int = COURSES) -> DataFrame:
    """Up to ``courses`` courses, each serving the most postings that those before it don't serve.

    A role's course teaches the SKILLS_TAUGHT skills that stand out most in its postings and serves every
    posting that asks for SKILLS_NEEDED of them. Which courses serve a posting is found once and stored, as
    numbers of roles in ascending order; each choice reads that table.
    """
    found = role_skills(clean, tokens, min_links)
    stands_out = Window.partitionBy("job_role").orderBy(_surplus(found.n).desc(), "skill")
    taught = found.counts.withColumn("place", F.row_number().over(stands_out)).filter(F.col("place") <= SKILLS_TAUGHT)
    taught = stored(taught.select("job_role", "skill"), "taught-skills")
    pairs = [(r["job_role"], r["skill"]) for r in taught.collect()]
    roles = sorted({role for role, _ in pairs})
    left = stored(serving_courses(found.asked, roles, pairs), "serving-courses")
    chosen: list[tuple[int, str, int, int, float]] = []
    total = 0
    while len(chosen) < courses:
        gains = left.select(F.explode("courses").alias("course")).groupBy("course").agg(F.count(F.lit(1)).alias("gain"))
        best = gains.orderBy(F.col("gain").desc(), "course").first()
        if best is None:
            break
        total += best["gain"]
        chosen.append((len(chosen) + 1, roles[best["course"]], best["gain"], total, total / found.n))
        left = left.filter(~F.array_contains("courses", best["course"]))
    steps = clean.sparkSession.createDataFrame(chosen, "step bigint, job_role string, newly_served bigint, total_served bigint, share double")
    skills = taught.groupBy("job_role").agg(F.array_join(F.array_sort(F.collect_list("skill")), ",").alias("skills"))
    return steps.join(skills, "job_role").select("step", "job_role", "skills", "newly_served", "total_served", "share")
