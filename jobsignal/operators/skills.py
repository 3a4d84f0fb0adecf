"""Skill lists: tokens, per-posting skill strings, noise flags, frequencies and seed themes.

A raw skill cell is a comma-separated list. Tokens are computed with array expressions on the
cell itself (split, normalise, filter), so no per-token Python runs and the work stays inside
whole-stage codegen. Counting is done on tokens, rules that are costly (the full noise rule, seed
themes) run once per distinct phrase after a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.noise import core_noise, noise_rule, rewrite_skill
from ..functions.text import is_na_text, normalise, split_commas
from ..functions.themes import SeedKeywords, seed_keyword, seed_theme
from .common import top_k


def linked_skill_rows(skills: DataFrame, clean: DataFrame) -> DataFrame:
    """Skill rows whose link has a cleaned posting (left semi join; repeats kept).

    Links are dealt out by hash, never copied whole to every task: there is one per posting, and the
    file size that Spark would judge them by is far below the memory they take.
    """
    return skills.join(clean.select("job_link").hint("shuffle_hash"), "job_link", "left_semi")


def is_kept_token(t: Column) -> Column:
    """A normalised piece that is a real skill: not empty, not 'nan', not core noise."""
    return (t != "") & (t != "nan") & ~core_noise(t)


def cell_tokens(cell: Column) -> Column:
    """Array of the kept, rewritten skill tokens of one raw cell, in cell order."""
    pieces = F.transform(split_commas(cell), normalise)
    kept = F.transform(F.filter(pieces, is_kept_token), rewrite_skill)
    return F.when(is_na_text(cell), F.array().cast("array<string>")).otherwise(kept)


def clean_skill_tokens(linked_skills: DataFrame) -> DataFrame:
    """One row per kept token: job_link, 1-based position of the piece in its cell, skill."""
    exploded = linked_skills.filter(~is_na_text(F.col("job_skills"))).select(
        "job_link", F.posexplode(F.transform(split_commas(F.col("job_skills")), normalise)).alias("pos", "piece")
    )
    return exploded.filter(is_kept_token(F.col("piece"))).select(
        "job_link",
        (F.col("pos") + 1).cast("bigint").alias("position"),
        rewrite_skill(F.col("piece")).alias("skill"),
    )


def link_skills(linked_skills: DataFrame) -> DataFrame:
    """Every skill of a link once: (job_link, skill)."""
    return link_skill_lists(linked_skills).select("job_link", F.explode("skills").alias("skill"))


def link_skill_lists(linked_skills: DataFrame) -> DataFrame:
    """The distinct skills of every link: (job_link, skills).

    What is grouped is one row per skill cell, not one per skill.
    """
    cells = linked_skills.select("job_link", F.array_distinct(cell_tokens(F.col("job_skills"))).alias("skills")).filter(F.size("skills") > 0)
    per_link = cells.groupBy("job_link").agg(F.flatten(F.collect_list("skills")).alias("skills"))
    return per_link.select("job_link", F.array_distinct("skills").alias("skills"))


def skills_by_link(tokens: DataFrame) -> DataFrame:
    """One row per link with its distinct ``skills``, from a table of that form or from one row per skill."""
    if "skills" in tokens.columns:
        return tokens.select("job_link", "skills")
    return tokens.groupBy("job_link").agg(F.collect_set("skill").alias("skills"))


def kept_phrase(raw: Column) -> Column:
    """The normalised phrase when it is a real skill, else null.

    The phrase is bound once as a lambda variable, so the normalising regex runs once per value
    even though the noise rule tests it many times.
    """
    kept = F.filter(F.array(normalise(raw)), is_kept_token)
    return F.when(is_na_text(raw), F.lit(None).cast("string")).otherwise(F.get(kept, 0))


def clean_skill_tokens_full_rule(linked_skills: DataFrame) -> DataFrame:
    """Tokens as ``clean_skill_tokens`` but filtered by the full noise rule set.

    The 125-pattern rule runs once per distinct normalised phrase: pieces are counted per phrase
    (a partial aggregation), judged, and the kept phrases are joined back to the pieces.
    """
    exploded = linked_skills.filter(~is_na_text(F.col("job_skills"))).select(
        "job_link", F.posexplode(F.transform(split_commas(F.col("job_skills")), normalise)).alias("pos", "piece")
    ).filter((F.col("piece") != "") & (F.col("piece") != "nan"))
    verdicts = (
        exploded.select("piece").distinct()
        .select("piece", noise_rule(F.col("piece")).isNull().alias("_kept"))
        .filter("_kept")
        .drop("_kept")
    )
    return exploded.join(verdicts, "piece", "left_semi").select(
        "job_link",
        (F.col("pos") + 1).cast("bigint").alias("position"),
        rewrite_skill(F.col("piece")).alias("skill"),
    )


def posting_skill_lists(linked_skills: DataFrame) -> DataFrame:
    """Per link, its kept cells joined with ',' in byte order; a noisy cell is dropped whole.

    A cell is judged as one phrase, the way the published tables were built, so a cell holding a
    single noise phrase among real skills contributes nothing. ``collect_list`` skips the null of a
    dropped cell; links left without any cell get no row.
    """
    cells = F.array_sort(F.collect_list(kept_phrase(F.col("job_skills"))))
    return (
        linked_skills.groupBy("job_link")
        .agg(cells.alias("cells"))
        .filter(F.size("cells") > 0)
        .select("job_link", F.array_join("cells", ",").alias("skills_norm"))
    )


def posting_skill_lists_token(linked_skills: DataFrame) -> DataFrame:
    """Per link, all kept tokens joined with ','; cells in byte order of their normalised text,
    tokens in cell order; ``n_tokens`` counts them."""
    per_cell = linked_skills.select(
        "job_link",
        F.struct(normalise(F.col("job_skills")).alias("cell"), cell_tokens(F.col("job_skills")).alias("tokens")).alias("c"),
    ).filter(F.size("c.tokens") > 0)
    tokens = F.flatten(F.transform(F.array_sort(F.collect_list("c")), lambda x: x["tokens"]))
    return (
        per_cell.groupBy("job_link")
        .agg(tokens.alias("t"))
        .select("job_link", F.array_join("t", ",").alias("skills_norm"), F.size("t").cast("bigint").alias("n_tokens"))
    )


def noise_skill_flags(skills: DataFrame) -> DataFrame:
    """Every distinct normalised phrase of the skills feed with its occurrences and noise verdicts.

    ``noise_rule`` names the kind of noise by the full rule (null when kept); ``core_noise`` is the
    compact rule used for counting. Phrases are aggregated first, so the rules run once per distinct
    phrase, not once per occurrence.
    """
    phrases = (
        skills.filter(~is_na_text(F.col("job_skills")))
        .select(F.explode(F.transform(split_commas(F.col("job_skills")), normalise)).alias("skill"))
        .filter(F.col("skill") != "")
        .groupBy("skill")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    rule = noise_rule(F.col("skill"))
    return phrases.select(
        "skill",
        "occurrences",
        rule.isNotNull().alias("is_noise"),
        rule.alias("noise_rule"),
        core_noise(F.col("skill")).alias("core_noise"),
    )


def skill_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of every cleaned skill (partial aggregation absorbs hot skills)."""
    return tokens.groupBy("skill").agg(F.count(F.lit(1)).alias("skill_count"))


def skill_frequency(tokens: DataFrame, top_n: int = 5000) -> DataFrame:
    """The ``top_n`` most frequent skills, rank 1.. by count desc then skill (byte order)."""
    counts = skill_counts(tokens)
    return top_k(counts, top_n, [F.col("skill_count").desc(), F.col("skill").asc()], rank_col="rank")


def seed_theme_labels(tokens: DataFrame, seeds: SeedKeywords) -> DataFrame:
    """Every distinct cleaned skill with its count, seed theme and the deciding keyword."""
    counts = skill_counts(tokens)
    s = F.col("skill")
    return counts.select("skill", "skill_count", seed_theme(s, seeds).alias("theme"), seed_keyword(s, seeds).alias("matched_keyword"))
