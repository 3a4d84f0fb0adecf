"""Seed-keyword theme labels.

A skill gets the theme of the first seed keyword (by theme order, then keyword order) that is a
plain substring of the normalised skill; no match gives ``OTHER_THEME``. The keyword table is a
fixed lookup (tens of rows), so it becomes one ``CASE WHEN`` chain evaluated inside whole-stage
codegen instead of a join per keyword.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lookup import collect_bounded

# Label of a skill that no seed keyword matches.
OTHER_THEME = "Domain / Other"


@dataclass(frozen=True)
class SeedKeywords:
    """Ordered (keyword, theme) pairs and the ordered list of themes."""

    pairs: tuple[tuple[str, str], ...]
    themes: tuple[str, ...]

    @classmethod
    def from_table(cls, theme_keywords: DataFrame) -> "SeedKeywords":
        rows = collect_bounded(
            theme_keywords.select("keyword", "theme", "theme_order", "keyword_order"),
            what="theme_keywords",
        )
        rows = sorted(rows, key=lambda r: (r.theme_order, r.keyword_order, r.keyword))
        themes: list[str] = []
        for r in sorted(rows, key=lambda r: (r.theme_order, r.theme)):
            if r.theme not in themes:
                themes.append(r.theme)
        return cls(tuple((r.keyword, r.theme) for r in rows), tuple(themes))

    def fingerprint_text(self) -> str:
        return "|".join(f"{k}={t}" for k, t in self.pairs)


def seed_theme(s: Column, seeds: SeedKeywords) -> Column:
    """Theme of the first keyword contained in the normalised skill, else ``OTHER_THEME``."""
    out: Column = F.lit(OTHER_THEME)
    for kw, theme in reversed(seeds.pairs):
        out = F.when(s.contains(kw), F.lit(theme)).otherwise(out)
    return out


def seed_keyword(s: Column, seeds: SeedKeywords) -> Column:
    """The keyword that decides ``seed_theme``, null when none matches."""
    out: Column = F.lit(None).cast("string")
    for kw, _ in reversed(seeds.pairs):
        out = F.when(s.contains(kw), F.lit(kw)).otherwise(out)
    return out
