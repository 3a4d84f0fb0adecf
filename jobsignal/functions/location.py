"""Free-form posting locations read into city, state and country.

Region names come from the ``geo_areas`` lookup (a fixed table of about 130 names), so their
membership tests become literal ``IN`` lists. Whether the last token is a country depends on the
countries seen in the data; callers supply that as a boolean column (see
``operators.locations``), obtained by an equi-join rather than a collected set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lookup import collect_bounded
from .text import collapse_spaces

# Region kinds of the geo_areas lookup and the country each kind implies.
KIND_COUNTRY = {
    "us_state": "United States",
    "ca_province": "Canada",
    "au_state": "Australia",
    "uk_nation": "United Kingdom",
}
US_STATE_CODE_KIND = "us_state_code"
# Tokens that carry no location.
EMPTY_TOKENS = ["", "nan", "none"]


@dataclass(frozen=True)
class GeoAreas:
    """Region names per kind, case-sensitive."""

    names: dict[str, tuple[str, ...]]

    @classmethod
    def from_table(cls, geo_areas: DataFrame) -> "GeoAreas":
        rows = collect_bounded(geo_areas.select("area_name", "area_kind"), what="geo_areas")
        names: dict[str, list[str]] = {}
        for r in rows:
            names.setdefault(r.area_kind, []).append(r.area_name)
        return cls({k: tuple(sorted(v)) for k, v in names.items()})

    def kind(self, kind: str) -> list[str]:
        return list(self.names.get(kind, ()))


def clean_token(t: Column) -> Column:
    """Trim and collapse spaces; empty, 'nan' and 'none' (any case) become ''."""
    c = collapse_spaces(t)
    return F.when(F.lower(c).isin(EMPTY_TOKENS), F.lit("")).otherwise(c)


def location_tokens(loc: Column) -> Column:
    """Non-empty cleaned tokens of a comma-separated location."""
    toks = F.transform(F.split(F.coalesce(loc, F.lit("")), ",", -1), clean_token)
    return F.filter(toks, lambda x: x != "")


def _infer_country(t: Column, areas: GeoAreas, kinds: list[str]) -> Column:
    out: Column = F.lit("")
    for kind in reversed(kinds):
        out = F.when(t.isin(areas.kind(kind)), F.lit(KIND_COUNTRY[kind])).otherwise(out)
    return out


def parse_location(tokens: Column, last_is_country: Column, areas: GeoAreas) -> Column:
    """Struct (city, state, country) from location tokens.

    ``last_is_country`` tells whether the last token is a known country; it is popped as the
    country. With one token left a US state name is the state, any other token the city; with
    two or more the first is the city and the last the state, a US state code upper-cased. An empty
    country is inferred from the region lists.
    """
    n_all = F.size(tokens)
    popped = F.coalesce(last_is_country, F.lit(False)) & (n_all > 0)
    rest = F.when(popped, F.slice(tokens, 1, n_all - 1)).otherwise(tokens)
    country0 = F.when(popped, F.element_at(tokens, -1)).otherwise(F.lit(""))
    n = F.size(rest)
    first = F.get(rest, 0)
    tail = F.get(rest, n - 1)
    us_states = areas.kind("us_state")
    us_codes = areas.kind(US_STATE_CODE_KIND)

    def or_country(c: Column) -> Column:
        return F.when(country0 == "", c).otherwise(country0)

    one_is_state = first.isin(us_states)
    city = F.when(n == 0, F.lit("")).when(n == 1, F.when(one_is_state, F.lit("")).otherwise(first)).otherwise(first)
    tail_code = F.upper(tail).isin(us_codes)
    state = (
        F.when(n == 0, F.lit(""))
        .when(n == 1, F.when(one_is_state, first).otherwise(F.lit("")))
        .otherwise(F.when(tail_code, F.upper(tail)).otherwise(tail))
    )
    country = (
        F.when(n == 0, country0)
        .when(
            n == 1,
            F.when(one_is_state, or_country(F.lit("United States"))).otherwise(
                or_country(_infer_country(first, areas, ["ca_province", "au_state", "uk_nation"]))
            ),
        )
        .otherwise(
            F.when(tail_code, or_country(F.lit("United States"))).otherwise(
                or_country(_infer_country(tail, areas, ["us_state", "ca_province", "au_state", "uk_nation"]))
            )
        )
    )
    return F.struct(city.alias("city"), state.alias("state"), country.alias("country"))
