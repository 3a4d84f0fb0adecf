"""Noise rules for skill phrases and job roles.

Scraped skill lists mix real skills with benefits, credentials, contract terms and fragments.
Two rule sets exist:

* ``core_noise`` - the compact rule the skill tokens, skill lists and all counts are built with;
* ``noise_rule`` - the full rule, which names the kind of noise (benefits, credentials, terms of work,
  personal traits, fragments), reported per distinct phrase by ``noise_skill_flags``.

All functions take a column that already holds the normalised phrase (see ``text.normalise``) and
use only Column methods, so they also work inside ``F.transform`` / ``F.filter`` lambdas.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Searched job roles that are scraping noise, compared lower-cased with single spaces.
NOISE_ROLES = [
    "river", "extra", "orderly", "olderly", "change person", "principle", "model", "page",
    "stand-in", "stand in", "buyer", "consultant education", "manager benefits",
    "nurse infection control", "nurse office", "nurse staff community health",
    "manager records analysis", "nurse school",
]

# Core rule: substrings that mark a phrase as noise.
CORE_NOISE_SUBSTRINGS = [
    "insurance", "clearance", "hourly wage", "degree", "diploma", "contract", "w2", "1099",
]
# Core rule: words that make a phrase starting with "paid " noise.
CORE_PAID_WORDS = [
    "leave", "time off", "holiday", "vacation", "volunteer", "benefit", "training", "travel",
    "housing", "cost",
]
# Core rule: whole phrases that are noise.
CORE_NOISE_PHRASES = ["401k", "laptop", "enthusiastic", "transfers"]

# Spelling fixes applied to kept skill tokens.
SKILL_REWRITES = {"problemsolving": "problem solving"}


def _any_contains(s: Column, words: list[str]) -> Column:
    return reduce(lambda acc, w: acc | s.contains(w), words[1:], s.contains(words[0]))


def core_noise(s: Column) -> Column:
    """Core noise rule on a normalised phrase; null input counts as noise."""
    rule = (
        (F.length(s) <= 2)
        | _any_contains(s, CORE_NOISE_SUBSTRINGS)
        | (s.contains("coverage") & ~s.contains("test coverage"))
        | (s.startswith("paid ") & _any_contains(s, CORE_PAID_WORDS))
        | s.isin(CORE_NOISE_PHRASES)
    )
    return F.coalesce(rule, F.lit(True))


def rewrite_skill(s: Column) -> Column:
    """Apply the spelling fixes of ``SKILL_REWRITES`` to a kept token."""
    out = s
    for wrong, right in SKILL_REWRITES.items():
        out = F.when(out == wrong, F.lit(right)).otherwise(out)
    return out


# Full rule: words that give away, wherever they stand in a phrase, that it names no skill.
NOISE_WORDS = {
    "benefits": (
        "401k benefit benefits bonus bonuses childcare dental holidays insurance perks pension pto reimbursement relocation "
        "retirement salary stipend vacation wellbeing"
    ),
    "credentials": "accredited alumni baccalaureate bachelor bachelors degree diploma doctorate ged graduates mba phd transcript",
    "terms": (
        "1099 background citizenship clearance contract fulltime hourly hybrid onsite overtime parttime permanent shifts sponsorship "
        "temporary visa w2 weekends"
    ),
    "people": "age disability ethnicity gender nationality religion veteran veterans",
}
# Words that carry no skill by themselves; a phrase of nothing else is a fragment of a sentence.
FILLER_WORDS = (
    "a ability an and any are as at be etc excellent experience for good in is knowledge must of on or other our preferred proven "
    "required requirements responsibilities skills strong the to we with work you your"
)
# An amount of time, such as a length of service or of a contract.
TIME_AMOUNT = r"\b\d+\s*\+?\s*(?:hour|day|week|month|year)s?\b"


def noise_rule(s: Column) -> Column:
    """What kind of noise the normalised phrase is, else null.

    Phrases that the core rule drops are noise here too; those that no kind of the full rule names
    are reported as ``core``.
    """
    words = F.filter(F.split(s, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    filler = F.array(*[F.lit(w) for w in FILLER_WORDS.split()])
    out = F.when(F.size(F.array_except(words, filler)) == 0, F.lit("fragment")).when(s.rlike(TIME_AMOUNT), F.lit("time"))
    for kind, listed in NOISE_WORDS.items():
        out = out.when(F.arrays_overlap(words, F.array(*[F.lit(w) for w in listed.split()])), F.lit(kind))
    return out.when(core_noise(s), F.lit("core"))


def full_noise(s: Column) -> Column:
    """True when the full rule marks the normalised phrase as noise."""
    return F.coalesce(noise_rule(s).isNotNull(), F.lit(True))
