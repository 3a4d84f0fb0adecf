"""DuckDB SQL that states, independently of the Spark code, what several jobs return.

Each constant is one query over the input tables registered as views under their names
(job_postings, job_skills, job_summaries, theme_keywords, geo_areas). The tests run the Spark job
and the SQL on the same folder and compare the rows. The SQL is written with plain joins,
self-joins and window functions, not with the array expressions the Spark code uses.
"""

from __future__ import annotations

from ..functions.noise import CORE_NOISE_PHRASES, CORE_NOISE_SUBSTRINGS, CORE_PAID_WORDS, NOISE_ROLES
from ..functions.text import NA_TEXTS

# Unicode white space for RE2: ASCII \s, vertical tab, NEL and the separator categories.
_WS = r"[\s\x{0B}\x{85}\pZ]"


def _q(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _is_na(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({_q(NA_TEXTS)}))"


def _utrim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _norm(x: str) -> str:
    return f"lower(trim(regexp_replace({x}, '{_WS}+', ' ', 'g')))"


def _core_noise(s: str) -> str:
    subs = " OR ".join(f"contains({s}, '{w}')" for w in CORE_NOISE_SUBSTRINGS)
    paid = " OR ".join(f"contains({s}, '{w}')" for w in CORE_PAID_WORDS)
    return (
        f"(length({s}) <= 2 OR {subs} OR (contains({s}, 'coverage') AND NOT contains({s}, 'test coverage'))"
        f" OR (starts_with({s}, 'paid ') AND ({paid})) OR {s} IN ({_q(CORE_NOISE_PHRASES)}))"
    )


def _kept(s: str) -> str:
    return f"({s} <> '' AND {s} <> 'nan' AND NOT {_core_noise(s)})"


def _filled(c: str) -> str:
    return f"CASE WHEN {_is_na(c)} THEN 'Unknown' ELSE {_utrim(c)} END"


_CLEAN_CTE = f"""clean AS (
    SELECT job_link,
           lower({_filled('job_title')}) AS job_title,
           {_filled('job_type')} AS job_type,
           {_filled('job_level')} AS job_level,
           {_filled('job_location')} AS job_location,
           {_utrim('search_position')} AS search_position,
           {_filled('search_city')} AS search_city,
           {_filled('search_country')} AS search_country,
           {_filled('company')} AS company,
           CASE WHEN regexp_full_match(first_seen, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?')
                THEN coalesce(try_strptime(first_seen, '%Y-%m-%d %H:%M:%S'), try_strptime(first_seen, '%Y-%m-%d'))
           END AS first_seen,
           last_processed_time
    FROM job_postings
    WHERE NOT {_is_na('job_link')} AND NOT {_is_na('search_position')}
      AND {_norm('search_position')} NOT IN ({_q(NOISE_ROLES)})
)"""

_SKILL_ROWS_CTE = """skill_rows AS (
    SELECT row_number() OVER () AS rid, job_link, job_skills
    FROM job_skills WHERE job_link IN (SELECT job_link FROM clean)
)"""

_TOKENS_CTE = f"""pieces AS (
    SELECT rid, job_link, unnest(string_split(job_skills, ',')) AS piece,
           generate_subscripts(string_split(job_skills, ','), 1) AS position
    FROM skill_rows WHERE NOT {_is_na('job_skills')}
),
tokens AS (
    SELECT rid, job_link, position,
           CASE WHEN p = 'problemsolving' THEN 'problem solving' ELSE p END AS skill
    FROM (SELECT rid, job_link, position, {_norm('piece')} AS p FROM pieces)
    WHERE {_kept('p')}
)"""

_SKILL_LISTS_CTE = f"""skill_lists AS (
    SELECT job_link, string_agg(cell, ',' ORDER BY cell) AS skills_norm
    FROM (SELECT job_link, {_norm('job_skills')} AS cell FROM skill_rows WHERE NOT {_is_na('job_skills')})
    WHERE {_kept('cell')}
    GROUP BY job_link
)"""

_MERGED_CTE = f"""merged AS (
    SELECT c.job_link, c.job_title, c.job_type, c.job_level, c.job_location, c.search_position,
           c.search_city, c.search_country, c.company, c.first_seen,
           coalesce(l.skills_norm, '') AS skills_norm,
           CASE WHEN {_is_na('s.job_summary')} THEN '' ELSE s.job_summary END AS job_summary
    FROM clean c
    LEFT JOIN skill_lists l ON l.job_link = c.job_link
    LEFT JOIN job_summaries s ON s.job_link = c.job_link
)"""

_BASE = f"WITH {_CLEAN_CTE},\n{_SKILL_ROWS_CTE},\n{_TOKENS_CTE},\n{_SKILL_LISTS_CTE},\n{_MERGED_CTE}"

CLEAN_POSTINGS_SQL = f"""{_BASE}
SELECT job_link, job_title, job_type, job_level, job_location, search_position, search_city,
       search_country, company, first_seen FROM clean"""

REJECTED_POSTINGS_SQL = f"""SELECT *, CASE WHEN {_is_na('job_link')} OR {_is_na('search_position')} THEN 'missing_key'
                  ELSE 'noise_role' END AS reject_reason
FROM job_postings
WHERE {_is_na('job_link')} OR {_is_na('search_position')} OR {_norm('search_position')} IN ({_q(NOISE_ROLES)})"""

POSTING_DUPLICATE_REPORT_SQL = """SELECT job_link, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM job_postings d WHERE d.job_link = p.job_link)) AS distinct_rows,
       min(last_processed_time) AS first_processed, max(last_processed_time) AS last_processed
FROM job_postings p GROUP BY job_link HAVING count(*) >= 2"""

ORPHAN_FEED_ROWS_SQL = f"""{_BASE}
SELECT 'job_skills' AS feed, job_link, count(*) AS rows FROM job_skills
WHERE job_link NOT IN (SELECT job_link FROM clean) GROUP BY job_link
UNION ALL
SELECT 'job_summaries' AS feed, job_link, count(*) AS rows FROM job_summaries
WHERE job_link NOT IN (SELECT job_link FROM clean) GROUP BY job_link"""

CLEAN_SKILL_TOKENS_SQL = f"""{_BASE}
SELECT job_link, position, skill FROM tokens"""

POSTING_SKILL_LISTS_SQL = f"""{_BASE}
SELECT job_link, skills_norm FROM skill_lists"""

POSTING_SKILL_LISTS_TOKEN_SQL = f"""{_BASE},
cells AS (SELECT rid, {_norm('job_skills')} AS cell FROM skill_rows)
SELECT t.job_link, string_agg(t.skill, ',' ORDER BY c.cell, t.rid, t.position) AS skills_norm, count(*) AS n_tokens
FROM tokens t JOIN cells c ON c.rid = t.rid
GROUP BY t.job_link"""

MERGED_POSTINGS_SQL = f"""{_BASE}
SELECT * FROM merged"""

POSTING_FEATURES_SQL = f"""{_BASE}
SELECT *, length(job_title) AS job_title_len,
       CASE WHEN skills_norm = '' THEN 0 ELSE
         len(list_filter(list_transform(string_split(skills_norm, ','), lambda x: {_norm('x')}), lambda x: {_kept('x')}))
       END AS n_skills,
       job_title || chr(10) || job_summary || chr(10) || 'skills: ' || skills_norm AS combined_text
FROM merged"""

SKILL_FREQUENCY_CLEAN_SQL = f"""{_BASE}
SELECT * FROM (
  SELECT skill, count(*) AS skill_count, row_number() OVER (ORDER BY count(*) DESC, skill) AS rank
  FROM tokens GROUP BY skill
) WHERE rank <= 5000"""

SEED_THEME_LABELS_SQL = f"""{_BASE},
counts AS (SELECT skill, count(*) AS skill_count FROM tokens GROUP BY skill),
hits AS (
  SELECT c.skill, k.theme, k.keyword,
         row_number() OVER (PARTITION BY c.skill ORDER BY k.theme_order, k.keyword_order) AS r
  FROM counts c JOIN theme_keywords k ON contains(c.skill, k.keyword)
)
SELECT c.skill, c.skill_count, coalesce(h.theme, 'Domain / Other') AS theme, h.keyword AS matched_keyword
FROM counts c LEFT JOIN hits h ON h.skill = c.skill AND h.r = 1"""

TOPIC_AGGREGATE_SQL = f"""{_BASE}
SELECT search_position AS job_role, count(*) AS volume,
       count(*) FILTER (WHERE job_type = 'Remote') AS remote_count,
       count(*) FILTER (WHERE job_type = 'Hybrid') AS hybrid_count,
       count(*) FILTER (WHERE job_level = 'Mid senior') AS senior_count,
       count(DISTINCT search_city) AS city_count, count(DISTINCT company) AS company_count,
       count(DISTINCT search_country) AS country_count, max(first_seen) AS last_seen
FROM clean GROUP BY search_position"""

ROLE_TREND_30D_SQL = f"""{_BASE},
anchor AS (SELECT max(first_seen) AS a FROM clean),
w AS (
  SELECT search_position AS job_role,
         count(*) FILTER (WHERE first_seen >= a - INTERVAL 30 DAY) AS c1,
         count(*) FILTER (WHERE first_seen >= a - INTERVAL 60 DAY AND first_seen < a - INTERVAL 30 DAY) AS c0
  FROM clean, anchor GROUP BY search_position
)
SELECT job_role, c1, c0, CASE WHEN c1 > 0 AND c0 > 0 THEN (c1 - c0)::DOUBLE ELSE 0.0 END AS trend_30d FROM w"""


def score_topics_sql(min_volume: int = 2000) -> str:
    return f"""{_BASE},
anchor AS (SELECT max(first_seen) AS a FROM clean),
agg AS (
  SELECT search_position AS job_role, count(*) AS volume,
         count(*) FILTER (WHERE job_type = 'Remote') AS remote_count,
         count(*) FILTER (WHERE job_type = 'Hybrid') AS hybrid_count,
         count(*) FILTER (WHERE job_level = 'Mid senior') AS senior_count,
         count(DISTINCT search_city) AS city_count, count(DISTINCT company) AS company_count,
         count(DISTINCT search_country) AS country_count, max(first_seen) AS last_seen,
         count(*) FILTER (WHERE first_seen >= a - INTERVAL 30 DAY) AS c1,
         count(*) FILTER (WHERE first_seen >= a - INTERVAL 60 DAY AND first_seen < a - INTERVAL 30 DAY) AS c0
  FROM clean, anchor GROUP BY search_position HAVING count(*) >= {min_volume}
),
r AS (
  SELECT *, remote_count / volume AS remote_rate, hybrid_count / volume AS hybrid_rate,
         senior_count / volume AS senior_rate, ln(1 + volume) AS log_volume,
         CASE WHEN c1 > 0 AND c0 > 0 THEN (c1 - c0)::DOUBLE ELSE 0.0 END AS trend_30d
  FROM agg
),
s AS (SELECT *, 0.40 * remote_rate + 0.35 * senior_rate + 0.25 * hybrid_rate AS salary_proxy FROM r),
b AS (
  SELECT *, min(log_volume) OVER () AS lv0, max(log_volume) OVER () AS lv1,
         min(salary_proxy) OVER () AS sp0, max(salary_proxy) OVER () AS sp1,
         min(city_count) OVER () AS cc0, max(city_count) OVER () AS cc1,
         min(company_count) OVER () AS co0, max(company_count) OVER () AS co1
  FROM s
),
m AS (
  SELECT *,
    CASE WHEN lv1 = lv0 THEN 0.0 ELSE (log_volume - lv0) / (lv1 - lv0) * 100 END AS volume_score,
    CASE WHEN sp1 = sp0 THEN 0.0 ELSE (salary_proxy - sp0) / (sp1 - sp0) * 100 END AS salary_score,
    0.5 * CASE WHEN cc1 = cc0 THEN 0.0 ELSE (city_count - cc0) / (cc1 - cc0) * 100 END
    + 0.5 * CASE WHEN co1 = co0 THEN 0.0 ELSE (company_count - co0) / (co1 - co0) * 100 END AS breadth_score
  FROM b
),
f AS (SELECT *, round_even(0.40 * volume_score + 0.35 * salary_score + 0.25 * breadth_score, 1) AS course_opportunity_score FROM m)
SELECT row_number() OVER (ORDER BY course_opportunity_score DESC, job_role) AS rank, job_role, volume,
       remote_count, hybrid_count, senior_count, city_count, company_count, country_count, last_seen,
       remote_rate, hybrid_rate, senior_rate, salary_proxy, log_volume, volume_score, salary_score,
       breadth_score, course_opportunity_score,
       CASE WHEN course_opportunity_score >= 60 THEN 'High Opportunity'
            WHEN course_opportunity_score >= 40 THEN 'Emerging' ELSE 'Saturated' END AS opportunity_label,
       trend_30d
FROM f"""


SCORE_TOPICS_SQL = score_topics_sql()

WEEKLY_ROLE_COUNTS_SQL = f"""{_BASE}
SELECT job_role, week_start, postings, row_number() OVER (PARTITION BY job_role ORDER BY week_start) - 1 AS week_index
FROM (SELECT search_position AS job_role, date_trunc('week', first_seen)::DATE AS week_start, count(*) AS postings
      FROM clean WHERE first_seen IS NOT NULL GROUP BY 1, 2)"""


def _forecast(n: int) -> str:
    return f"list_sum(list_transform(range(1, {n + 1}), lambda k: greatest(0, a + b * (x_last + k))))"


_FIT = f"""{WEEKLY_ROLE_COUNTS_SQL.replace(_BASE, _BASE + ', weekly AS (', 1)})
, cen AS (
  SELECT job_role, postings, week_index, avg(week_index) OVER w AS xm, avg(postings) OVER w AS ym
  FROM weekly WINDOW w AS (PARTITION BY job_role)
), sums AS (
  SELECT job_role, sum(postings) AS n_rows, count(*) AS n_weeks, max(week_index) AS x_last,
         sum((week_index - xm) * (postings - ym)) / nullif(sum((week_index - xm) * (week_index - xm)), 0) AS b,
         any_value(xm) AS xm, any_value(ym) AS ym
  FROM cen GROUP BY job_role
), fit AS (
  SELECT s.job_role, s.n_rows, s.n_weeks, s.x_last, s.b, s.ym - s.b * s.xm AS a,
         sum((c.postings - (s.b * c.week_index + s.ym - s.b * s.xm)) ^ 2) AS ss_res,
         sum((c.postings - s.ym) ^ 2) AS ss_tot
  FROM sums s JOIN cen c USING (job_role)
  GROUP BY ALL
), g AS (
  SELECT *, n_rows >= 12 AND n_weeks >= 4 AND b IS NOT NULL AS ok,
         CASE WHEN ss_tot > 0 THEN least(1.0, greatest(0.0, 1 - ss_res / ss_tot)) ELSE 0.0 END AS r2
  FROM fit
)"""

ROLE_TREND_FORECAST_SQL = f"""{_FIT}
SELECT job_role,
       CASE WHEN ok THEN round_even(b, 3) END AS trend_slope,
       CASE WHEN ok THEN round_even(r2, 3) END AS trend_r2,
       CASE WHEN ok THEN round_even({_forecast(8)}, 1) END AS forecast_8w,
       CASE WHEN NOT ok THEN 'Insufficient data'
            WHEN b > 1 AND r2 >= 0.30 THEN 'Growing'
            WHEN b < -1 AND r2 >= 0.30 THEN 'Declining' ELSE 'Stable' END AS trend_label
FROM g"""

TREND_HORIZONS_SQL = f"""{_FIT}
SELECT job_role,
       CASE WHEN ok THEN round_even({_forecast(4)}, 1) END AS forecast_4w,
       CASE WHEN ok THEN round_even({_forecast(8)}, 1) END AS forecast_8w,
       CASE WHEN ok THEN round_even({_forecast(12)}, 1) END AS forecast_12w
FROM g"""

_PAIRS_OVER = """pair_counts AS (
  SELECT x.skill AS skill_a, y.skill AS skill_b, count(*) AS cooccur_count
  FROM capped x JOIN capped y ON x.rid = y.rid AND x.skill < y.skill
  GROUP BY 1, 2
)
SELECT skill_a, skill_b, cooccur_count FROM pair_counts
ORDER BY cooccur_count DESC, skill_a, skill_b LIMIT {top}"""

SKILL_BUNDLE_PAIRS_SQL = f"""{_BASE},
dist AS (SELECT DISTINCT rid, skill FROM tokens),
capped AS (SELECT rid, skill FROM (SELECT rid, skill, row_number() OVER (PARTITION BY rid ORDER BY skill) AS k FROM dist) WHERE k <= 30),
{_PAIRS_OVER.format(top=250)}"""

SKILL_COOCCURRENCE_SQL = f"""{_BASE},
mrows AS (SELECT row_number() OVER () AS rid, skills_norm FROM merged),
mp AS (SELECT rid, trim(unnest(string_split(skills_norm, ','))) AS skill FROM mrows),
dist AS (SELECT DISTINCT rid, skill FROM mp WHERE skill IS NOT NULL AND skill <> '' AND skill <> 'nan'),
capped AS (SELECT rid, skill FROM (SELECT rid, skill, row_number() OVER (PARTITION BY rid ORDER BY skill) AS k FROM dist) WHERE k <= 40),
{_PAIRS_OVER.format(top=100)}"""


def _report(select: str) -> str:
    return f"{_BASE}\n{select}"


FILTERED_POSTING_COUNT_SQL = _report("SELECT count(*) AS postings FROM merged")
OVERVIEW_METRICS_SQL = _report(
    "SELECT count(*) AS total, count(DISTINCT company) AS companies, count(DISTINCT search_city) AS locations FROM merged"
)
TOP_JOB_TITLES_SQL = _report(
    "SELECT job_title, count(*) AS listings FROM merged GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)
POSTINGS_BY_WEEKDAY_SQL = _report(
    """SELECT d.day_order, d.day_of_week, coalesce(c.n, 0) AS postings
FROM (VALUES (1, 'Sunday'), (2, 'Monday'), (3, 'Tuesday'), (4, 'Wednesday'), (5, 'Thursday'), (6, 'Friday'), (7, 'Saturday'))
     d(day_order, day_of_week)
LEFT JOIN (SELECT dayname(first_seen) AS day_of_week, count(*) AS n FROM merged WHERE first_seen IS NOT NULL GROUP BY 1) c
  ON c.day_of_week = d.day_of_week"""
)
POSTINGS_BY_LEVEL_SQL = _report("SELECT job_level, count(*) AS postings FROM merged GROUP BY 1")
TOP_SEARCH_CITIES_SQL = _report(
    "SELECT search_city, count(*) AS postings FROM merged GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)
DAY_OF_MONTH_HISTOGRAM_SQL = _report(
    "SELECT dayofmonth(first_seen) AS day, count(*) AS postings FROM merged WHERE first_seen IS NOT NULL GROUP BY 1"
)
TOP_SEARCH_POSITIONS_SQL = _report(
    "SELECT search_position, count(*) AS postings FROM merged GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20"
)
TOP_COMPANIES_SQL = _report(
    "SELECT company, count(*) AS job_postings FROM merged GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)
FILTER_COMPANIES_SQL = _report(
    "SELECT company, row_number() OVER (ORDER BY count(*) DESC, company) AS rank FROM merged GROUP BY 1 ORDER BY rank LIMIT 50"
)
FILTER_COUNTRIES_SQL = _report(
    """SELECT search_country, row_number() OVER (ORDER BY count(*) DESC, search_country) AS rank
FROM merged WHERE search_country IS NOT NULL GROUP BY 1 ORDER BY rank LIMIT 50"""
)
FILTER_DATE_RANGE_SQL = _report(
    """SELECT coalesce(min(first_seen)::DATE, DATE '2024-01-01') AS min_date,
       coalesce(max(first_seen)::DATE, current_date) AS max_date FROM merged"""
)
KNOWN_COUNTRIES_SQL = _report(
    "SELECT DISTINCT search_country FROM merged WHERE search_country IS NOT NULL AND search_country <> 'Unknown' ORDER BY 1"
)
SKILL_FREQUENCY_RAW_SQL = _report(
    """SELECT skill, count(*) AS count FROM (SELECT trim(unnest(string_split(skills_norm, ','))) AS skill FROM merged)
WHERE skill <> '' AND lower(skill) <> 'nan' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 25"""
)
TOP_MAPPED_SKILLS_SQL = _report(
    "SELECT skill, count(*) AS skill_count FROM tokens GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 50"
)


def _clean_token(t: str) -> str:
    c = f"trim(regexp_replace({t}, '{_WS}+', ' ', 'g'))"
    return f"CASE WHEN lower({c}) IN ('', 'nan', 'none') THEN '' ELSE {c} END"


def _kind(x: str, kind: str) -> str:
    return f"{x} IN (SELECT area_name FROM geo_areas WHERE area_kind = '{kind}')"


_PARSED_CTE = f"""countries AS (SELECT DISTINCT search_country AS c FROM clean),
toks AS (
  SELECT job_link, job_location,
         list_filter(list_transform(string_split(coalesce(job_location, ''), ','), lambda t: {_clean_token('t')}),
                     lambda t: t <> '') AS tk
  FROM clean
),
popped AS (
  SELECT job_link, job_location, tk, len(tk) > 0 AND tk[len(tk)] IN (SELECT c FROM countries) AS pop FROM toks
),
rest AS (
  SELECT job_link, job_location,
         CASE WHEN pop THEN tk[1:len(tk) - 1] ELSE tk END AS r,
         CASE WHEN pop THEN tk[len(tk)] ELSE '' END AS c0
  FROM popped
),
parts AS (SELECT job_link, job_location, r, c0, len(r) AS n, r[1] AS first, r[len(r)] AS tail FROM rest),
parsed AS (
  SELECT job_link, job_location,
    CASE WHEN n = 0 THEN '' WHEN n = 1 THEN CASE WHEN {_kind('first', 'us_state')} THEN '' ELSE first END ELSE first END AS city,
    CASE WHEN n = 0 THEN '' WHEN n = 1 THEN CASE WHEN {_kind('first', 'us_state')} THEN first ELSE '' END
         WHEN {_kind('upper(tail)', 'us_state_code')} THEN upper(tail) ELSE tail END AS state,
    CASE WHEN c0 <> '' THEN c0
         WHEN n = 0 THEN ''
         WHEN n = 1 THEN CASE WHEN {_kind('first', 'us_state')} THEN 'United States'
                              WHEN {_kind('first', 'ca_province')} THEN 'Canada'
                              WHEN {_kind('first', 'au_state')} THEN 'Australia'
                              WHEN {_kind('first', 'uk_nation')} THEN 'United Kingdom' ELSE '' END
         WHEN {_kind('upper(tail)', 'us_state_code')} THEN 'United States'
         WHEN {_kind('tail', 'us_state')} THEN 'United States'
         WHEN {_kind('tail', 'ca_province')} THEN 'Canada'
         WHEN {_kind('tail', 'au_state')} THEN 'Australia'
         WHEN {_kind('tail', 'uk_nation')} THEN 'United Kingdom' ELSE '' END AS country
  FROM parts
)"""

PARSE_JOB_LOCATIONS_SQL = f"""{_BASE},
{_PARSED_CTE}
SELECT job_link, job_location, city, state, country FROM parsed"""

LOCATION_TOPLISTS_SQL = f"""{_BASE},
{_PARSED_CTE},
cities AS (SELECT search_city AS name, count(*) AS volume FROM clean GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 25),
ctry AS (SELECT search_country AS name, count(*) AS volume FROM clean GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 25),
states AS (SELECT state AS name, count(*) AS volume FROM parsed WHERE state <> '' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 25)
SELECT 'city' AS location_type, name, volume FROM cities WHERE name NOT IN ('', 'Unknown')
UNION ALL SELECT 'country', name, volume FROM ctry WHERE name NOT IN ('', 'Unknown')
UNION ALL SELECT 'state', name, volume FROM states"""


def _profile_row(col: str, is_text: bool, is_date: bool) -> str:
    v = f"CAST({col} AS VARCHAR)"
    blank = f"({v} IS NOT NULL AND {_utrim(v)} = '')"
    na = f"({v} IS NOT NULL AND {v} IN ({_q([t for t in NA_TEXTS if t])}))"
    valid = (
        f"regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') AND "
        f"coalesce(try_strptime({v}, '%Y-%m-%d %H:%M:%S'), try_strptime({v}, '%Y-%m-%d')) IS NOT NULL"
    )
    unparsed = f"count(*) FILTER (WHERE {v} IS NOT NULL AND NOT {_is_na(v)} AND NOT {blank} AND NOT ({valid}))" if is_date else "0"
    return (
        f"SELECT '{col}' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE {col} IS NULL) AS null_count, "
        f"{'count(*) FILTER (WHERE ' + na + ')' if is_text else '0'} AS na_text_count, "
        f"{'count(*) FILTER (WHERE ' + blank + ')' if is_text else '0'} AS blank_count, "
        f"{unparsed} AS unparsed_count, count(DISTINCT {col}) AS distinct_count FROM job_postings"
    )


_RAW = ["job_link", "last_processed_time", "job_title", "company", "job_location", "first_seen", "search_city",
        "search_country", "search_position", "job_level", "job_type"]
POSTING_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_row(c, c != "last_processed_time", c == "first_seen") for c in _RAW
)


def _seeded_ranks(top_n: int) -> str:
    return f"""{_BASE},
ranks AS (
  SELECT skill, count(*) AS skill_count, row_number() OVER (ORDER BY count(*) DESC, skill) AS rank
  FROM tokens GROUP BY skill
),
hits AS (
  SELECT r.skill, k.theme, row_number() OVER (PARTITION BY r.skill ORDER BY k.theme_order, k.keyword_order) AS h
  FROM ranks r JOIN theme_keywords k ON contains(r.skill, k.keyword)
  WHERE r.rank <= {top_n}
),
seeded AS (
  SELECT r.skill, r.skill_count, h.theme FROM ranks r JOIN hits h ON h.skill = r.skill AND h.h = 1
  WHERE r.rank <= {top_n}
)"""


SKILL_THEME_TRAINING_SET_SQL = f"""{_seeded_ranks(8000)}
SELECT skill, skill_count, theme AS seed_theme FROM seeded"""

SKILL_THEME_RULE_ROWS_SQL = f"""{_seeded_ranks(5000)}
SELECT skill, skill_count, theme AS rule_theme, theme AS ml_theme, 1.0 AS ml_confidence FROM seeded"""


def _ranked(min_volume: int) -> str:
    return f"ranked AS ({score_topics_sql(min_volume)})"


def ranking_totals_sql(min_volume: int = 2000) -> str:
    return f"""WITH {_ranked(min_volume)}
SELECT coalesce(sum(volume), 0) AS total_jobs, count(*) AS total_topics,
       count(*) FILTER (WHERE opportunity_label = 'High Opportunity') AS high_opp,
       count(*) FILTER (WHERE opportunity_label = 'Emerging') AS emerging,
       count(*) FILTER (WHERE opportunity_label = 'Saturated') AS saturated
FROM ranked"""


def top_topics_by_score_sql(min_volume: int = 2000, n: int = 50) -> str:
    return f"""WITH {_ranked(min_volume)}
SELECT job_role, course_opportunity_score, opportunity_label FROM ranked
ORDER BY course_opportunity_score DESC, job_role LIMIT {n}"""


def volume_vs_salary_sql(min_volume: int = 2000) -> str:
    return f"""WITH {_ranked(min_volume)}
SELECT job_role, volume, salary_proxy, breadth_score, opportunity_label FROM ranked
ORDER BY volume DESC, job_role LIMIT 100"""


def trend_leaders_sql(min_volume: int = 2000, n: int = 50) -> str:
    return f"""WITH {_ranked(min_volume)}
SELECT job_role, trend_30d FROM ranked ORDER BY trend_30d DESC, job_role LIMIT {n}"""


def label_rollup_sql(min_volume: int = 2000) -> str:
    return f"""WITH {_ranked(min_volume)}
SELECT opportunity_label, count(*) AS n_topics, round(avg(course_opportunity_score), 1) AS avg_score,
       sum(volume) AS total_postings
FROM ranked GROUP BY opportunity_label"""


def topic_breakdown_sql(dimension: str, min_volume: int = 2000) -> str:
    return f"""{_BASE}, {_ranked(min_volume)}
SELECT search_position AS job_role, {dimension}, count(*) AS volume FROM clean
WHERE search_position IN (SELECT job_role FROM ranked) GROUP BY 1, 2"""


def first_links_per_role_sql(min_volume: int = 2000, max_links: int = 2000) -> str:
    return f"""{_BASE}, {_ranked(min_volume)}
SELECT job_role, job_link FROM (
  SELECT search_position AS job_role, job_link,
         row_number() OVER (PARTITION BY search_position ORDER BY job_link) AS slot
  FROM clean WHERE search_position IN (SELECT job_role FROM ranked)
) WHERE slot <= {max_links}"""


_RANKING_COLUMNS = "rank, job_role, course_opportunity_score, opportunity_label, volume, salary_proxy, breadth_score, trend_30d"


def job_explorer_sql(min_volume: int = 2000, search: str = "", label: str = "All") -> str:
    cond = ["TRUE"]
    if search:
        cond.append(f"lower(job_role) LIKE '%{search.lower()}%'")
    if label != "All":
        cond.append(f"opportunity_label = '{label}'")
    return f"""WITH {_ranked(min_volume)}
SELECT {_RANKING_COLUMNS} FROM ranked WHERE {' AND '.join(cond)} ORDER BY rank LIMIT 200"""


def filtered_topic_rankings_sql(min_volume: int = 2000, label: str = "All", country: str = "All", top_n: int = 50) -> str:
    cond = ["TRUE"]
    if label != "All":
        cond.append(f"opportunity_label = '{label}'")
    if country != "All":
        cond.append(f"job_role IN (SELECT search_position FROM merged WHERE search_country = '{country}')")
    return f"""{_BASE}, {_ranked(min_volume)}
SELECT {_RANKING_COLUMNS} FROM ranked WHERE {' AND '.join(cond)} ORDER BY rank LIMIT {top_n}"""


def topic_theme_mix_rules_sql(min_volume: int = 2000, max_links: int = 2000) -> str:
    return f"""{_BASE}, {_ranked(min_volume)},
firsts AS (
  SELECT job_role, job_link FROM (
    SELECT search_position AS job_role, job_link,
           row_number() OVER (PARTITION BY search_position ORDER BY job_link) AS slot
    FROM clean WHERE search_position IN (SELECT job_role FROM ranked)
  ) WHERE slot <= {max_links}
),
owner AS (SELECT job_link, max(job_role) AS job_role FROM firsts GROUP BY job_link),
seed AS (
  SELECT skill, theme FROM (
    SELECT d.skill, k.theme, row_number() OVER (PARTITION BY d.skill ORDER BY k.theme_order, k.keyword_order) AS h
    FROM (SELECT DISTINCT skill FROM tokens) d JOIN theme_keywords k ON contains(d.skill, k.keyword)
  ) WHERE h = 1
),
mentions AS (
  SELECT o.job_role, coalesce(s.theme, 'Domain / Other') AS skill_theme
  FROM tokens t JOIN owner o ON o.job_link = t.job_link LEFT JOIN seed s ON s.skill = t.skill
  UNION ALL
  SELECT o.job_role, 'Domain / Other' FROM skill_rows r JOIN owner o ON o.job_link = r.job_link
  WHERE {_is_na('r.job_skills')}
),
counts AS (SELECT job_role, skill_theme, count(*) AS skill_mentions FROM mentions GROUP BY 1, 2)
SELECT job_role, skill_theme, skill_mentions,
       round_even(skill_mentions / sum(skill_mentions) OVER (PARTITION BY job_role), 4) AS share
FROM counts"""


def all_reference_sql() -> dict[str, str]:
    """Query name -> SQL, for every job whose result the SQL above states."""
    return {
        "clean_postings": CLEAN_POSTINGS_SQL,
        "rejected_postings": REJECTED_POSTINGS_SQL,
        "posting_duplicate_report": POSTING_DUPLICATE_REPORT_SQL,
        "orphan_feed_rows": ORPHAN_FEED_ROWS_SQL,
        "clean_skill_tokens": CLEAN_SKILL_TOKENS_SQL,
        "posting_skill_lists": POSTING_SKILL_LISTS_SQL,
        "posting_skill_lists_token": POSTING_SKILL_LISTS_TOKEN_SQL,
        "merged_postings": MERGED_POSTINGS_SQL,
        "posting_features": POSTING_FEATURES_SQL,
        "skill_frequency_clean": SKILL_FREQUENCY_CLEAN_SQL,
        "seed_theme_labels": SEED_THEME_LABELS_SQL,
        "topic_aggregate": TOPIC_AGGREGATE_SQL,
        "role_trend_30d": ROLE_TREND_30D_SQL,
        "score_topics": SCORE_TOPICS_SQL,
        "weekly_role_counts": WEEKLY_ROLE_COUNTS_SQL,
        "role_trend_forecast": ROLE_TREND_FORECAST_SQL,
        "trend_horizons": TREND_HORIZONS_SQL,
        "skill_bundle_pairs": SKILL_BUNDLE_PAIRS_SQL,
        "skill_cooccurrence": SKILL_COOCCURRENCE_SQL,
        "filtered_posting_count": FILTERED_POSTING_COUNT_SQL,
        "overview_metrics": OVERVIEW_METRICS_SQL,
        "top_job_titles": TOP_JOB_TITLES_SQL,
        "postings_by_weekday": POSTINGS_BY_WEEKDAY_SQL,
        "postings_by_level": POSTINGS_BY_LEVEL_SQL,
        "top_search_cities": TOP_SEARCH_CITIES_SQL,
        "day_of_month_histogram": DAY_OF_MONTH_HISTOGRAM_SQL,
        "top_search_positions": TOP_SEARCH_POSITIONS_SQL,
        "top_companies": TOP_COMPANIES_SQL,
        "filter_companies": FILTER_COMPANIES_SQL,
        "filter_countries": FILTER_COUNTRIES_SQL,
        "filter_date_range": FILTER_DATE_RANGE_SQL,
        "known_countries": KNOWN_COUNTRIES_SQL,
        "skill_frequency_raw": SKILL_FREQUENCY_RAW_SQL,
        "top_mapped_skills": TOP_MAPPED_SKILLS_SQL,
        "parse_job_locations": PARSE_JOB_LOCATIONS_SQL,
        "location_toplists": LOCATION_TOPLISTS_SQL,
        "posting_quality_profile": POSTING_QUALITY_PROFILE_SQL,
        "skill_theme_training_set": SKILL_THEME_TRAINING_SET_SQL,
        "skill_theme_rule_rows": SKILL_THEME_RULE_ROWS_SQL,
        "ranking_totals": ranking_totals_sql(),
        "top_topics_by_score": top_topics_by_score_sql(),
        "volume_vs_salary": volume_vs_salary_sql(),
        "trend_leaders": trend_leaders_sql(),
        "label_rollup": label_rollup_sql(),
        "topic_country_volume": topic_breakdown_sql("search_country"),
        "topic_type_volume": topic_breakdown_sql("job_type"),
        "topic_level_volume": topic_breakdown_sql("job_level"),
        "job_explorer": job_explorer_sql(),
        "filtered_topic_rankings": filtered_topic_rankings_sql(),
        "topic_theme_mix_rules": topic_theme_mix_rules_sql(),
    }
