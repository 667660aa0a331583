"""DuckDB SQL defining the expected results of the job posting queries."""

from collections.abc import Mapping, Sequence

from tablewright.operators.tagging import Phrase
from tablewright.plans import sql
from tablewright.plans.postings.cleaning import COMPANY_ATTRIBUTES
from tablewright.plans.postings.rules import (
    BENEFITS,
    JOB_TYPES,
    EXPERIENCE_LEVELS,
    SKILLS,
)
from tablewright.sources.tables import POSTINGS

_COLUMNS = [
    *(name for name in POSTINGS.columns if name != "job_description"),
    *("skills", "experience_level", "job_type", "benefits", "salary_unit", "currency"),
]
_TYPES = {
    **dict.fromkeys(_COLUMNS, "string"),
    "company_rating": "double",
    "salary_estimate": "double",
    "company_founded": "bigint",
}
_WORD_START = r"(?i)(^|[^\pL\pN_])"
_WORD_END = r"($|[^\pL\pN_])"


def _label_cases_sql(rules: Mapping[str, Sequence[str | Phrase]]) -> str:
    cases = []
    for label, keywords in rules.items():
        alternation = "|".join(
            getattr(keyword, "pattern", keyword) for keyword in keywords
        )
        alternation = alternation.replace(r"[-\s]", f"[-{sql.SPACE}]").replace(
            r"\s", f"[{sql.SPACE}]"
        )
        pattern = f"{_WORD_START}({alternation}){_WORD_END}"
        cases.append(
            f"CASE WHEN regexp_matches(job_description, '{pattern}') THEN '{label}' END"
        )
    return ", ".join(cases)


def _tag_list_sql(rules: Mapping[str, Sequence[str | Phrase]]) -> str:
    return f"nullif(concat_ws(', ', {_label_cases_sql(rules)}), '')"


def _date_part_sql(group: int) -> str:
    pattern = (
        r"^[ \t-\r]*(\d{4}-\d\d-\d\d)(?:[ T]([01]\d|2[0-3]):([0-5]\d):[0-5]\d(?:\.\d{1,9})?"
        r"(?:Z|([+-])(\d\d):([0-5]\d))?)?[ \t-\r]*$"
    )
    return f"regexp_extract(dates, '{pattern}', {group})"


def _minutes_sql(hours: int) -> str:
    return f"(('0' || {_date_part_sql(hours)})::INT * 60 + ('0' || {_date_part_sql(hours + 1)})::INT)"


_UTC_DATE = f"""CASE WHEN {_minutes_sql(5)} <= 18 * 60 THEN CAST(TRY_CAST({_date_part_sql(1)} AS DATE)
    + floor(({_minutes_sql(2)} + if({_date_part_sql(4)} = '-', 1, -1) * {_minutes_sql(5)}) / 1440)::INT
    AS VARCHAR) END"""


def parsed_postings_sql(postings: str) -> str:
    """Return SQL that parses the fields and tags the description of every row in `postings`."""
    founded_year = sql.number("company_founded")
    return rf"""
    SELECT * EXCLUDE (job_description) REPLACE (
            {sql.strip(r"regexp_replace(company, '\p{Nd}+(\.\p{Nd}+)?\n?$', '')")} AS company,
            {sql.number("company_rating")} AS company_rating,
            CASE WHEN {founded_year} = floor({founded_year}) THEN TRY_CAST({founded_year} AS BIGINT) END
                AS company_founded,
            nullif(company_revenue, '') AS company_revenue,
            {_UTC_DATE} AS dates),
        {_tag_list_sql({skill: [skill] for skill in SKILLS})} AS skills,
        coalesce({_label_cases_sql(EXPERIENCE_LEVELS)}) AS experience_level,
        {_tag_list_sql(JOB_TYPES)} AS job_type,
        {_tag_list_sql(BENEFITS)} AS benefits,
        {sql.grouped_number("regexp_extract(salary_estimate, '[0-9,.]+')")} AS amount,
        CASE WHEN salary_estimate LIKE '%yr%' THEN 'per year'
             WHEN salary_estimate LIKE '%hr%' THEN 'per hour' END AS salary_unit,
        CASE WHEN salary_estimate LIKE '%$%' THEN '$' END AS currency
    FROM {postings}"""


def postings_with_company_sql(postings: str) -> str:
    """Return SQL that selects the parsed rows of `postings` with a non-empty company."""
    return f"SELECT * FROM ({parsed_postings_sql(postings)}) WHERE company <> ''"


def cleaned_postings_sql(postings: str, order: str) -> str:
    """Return SQL that selects the `order` columns, then the cleaned columns of `postings`."""
    fill_exprs = ", ".join(
        f"""coalesce(last_value({name} IGNORE NULLS) OVER (PARTITION BY company ORDER BY {order}),
            first_value({name} IGNORE NULLS) OVER (PARTITION BY company ORDER BY {order}
                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {name}"""
        for name in COMPANY_ATTRIBUTES
    )
    return f"""
    SELECT {order}, {", ".join(_COLUMNS)} FROM (
        SELECT * REPLACE ({fill_exprs},
            CASE WHEN amount > 0 THEN amount
                 WHEN job_title IS NOT NULL AND experience_level IS NOT NULL
                 THEN median(CASE WHEN amount > 0 THEN amount END)
                     OVER (PARTITION BY company, job_title, experience_level)
                 END AS salary_estimate)
        FROM ({postings_with_company_sql(postings)}))"""


_PARSED = parsed_postings_sql("job_postings")
_NAMED = postings_with_company_sql("job_postings")

CLEAN_JOBS = cleaned_postings_sql("job_postings", "row_id")


def _with_jobs_ctes(query: str) -> str:
    return f"""
    WITH jobs AS MATERIALIZED ({CLEAN_JOBS}),
    salaried AS (SELECT * FROM jobs WHERE salary_unit IS NOT NULL AND salary_estimate IS NOT NULL),
    job_skills AS (SELECT *, unnest(string_split(skills, ', ')) AS skill FROM jobs)
    SELECT * FROM ({query})"""


POSTINGS_WITHOUT_TEXT = "SELECT * EXCLUDE (job_description) FROM job_postings"
CLEAN_COMPANY = f"SELECT row_id, company FROM ({_NAMED})"
POSTINGS_WITH_COMPANY = f"SELECT row_id, company, job_title, location FROM ({_NAMED})"
PARSE_COMPANY_FACTS = f"""
SELECT row_id, company_rating, company_founded, company_revenue FROM ({_PARSED})"""
FOUNDING_YEARS = f"SELECT row_id, company_founded FROM ({_PARSED})"
COMPANY_REVENUES = f"SELECT row_id, company_revenue FROM ({_PARSED})"
NUMERIC_COMPANY_FACTS = (
    f"SELECT row_id, company_rating, company_founded FROM ({_PARSED})"
)
UTC_DATE = f"SELECT row_id, dates FROM ({_PARSED})"
PARSE_SALARY = f"SELECT row_id, amount, salary_unit, currency FROM ({_PARSED})"
TAG_SKILLS = f"SELECT row_id, skills FROM ({_PARSED})"
CLASSIFY_EXPERIENCE = f"SELECT row_id, experience_level FROM ({_PARSED})"
TAG_JOB_TYPES = f"SELECT row_id, job_type FROM ({_PARSED})"
TAG_BENEFITS = f"SELECT row_id, benefits FROM ({_PARSED})"
TAG_LISTS = f"SELECT row_id, skills, job_type, benefits FROM ({_PARSED})"
ENRICH_DESCRIPTION = (
    f"SELECT row_id, skills, experience_level, job_type, benefits FROM ({_PARSED})"
)
GROUP_FILL = _with_jobs_ctes(
    f"SELECT row_id, company, {', '.join(COMPANY_ATTRIBUTES)} FROM jobs"
)
SALARIED_JOBS = _with_jobs_ctes(
    "SELECT row_id, salary_unit, salary_estimate FROM salaried"
)
SALARY_UNITS = _with_jobs_ctes(
    "SELECT DISTINCT salary_unit FROM jobs WHERE salary_unit IS NOT NULL"
)

IMPUTE_SALARY = _with_jobs_ctes(f"""
SELECT row_id, jobs.salary_estimate, jobs.salary_unit,
    CASE WHEN amount > 0 THEN 'own' WHEN jobs.salary_estimate IS NULL THEN 'missing'
         ELSE 'imputed' END AS origin
FROM jobs JOIN ({PARSE_SALARY}) USING (row_id)""")

EXPLODE_TAGS = _with_jobs_ctes("""
SELECT row_id, kind, unnest(string_split(tags, ', ')) AS tag,
    CAST(generate_subscripts(string_split(tags, ', '), 1) AS INTEGER) AS position
FROM jobs UNPIVOT (tags FOR kind IN (skills, job_type, benefits))""")

TAG_BY_VOCABULARY = f"""
WITH terms AS (SELECT {sql.strip("term")} AS term, skill FROM skill_terms),
candidates AS MATERIALIZED (
    SELECT row_id, job_description, term, skill
    FROM job_postings JOIN terms ON contains(lower(job_description), lower(term))
    WHERE term <> '' AND skill IS NOT NULL)
SELECT DISTINCT row_id, skill FROM candidates
WHERE regexp_matches(job_description, '{_WORD_START}' || regexp_escape(term) || '{_WORD_END}')"""

PROFILE_JOBS = sql.profile("job_postings", POSTINGS.columns)
PROFILE_FEED = sql.profile("posting_feed", POSTINGS.columns)

PROFILE_DRIFT = f"""
WITH feed AS (SELECT DISTINCT * FROM posting_feed),
sides AS (
    SELECT *, 1 AS in_base, 0 AS in_feed FROM job_postings
    UNION ALL BY NAME SELECT *, 0 AS in_base, 1 AS in_feed FROM feed),
shares AS (
    SELECT column_name, cell, sum(in_base) AS in_base,
        sum(in_base) / (SELECT nullif(count(*), 0) FROM job_postings) AS base_share,
        sum(in_feed) / (SELECT nullif(count(*), 0) FROM feed) AS feed_share
    FROM sides UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(POSTINGS.columns)}))
    GROUP BY column_name, cell)
SELECT column_name, sum(base_share * (cell IS NULL)::INT) AS base_null_share,
    sum(feed_share * (cell IS NULL)::INT) AS feed_null_share,
    count(cell) FILTER (WHERE in_base = 0) AS new_values,
    sum(abs(base_share - feed_share)) / 2 AS distance
FROM (SELECT unnest({sql.string_list_literal(POSTINGS.columns)}) AS column_name)
LEFT JOIN shares USING (column_name) GROUP BY column_name"""

BASIC_INFO = _with_jobs_ctes(sql.basic_info("jobs", _COLUMNS))

_VALUE_STATISTICS = sql.union(
    [
        (
            f"""SELECT '{name}' AS column_name, count(DISTINCT {name}) AS distinct_count,
            {sql.mode_subquery("jobs", name, name)} AS top,
            {sql.mode_subquery("jobs", name, "count(*)")} AS freq, {sql.statistics("NULL")} FROM jobs"""
            if data_type == "string"
            else f"SELECT '{name}', NULL, NULL, NULL, {sql.statistics(name)} FROM jobs"
        )
        for name, data_type in _TYPES.items()
    ]
)
DESCRIBE_ALL = _with_jobs_ctes(
    f"""
SELECT * RENAME (non_null AS count)
FROM ({sql.column_info("jobs", _TYPES)}) JOIN ({_VALUE_STATISTICS}) USING (column_name)"""
)

_COMPANY_METRICS = {
    "Avg Company Rating": "avg(company_rating)",
    "Median Company Rating": "median(company_rating)",
    "Earliest Founded": "min(company_founded)",
    "Latest Founded": "max(company_founded)",
}
_COMPANY_SUMMARY = (
    f"FROM ({sql.metrics('jobs', _COMPANY_METRICS)}) WHERE value IS NOT NULL"
)
_SALARY_SUMMARY = """
SELECT unnest(['Median', 'Average']) || ' Salary (' || salary_unit || ')' AS metric,
    unnest([median(salary_estimate), avg(salary_estimate)]) AS value
FROM salaried GROUP BY salary_unit"""
_SUMMARY = sql.union([_COMPANY_SUMMARY, _SALARY_SUMMARY])
COMPANY_SUMMARY = _with_jobs_ctes(_COMPANY_SUMMARY)
SALARY_SUMMARY = _with_jobs_ctes(_SALARY_SUMMARY)
JOBS_SUMMARY = _with_jobs_ctes(_SUMMARY)

_SALARY_STATS = f"""
SELECT salary_unit, count(*) AS count, {sql.statistics("salary_estimate")}
FROM salaried GROUP BY salary_unit"""
SALARY_STATS_BY_UNIT = _with_jobs_ctes(_SALARY_STATS)

_SALARY_BINS = f"""
SELECT grp AS salary_unit, bin, lo, hi, label AS salary_range, count
FROM ({sql.histogram("SELECT salary_unit AS grp, salary_estimate AS x FROM salaried")})"""
SALARY_DISTRIBUTION = _with_jobs_ctes(_SALARY_BINS)

_SALARY_FIGURES = [
    sql.figures(
        "Salary_Stats_By_Unit",
        _SALARY_STATS,
        "salary_unit",
        "count mean std min p25 p50 p75 max",
    ),
    sql.figures(
        "Salary_Distribution", _SALARY_BINS, "salary_unit || '|' || bin", "lo hi count"
    ),
]
SALARY_REPORTS_CSV = _with_jobs_ctes(sql.union(_SALARY_FIGURES))

_TOP_SKILLS = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, skill) AS INTEGER) AS position,
    skill, count(*) AS count
FROM job_skills GROUP BY skill QUALIFY position <= 10"""
TOP_SKILLS = _with_jobs_ctes(_TOP_SKILLS)

_TOP_COMPANIES = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, company) AS INTEGER) AS position,
    company, count(*) AS job_postings
FROM jobs GROUP BY company QUALIFY position <= 10"""
TOP_COMPANIES = _with_jobs_ctes(_TOP_COMPANIES)

_LEVEL_COUNTS = (
    "SELECT experience_level, count(*) AS count FROM jobs GROUP BY experience_level"
)
EXPERIENCE_DISTRIBUTION = _with_jobs_ctes(_LEVEL_COUNTS)

_JOB_TYPE_COUNTS = """
SELECT job_type, count(*) AS count
FROM (SELECT unnest(string_split(job_type, ', ')) AS job_type FROM jobs) GROUP BY job_type"""
JOB_TYPE_DISTRIBUTION = _with_jobs_ctes(_JOB_TYPE_COUNTS)

JOB_REPORTS = _with_jobs_ctes(
    sql.union(
        [
            *sql.technical_report_queries(
                "jobs", _TYPES, ["company_rating", "company_founded"]
            ),
            *_SALARY_FIGURES,
            sql.figures("Business_Summary", _SUMMARY, "metric", "value"),
            sql.figures("Top_Skills", _TOP_SKILLS, "skill", "position count"),
            sql.figures(
                "Top_Companies", _TOP_COMPANIES, "company", "position job_postings"
            ),
            sql.figures(
                "Experience_Distribution", _LEVEL_COUNTS, "experience_level", "count"
            ),
            sql.figures("JobType_Distribution", _JOB_TYPE_COUNTS, "job_type", "count"),
        ]
    )
)

COMPANY_PROFILES = _with_jobs_ctes(f"""
SELECT company, count(*) AS postings, count(DISTINCT job_title) AS titles,
    min(dates) AS first_date, max(dates) AS last_date, avg(company_rating) AS avg_rating,
    {", ".join(f"arg_max_null({name}, row_id) AS {name}" for name in COMPANY_ATTRIBUTES)},
    median(salary_estimate) FILTER (WHERE salary_unit = 'per year') AS median_yearly_salary,
    any_value(skill) AS top_skill
FROM jobs LEFT JOIN (
    SELECT company, skill FROM job_skills GROUP BY company, skill
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, skill) = 1
) USING (company)
GROUP BY company""")

COMPANY_NAME_GROUPS = f"""
WITH RECURSIVE counted AS (
    SELECT company, count(*) AS postings, {sql.tokenize_name("company")} AS words
    FROM ({CLEAN_COMPANY}) GROUP BY company),
signed AS MATERIALIZED (
    SELECT company, postings, array_to_string(
        CASE WHEN len(words) > 1 AND words[-1] IN ('inc', 'llc', 'ltd', 'corp', 'co', 'gmbh')
             THEN words[:-2] ELSE words END, '') AS signature
    FROM counted),
close_pairs AS MATERIALIZED (
    SELECT a.company AS here, b.company AS there, a.signature AS one, b.signature AS other
    FROM signed a JOIN signed b
        ON a.signature[:3] = b.signature[:3] OR a.signature[-3:] = b.signature[-3:]
    WHERE a.signature <> '' AND length(a.signature) - length(b.signature) IN (0, 1)),
links AS MATERIALIZED (
    SELECT here, there FROM close_pairs
    WHERE one = other OR (length(other) >= 8 AND list_bool_or([
        one[:i - 1] || one[i + 1:] IN (other, other[:i - 1] || other[i + 1:])
        FOR i IN range(1, length(one) + 1)]))),
edges AS MATERIALIZED (FROM links UNION SELECT there, here FROM links),
reached(company, member) AS (
    SELECT company, company FROM signed
    UNION SELECT company, there FROM reached JOIN edges ON here = member)
SELECT reached.company, first(member ORDER BY postings DESC, member) AS standard_name,
    max(postings) FILTER (WHERE member = reached.company) AS postings,
    CAST(sum(postings) AS BIGINT) AS group_postings
FROM reached JOIN signed ON member = signed.company GROUP BY reached.company"""

BENEFITS_BY_SECTOR = _with_jobs_ctes(f"""
SELECT company_sector, benefit, count(*) FILTER (WHERE offered) AS postings,
    count(DISTINCT company) FILTER (WHERE offered) AS companies,
    postings / count(*) AS posting_share, companies / count(DISTINCT company) AS company_share
FROM (SELECT *, list_contains(string_split(benefits, ', '), benefit) AS offered
      FROM (SELECT *, unnest({sql.string_list_literal(list(BENEFITS))}) AS benefit FROM jobs))
GROUP BY company_sector, benefit""")

VACANCY_REPOSTS = _with_jobs_ctes("""
WITH marked AS (
    SELECT *, coalesce(dates::DATE - lag(dates::DATE) OVER by_date > 30, true) AS starts FROM jobs
    WINDOW by_date AS (PARTITION BY company, job_title, location ORDER BY dates, row_id)),
numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY company, job_title, location
                                     ORDER BY dates, row_id) AS vacancy
    FROM marked)
SELECT first(row_id ORDER BY dates, row_id) AS first_row_id, company, job_title, location,
    min(dates) AS first_date, max(dates) AS last_date, count(*) AS postings
FROM numbered GROUP BY company, job_title, location, vacancy""")

SALARY_BY_SKILL = _with_jobs_ctes("""
SELECT salary_unit, skill, count(*) AS postings, avg(salary_estimate) AS avg_salary,
    median(salary_estimate) AS median_salary, median_salary / any_value(market) AS premium
FROM job_skills JOIN (
    SELECT salary_unit, median(salary_estimate) AS market FROM salaried GROUP BY salary_unit
) USING (salary_unit)
WHERE salary_estimate IS NOT NULL GROUP BY salary_unit, skill""")

SALARY_BENCHMARKS = _with_jobs_ctes("""
SELECT salary_unit,
    ['level_sector', 'level', 'sector', 'all'][grouping(experience_level, company_sector) + 1]
        AS breakdown,
    experience_level, company_sector, count(*) AS postings,
    quantile_cont(salary_estimate, 0.25) AS p25, quantile_cont(salary_estimate, 0.5) AS p50,
    quantile_cont(salary_estimate, 0.75) AS p75
FROM salaried GROUP BY salary_unit, CUBE (experience_level, company_sector)""")

IMPUTATION_BACKTEST = f"""
WITH known AS MATERIALIZED (SELECT * FROM ({_NAMED}) WHERE amount > 0),
trials AS (
    SELECT own.rule, own.salary_unit, abs(median(peer.amount) - own.amount) AS miss
    FROM (SELECT *, unnest(['pooled', 'same_unit']) AS rule FROM known) own
    LEFT JOIN (SELECT *, unnest(['pooled', 'same_unit']) AS rule FROM known) peer
        ON own.company = peer.company AND own.job_title = peer.job_title
        AND own.experience_level = peer.experience_level AND own.rule = peer.rule
        AND own.row_id <> peer.row_id
        AND (own.rule = 'pooled' OR own.salary_unit = peer.salary_unit)
    WHERE own.salary_unit IS NOT NULL
    GROUP BY own.rule, own.row_id, own.salary_unit, own.amount)
SELECT rule, salary_unit, count(*) AS tested, count(miss) AS estimated, avg(miss) AS mean_abs_error
FROM trials GROUP BY rule, salary_unit"""

SKILL_PAIRS = _with_jobs_ctes("""
WITH counted AS (SELECT row_id, skill, count(*) OVER (PARTITION BY skill) AS total FROM job_skills)
SELECT a.skill, b.skill AS other_skill, count(*) AS postings, postings / a.total AS confidence,
    confidence / (b.total / (SELECT count(*) FROM jobs)) AS lift
FROM counted a JOIN counted b ON a.row_id = b.row_id AND a.skill <> b.skill
GROUP BY a.skill, b.skill, a.total, b.total""")

FREQUENT_SKILL_SETS = _with_jobs_ctes(f"""
WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT row_id, skill, list_position({sql.string_list_literal(SKILLS)}, skill) AS place FROM job_skills),
subsets(row_id, skill_set, set_size, last_place) AS (
    SELECT row_id, skill, 1, place FROM ranked
    UNION ALL
    SELECT row_id, skill_set || ', ' || skill, set_size + 1, place
    FROM subsets JOIN ranked USING (row_id) WHERE place > last_place AND set_size < 5)
SELECT skill_set, set_size, count(*) AS postings, postings / (SELECT count(*) FROM jobs) AS support
FROM subsets WHERE set_size >= 3 GROUP BY skill_set, set_size
HAVING count(*) * 100 >= (SELECT count(*) FROM jobs)""")

MONTHLY_SKILL_TREND = _with_jobs_ctes(
    """
WITH shares AS (
    SELECT dates[:7] AS month, skill,
        count(*) FILTER (WHERE list_contains(string_split(skills, ', '), skill)) AS postings,
        postings / count(*) AS share
    FROM (SELECT dates, skills,
              unnest((SELECT list(DISTINCT skill) FROM job_skills WHERE dates IS NOT NULL)) AS skill
          FROM jobs WHERE dates IS NOT NULL)
    GROUP BY month, skill)
SELECT now.*, earlier.share AS previous_share, now.share / nullif(earlier.share, 0) AS growth
FROM shares now LEFT JOIN shares earlier ON now.skill = earlier.skill
    AND (now.month || '-01')::DATE = (earlier.month || '-01')::DATE + INTERVAL 1 MONTH"""
)

EXPORT_JOBS_BY_MONTH = _with_jobs_ctes(
    "SELECT *, coalesce(dates[:7], 'unknown') AS month FROM jobs"
)

_FAULTS = (
    ("no_company", "company", "coalesce(typed.company, '') = ''"),
    *(
        (f"bad_{name}", name, f"raw.{name} IS NOT NULL AND typed.{name} IS NULL")
        for name in ("company_rating", "company_founded", "dates")
    ),
    (
        "bad_salary",
        "salary_estimate",
        "raw.salary_estimate IS NOT NULL AND ifnull(amount, 0) = 0",
    ),
    ("no_salary_unit", "salary_estimate", "amount > 0 AND salary_unit IS NULL"),
)
QUARANTINE_POSTINGS = f"WITH typed AS ({_PARSED}) " + sql.union(
    [
        f"""SELECT row_id, '{reason}' AS reason, raw.{column} AS raw_value
        FROM job_postings raw JOIN typed USING (row_id) WHERE {failure_condition}"""
        for reason, column, failure_condition in _FAULTS
    ]
)

MERGE_POSTING_FEED = cleaned_postings_sql(
    """(SELECT 'base' AS source, * FROM job_postings
        UNION ALL BY NAME SELECT DISTINCT 'feed' AS source, * FROM posting_feed)""",
    "source, row_id",
)

EXPIRE_POSTINGS = cleaned_postings_sql(
    f"(SELECT * FROM job_postings WHERE coalesce({_UTC_DATE} >= '2024-07-01', true))",
    "row_id",
)

LOAD_JOBS_WAREHOUSE = f"""
WITH loaded AS (
    SELECT 'base' AS source, * FROM ({CLEAN_JOBS})
    UNION ALL SELECT 'feed', * FROM ({cleaned_postings_sql("(SELECT DISTINCT * FROM posting_feed)", "row_id")})),
numbered AS (SELECT *, row_number() OVER (ORDER BY source, row_id) AS place FROM loaded),
firsts AS (
    SELECT *, min(place) OVER (PARTITION BY company, {", ".join(COMPANY_ATTRIBUTES)}) AS employer,
        min(place) OVER (PARTITION BY job_title, experience_level) AS role,
        min(place) OVER (PARTITION BY location) AS town
    FROM numbered)
SELECT source, row_id, dense_rank() OVER (ORDER BY employer) AS employer_key,
    dense_rank() OVER (ORDER BY role) AS role_key,
    dense_rank() OVER (ORDER BY town) AS location_key, {", ".join(_COLUMNS)}
FROM firsts"""

RECOVER_POSTING_DATES = rf"""
WITH split AS (
    SELECT row_id, named.dates AS iso, string_split(regexp_extract(
        raw.dates, '^[ \t-\r]*(\d\d/\d\d/\d{{4}})[ \t-\r]*$', 1), '/') AS parts
    FROM ({_NAMED}) named JOIN job_postings raw USING (row_id)),
readings AS (
    SELECT *, nullif(parts[3], '0000') AS yyyy,
        TRY_CAST(yyyy || '-' || parts[1] || '-' || parts[2] AS DATE) AS month_first,
        TRY_CAST(yyyy || '-' || parts[2] || '-' || parts[1] AS DATE) AS day_first
    FROM split)
SELECT row_id, coalesce(iso, CAST(coalesce(month_first, day_first) AS VARCHAR)) AS dates,
    CASE WHEN iso IS NOT NULL THEN 'iso' WHEN month_first IS NOT NULL THEN 'MM/dd/yyyy'
         WHEN day_first IS NOT NULL THEN 'dd/MM/yyyy' END AS date_format
FROM readings"""
