"""Job posting queries that run on a directory of Parquet tables.

The input tables are `job_postings`, `posting_feed` and `skill_terms`. Queries that write
results take an `output` directory, which defaults to a scratch location.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import detect_date_format, extract_year_month
from tablewright.operators import profile, tagging
from tablewright.operators.columns import select_numeric
from tablewright.operators.partitioning import ensure_parallelism
from tablewright.operators.vocabulary import tag_by_terms
from tablewright.plans import etl
from tablewright.plans.postings import (
    cleaning,
    discovery,
    employers,
    feed,
    models,
    monthly,
    pay,
    quality,
    reports,
    skills,
)
from tablewright.plans.postings.reports import (
    JOB_REPORTS,
    SALARY_COL,
    SALARY_REPORTS,
    UNIT_COL,
)
from tablewright.plans.postings.rules import DESCRIPTION_RULES
from tablewright.plans.postings.warehouse import DIMENSIONS, Warehouse
from tablewright.scratch import checkpoint, materialize
from tablewright.sources.sinks import Output
from tablewright.sources.tables import POSTINGS, ROW_ID, read_table

_TAG_LISTS = ("skills", "job_type", "benefits")
_DATE_FORMATS = ("MM/dd/yyyy", "dd/MM/yyyy")
_CUT_OFFS = (date(2024, 4, 1), date(2024, 7, 1))


def _read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_postings")


def _read_repartitioned_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the postings with enough partitions to process descriptions on all cores."""
    return ensure_parallelism(_read_postings(spark, data_dir), ROW_ID)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posting_feed")


def _read_parsed_fields(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return cleaning.parse_fields(_read_postings(spark, data_dir), columns).select(
        ROW_ID, *columns
    )


def _tags(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return cleaning.tag_descriptions(
        _read_repartitioned_postings(spark, data_dir), columns
    ).select(ROW_ID, *columns)


def _read_cleaned_postings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    needs_descriptions = not columns or {*DESCRIPTION_RULES, SALARY_COL}.intersection(
        columns
    )
    postings = (
        _read_repartitioned_postings(spark, data_dir)
        if needs_descriptions
        else _read_postings(spark, data_dir)
    )
    return cleaning.clean_postings(postings, columns)


def _materialize_salaried_postings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Checkpoint the salaried postings for statistics that need multiple passes."""
    return checkpoint(
        reports.salaried(
            _read_cleaned_postings(spark, data_dir, UNIT_COL, SALARY_COL, *columns)
        )
    )


def postings_without_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the description and any saved index column from the raw postings."""
    return cleaning.drop_raw_columns(_read_postings(spark, data_dir))


def clean_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's company name without its rating suffix, skipping blank names."""
    return _read_cleaned_postings(spark, data_dir, ROW_ID, "company")


def postings_with_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company, job title and location of postings with a non-blank company."""
    return _read_cleaned_postings(
        spark, data_dir, ROW_ID, "company", "job_title", "location"
    )


def parse_company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each posting's company rating, founding year and revenue into typed columns."""
    return _read_parsed_fields(
        spark, data_dir, "company_rating", "company_founded", "company_revenue"
    )


def founding_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's company founding year as an integer, or null."""
    return _read_parsed_fields(spark, data_dir, "company_founded")


def company_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's revenue band, converting empty values to null."""
    return _read_parsed_fields(spark, data_dir, "company_revenue")


def numeric_company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric posting columns, excluding pay because its units vary."""
    return select_numeric(
        cleaning.parse_fields(_read_postings(spark, data_dir)), exclude=["amount"]
    )


def utc_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each posting's timestamp to a UTC date."""
    return _read_parsed_fields(spark, data_dir, "dates")


def recover_posting_dates(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = _DATE_FORMATS
) -> DataFrame:
    """Return each cleaned posting's date and detected format, trying ISO 8601 and `formats`."""
    detected_format = detect_date_format(F.col("dates"), formats)
    postings = _read_postings(spark, data_dir).withColumn(
        "date_format", detected_format
    )
    return cleaning.clean_postings(postings, [ROW_ID, "dates", "date_format"], formats)


def parse_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the amount, pay unit and currency from each posting's salary string."""
    return _read_parsed_fields(spark, data_dir, "amount", UNIT_COL, "currency")


def tag_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the technical skills mentioned in each description."""
    return _tags(spark, data_dir, "skills")


def classify_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each description by required experience level."""
    return _tags(spark, data_dir, "experience_level")


def tag_job_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the employment and workplace types mentioned in each description."""
    return _tags(spark, data_dir, "job_type")


def tag_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the benefit categories mentioned in each description."""
    return _tags(spark, data_dir, "benefits")


def tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each description's skills, job types and benefits as delimited strings."""
    return _tags(spark, data_dir, *_TAG_LISTS)


def enrich_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive all four tag columns from each description in a single pass."""
    return _tags(spark, data_dir, *DESCRIPTION_RULES)


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cleaned posting and tag, for joins and counts."""
    return tagging.explode_tags(
        _read_cleaned_postings(spark, data_dir, ROW_ID, *_TAG_LISTS),
        [ROW_ID],
        _TAG_LISTS,
    )


def tag_by_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match descriptions against a custom vocabulary, returning one row per posting and skill."""
    terms = read_table(spark, data_dir, "skill_terms")
    return tag_by_terms(
        _read_repartitioned_postings(spark, data_dir),
        ROW_ID,
        "job_description",
        terms,
        "term",
        "skill",
    )


def discover_skill_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary tools and spelling variants used in skill-like contexts."""
    terms = read_table(spark, data_dir, "skill_terms")
    return discovery.discover_terms(
        _read_repartitioned_postings(spark, data_dir), terms
    )


def impute_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned posting's salary and its `origin`: `own`, `imputed` or `missing`."""
    origin = F.when(F.col("amount") > 0, "own").when(F.isnull(SALARY_COL), "missing")
    jobs = _read_cleaned_postings(
        spark, data_dir, ROW_ID, SALARY_COL, UNIT_COL, "amount"
    )
    return jobs.withColumn("origin", origin.otherwise("imputed")).drop("amount")


def group_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned posting's company attributes, filling nulls from the same company."""
    return _read_cleaned_postings(
        spark, data_dir, ROW_ID, "company", *cleaning.COMPANY_ATTRIBUTES
    )


def clean_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned postings with all columns."""
    return _read_cleaned_postings(spark, data_dir)


def salaried_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned postings that have both a salary and a pay unit."""
    return reports.salaried(
        _read_cleaned_postings(spark, data_dir, ROW_ID, UNIT_COL, SALARY_COL)
    )


def salary_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null pay units in the cleaned postings."""
    return _read_cleaned_postings(spark, data_dir, UNIT_COL).dropna().distinct()


def profile_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a data profile of the raw postings and return it as one DataFrame."""
    sections = etl.write_profile(
        _read_postings(spark, data_dir), Output.at(spark, output)
    )
    return profile.union_profile_sections(sections)


def profile_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a data profile of the raw posting feed and return it as one DataFrame."""
    raw_feed = _feed(spark, data_dir).select(ROW_ID, *POSTINGS.columns)
    return profile.union_profile_sections(
        etl.write_profile(raw_feed, Output.at(spark, output))
    )


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each raw column between the earlier export and the deduplicated feed."""
    deduplicated_feed = (
        _feed(spark, data_dir).select(ROW_ID, *POSTINGS.columns).distinct()
    )
    return profile.compute_drift(
        _read_postings(spark, data_dir), deduplicated_feed, POSTINGS.columns
    )


def basic_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, missing value count and duplicate row count of the cleaned postings."""
    return profile.get_basic_info(_read_cleaned_postings(spark, data_dir).drop(ROW_ID))


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and statistics for each column of the cleaned postings."""
    return profile.describe(
        checkpoint(_read_cleaned_postings(spark, data_dir).drop(ROW_ID))
    )


def company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median company rating and the range of founding years."""
    jobs = _read_cleaned_postings(spark, data_dir, "company_rating", "company_founded")
    return reports.company_summary(profile.compute_numeric_stats(checkpoint(jobs)))


def salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and mean salary per pay unit."""
    return reports.salary_summary(
        reports.salary_stats_by_unit(_materialize_salaried_postings(spark, data_dir))
    )


def jobs_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for company ratings, founding years and salaries."""
    jobs = materialize(
        _read_cleaned_postings(
            spark, data_dir, "company_rating", "company_founded", UNIT_COL, SALARY_COL
        )
    )
    column_stats = profile.compute_numeric_stats(jobs.drop(SALARY_COL))
    return reports.jobs_summary(column_stats, reports.salary_stats_by_unit(jobs))


def salary_stats_by_unit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write salary statistics partitioned by pay unit and return them."""
    stats = reports.salary_stats_by_unit(
        _materialize_salaried_postings(spark, data_dir)
    )
    return Output.at(spark, output).write(stats, "Salary_Stats_By_Unit", per=UNIT_COL)


def salary_distribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write salary histograms partitioned by pay unit and return them."""
    bins = reports.salary_distribution(
        _read_cleaned_postings(spark, data_dir, UNIT_COL, SALARY_COL)
    )
    return Output.at(spark, output).write(bins, "Salary_Distribution", per=UNIT_COL)


def salary_reports_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish both salary reports as CSV partitioned by pay unit and return their metrics."""
    report_output = Output.at(spark, output, "csv").folder("Salary_Reports")
    return SALARY_REPORTS.stack(
        SALARY_REPORTS.publish(
            _materialize_salaried_postings(spark, data_dir), report_output
        )
    )


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten skills by posting count."""
    return reports.top_skills(_read_cleaned_postings(spark, data_dir, "skills"))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by posting count."""
    return reports.top_companies(_read_cleaned_postings(spark, data_dir, "company"))


def approx_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with at least 0.5% of all postings using a fixed-size sketch."""
    return employers.find_large_employers(
        _read_cleaned_postings(spark, data_dir, "company")
    )


def experience_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per experience level."""
    return reports.experience_distribution(
        _read_cleaned_postings(spark, data_dir, "experience_level")
    )


def job_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per employment or workplace type."""
    return reports.job_type_distribution(
        _read_cleaned_postings(spark, data_dir, "job_type")
    )


def job_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the eleven posting reports and return their metrics as one DataFrame."""
    jobs = materialize(_read_cleaned_postings(spark, data_dir))
    report_output = Output.at(spark, output).folder("Job_Reports")
    return JOB_REPORTS.stack(JOB_REPORTS.publish(jobs, report_output))


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per employer: posting count, active period, attributes, pay and top skill."""
    return employers.build_company_profiles(
        _read_repartitioned_postings(spark, data_dir)
    )


def company_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each employer name variant to its canonical name."""
    return employers.standardize_employer_names(
        _read_cleaned_postings(spark, data_dir, "company")
    )


def benefits_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each benefit category's frequency among postings and employers, by sector."""
    jobs = _read_cleaned_postings(
        spark, data_dir, "company", "company_sector", "benefits"
    )
    return employers.benefits_by_sector(jobs)


def vacancy_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reposts into distinct vacancies and count the postings for each."""
    jobs = _read_cleaned_postings(
        spark, data_dir, ROW_ID, "company", "job_title", "location", "dates"
    )
    return employers.group_reposts_into_vacancies(jobs)


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare salaries for each skill against the overall market."""
    return pay.salary_by_skill(
        _materialize_salaried_postings(spark, data_dir, "skills")
    )


def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary quartiles per pay unit: by experience level, by sector, by both and overall."""
    return pay.salary_benchmarks(
        _materialize_salaried_postings(
            spark, data_dir, "experience_level", "company_sector"
        )
    )


def salary_clipped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary statistics per pay unit and experience level, excluding outliers."""
    return pay.salary_clipped_stats(
        _read_cleaned_postings(
            spark, data_dir, UNIT_COL, SALARY_COL, "experience_level"
        )
    )


def company_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each employer's pay premium relative to the market for the same job titles."""
    return pay.estimate_company_pay_premium(
        _read_cleaned_postings(
            spark, data_dir, "company", "job_title", UNIT_COL, "amount"
        )
    )


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure imputation coverage and error against known salaries."""
    required_columns = [*cleaning.PEER_KEYS, UNIT_COL, "amount"]
    return pay.backtest_imputation(
        cleaning.parse_postings(
            _read_repartitioned_postings(spark, data_dir), required_columns
        )
    )


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of co-occurring skills."""
    return skills.skill_pairs(_read_cleaned_postings(spark, data_dir, "skills"))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of three to five skills that appear in at least 1% of postings."""
    return skills.find_frequent_skill_sets(
        _read_cleaned_postings(spark, data_dir, "skills")
    )


def monthly_skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's monthly share of postings."""
    return skills.monthly_skill_trend(
        _read_cleaned_postings(spark, data_dir, "dates", "skills")
    )


def approx_monthly_market(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write compact monthly summaries and roll them up by month, quarter and year."""
    jobs = _read_cleaned_postings(
        spark, data_dir, "company", "dates", UNIT_COL, "amount"
    )
    summaries = monthly.build_monthly_summaries(jobs)
    return monthly.market_by_period(
        Output.at(spark, output).write(summaries, "Monthly_Summaries")
    )


def export_jobs_by_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export cleaned postings as CSV by month, overwrite the latest partition and read all back."""
    csv_output = Output.at(spark, output, "csv")
    jobs = checkpoint(_read_cleaned_postings(spark, data_dir))
    exported = monthly.export_months(jobs, csv_output)
    latest_month = jobs.agg(extract_year_month(F.max("dates"))).first()[0]
    return (
        monthly.overwrite_month_partition(jobs, latest_month, csv_output)
        if latest_month
        else exported
    )


def quarantine_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine postings that cleaning drops or cannot fully parse, and return the reasons."""
    quarantined = quality.get_quarantined_postings(_read_postings(spark, data_dir))
    written = Output.at(spark, output).write(quarantined, "Quarantine")
    return written.select(ROW_ID, "reason", "raw_value")


def merge_posting_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into the cleaned postings table and return the updated table."""
    path = Output.at(spark, output).folder("Postings").path
    updates = ensure_parallelism(_feed(spark, data_dir), ROW_ID)
    return feed.merge_postings(
        _read_repartitioned_postings(spark, data_dir), updates, path
    )


def expire_postings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_offs: Sequence[date] = _CUT_OFFS,
) -> DataFrame:
    """Delete expired rows from the cleaned postings table and return the retained rows.

    Raises `IncompleteDeletionError` after the delete if files from earlier runs still contain
    expired rows.
    """
    path = Output.at(spark, output).folder("Postings").path
    retained, undeleted = feed.expire_postings(
        _read_repartitioned_postings(spark, data_dir), cut_offs, path
    )
    if undeleted:
        raise feed.IncompleteDeletionError(undeleted)
    return retained.drop("source")


def load_jobs_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the postings and then the feed into a star schema, and return the denormalized facts."""
    warehouse = Warehouse(spark, Output.at(spark, output).folder("Warehouse").path)
    base = _read_repartitioned_postings(spark, data_dir).select(
        ROW_ID, *POSTINGS.columns
    )
    warehouse.load(1, "base", base)
    warehouse.load(
        2, "feed", ensure_parallelism(_feed(spark, data_dir), ROW_ID).distinct()
    )
    dimension_keys = (f"{name}_key" for name in DIMENSIONS)
    data_columns = cleaning.get_cleaned_columns(base.drop(ROW_ID))
    return warehouse.postings().select("source", ROW_ID, *dimension_keys, *data_columns)


def predict_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each posting's annual salary from its content."""
    return models.predict_salary(_read_repartitioned_postings(spark, data_dir))


def predict_experience_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each posting's experience level from its title and pay."""
    return models.predict_experience_level(
        _read_repartitioned_postings(spark, data_dir)
    )


def predict_company_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each employer's sector from its name and job descriptions."""
    return models.predict_company_sector(_read_repartitioned_postings(spark, data_dir))


def cluster_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings that mention skills into job families."""
    return models.job_families(
        _read_cleaned_postings(spark, data_dir, ROW_ID, "skills")
    )
