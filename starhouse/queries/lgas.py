"""LGA-level reports on services, revenue and comparisons between LGAs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.analytics import lgas, names, revenue
from starhouse.functions.periods import Period
from starhouse.queries._inputs import FIRST_YEAR, YEAR, read_staged, read_staged_domains
from starhouse.queries._sql import divide_if_positive
from starhouse.queries.staging import (
    STAGE_EDUCATION_SQL,
    STAGE_HEALTH_SQL,
    STAGE_REVENUE_SQL,
)
from starhouse.sources.extracts import read_domains, read_extract

YEARLY_TOTALS_SQL = f"""
SELECT lga, year, pupils, teachers, health_staff, revenue
FROM (
    SELECT lga, year, sum(enrollment_total)::BIGINT AS pupils,
        sum(teachers_total)::BIGINT AS teachers
    FROM ({STAGE_EDUCATION_SQL}) GROUP BY ALL)
FULL JOIN (
    SELECT lga, year, sum(health_staff)::BIGINT AS health_staff
    FROM ({STAGE_HEALTH_SQL}) GROUP BY ALL) USING (lga, year)
FULL JOIN (
    SELECT lga, year, sum(total_revenue)::BIGINT AS revenue
    FROM ({STAGE_REVENUE_SQL}) GROUP BY ALL) USING (lga, year)
WHERE lga IS NOT NULL AND year IS NOT NULL"""

STAFF_AND_REVENUE_SQL = f"""
SELECT lga, year, health_staff, revenue FROM ({YEARLY_TOTALS_SQL})
WHERE health_staff IS NOT NULL AND revenue IS NOT NULL"""


def lga_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute teaching, health staffing and revenue metrics by LGA and year, ranked by need."""
    return lgas.build_scorecard(
        lgas.compute_yearly_totals(read_staged_domains(spark, data_dir))
    )


LGA_SCORECARD_SQL = f"""
SELECT *,
    if(pupils_per_teacher IS NULL, NULL, rank() OVER (
        PARTITION BY year ORDER BY pupils_per_teacher DESC NULLS LAST)) AS teaching_rank,
    if(staff_per_1000_pupils IS NULL, NULL, rank() OVER (
        PARTITION BY year ORDER BY staff_per_1000_pupils NULLS LAST)) AS health_rank,
    if(revenue_per_pupil IS NULL, NULL, rank() OVER (
        PARTITION BY year ORDER BY revenue_per_pupil NULLS LAST)) AS revenue_rank
FROM (
    SELECT *, {divide_if_positive("pupils", "teachers")} AS pupils_per_teacher,
        {divide_if_positive("1000 * health_staff", "pupils")} AS staff_per_1000_pupils,
        {divide_if_positive("revenue", "pupils")} AS revenue_per_pupil
    FROM ({YEARLY_TOTALS_SQL}))"""


def health_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute facility counts by type, plus staff and bed totals, for each LGA and year."""
    return lgas.compute_health_capacity(read_staged(spark, data_dir, "health"))


HEALTH_CAPACITY_SQL = f"""
SELECT lga, year,
    count(*) FILTER (facility_type = 'Hospital') AS hospitals,
    count(*) FILTER (facility_type = 'PHC') AS phcs,
    count(*) FILTER (coalesce(facility_type, '') NOT IN ('Hospital', 'PHC')) AS other_facilities,
    sum(doctors)::BIGINT AS doctors, sum(nurses)::BIGINT AS nurses,
    sum(bed_capacity)::BIGINT AS beds, count(*) FILTER (doctors = 0) AS without_doctor,
    {divide_if_positive("sum(bed_capacity)", "sum(nurses)")} AS beds_per_nurse
FROM ({STAGE_HEALTH_SQL})
WHERE lga IS NOT NULL AND year IS NOT NULL
GROUP BY lga, year"""


def funding_priority_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's first three Pareto tiers of LGAs by lowest health staff and revenue."""
    domain_dfs = read_staged_domains(spark, data_dir, "health", "revenue")
    return lgas.assign_pareto_tiers(lgas.compute_yearly_totals(domain_dfs))


_IS_NEEDIER = """
    b.year = a.year AND b.health_staff <= a.health_staff AND b.revenue <= a.revenue
    AND (b.health_staff < a.health_staff OR b.revenue < a.revenue)"""

FUNDING_PRIORITY_TIERS_SQL = f"""
WITH areas AS ({STAFF_AND_REVENUE_SQL}),
past_1 AS (FROM areas a WHERE EXISTS (FROM areas b WHERE {_IS_NEEDIER})),
past_2 AS (FROM past_1 a WHERE EXISTS (FROM past_1 b WHERE {_IS_NEEDIER})),
past_3 AS (FROM past_2 a WHERE EXISTS (FROM past_2 b WHERE {_IS_NEEDIER}))
SELECT *, 1::BIGINT AS tier FROM (FROM areas EXCEPT FROM past_1)
UNION ALL SELECT *, 2 FROM (FROM past_1 EXCEPT FROM past_2)
UNION ALL SELECT *, 3 FROM (FROM past_2 EXCEPT FROM past_3)"""


def revenue_staffing_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly correlation between health staffing and revenue across LGAs."""
    domain_dfs = read_staged_domains(spark, data_dir, "health", "revenue")
    return lgas.compute_staffing_correlation(lgas.compute_yearly_totals(domain_dfs))


REVENUE_STAFFING_CORRELATION_SQL = f"""
WITH ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY year ORDER BY health_staff)
            + (count(*) OVER (PARTITION BY year, health_staff) - 1) / 2 AS staff_rank,
        rank() OVER (PARTITION BY year ORDER BY revenue)
            + (count(*) OVER (PARTITION BY year, revenue) - 1) / 2 AS revenue_rank
    FROM ({STAFF_AND_REVENUE_SQL})),
years AS (
    SELECT year, count(*) AS lga_count,
        count(*) >= 3 AND count(DISTINCT health_staff) > 1 AND count(DISTINCT revenue) > 1
            AS varies,
        corr(health_staff, revenue) AS of_values, corr(staff_rank, revenue_rank) AS of_ranks
    FROM ranked GROUP BY year)
SELECT year, lga_count, if(varies, of_values, NULL) AS linear_correlation,
    if(varies, of_ranks, NULL) AS rank_correlation
FROM years"""


def resource_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure yearly inequality in teachers, health staff and revenue per pupil across LGAs."""
    return lgas.compute_resource_inequality(
        lgas.compute_yearly_totals(read_staged_domains(spark, data_dir))
    )


RESOURCE_INEQUALITY_SQL = f"""
WITH shares AS (
    SELECT lga, year, resource, pupils / sum(pupils) OVER everyone AS of_pupils,
        amount / nullif(sum(amount) OVER everyone, 0) AS of_amount
    FROM ({YEARLY_TOTALS_SQL}) UNPIVOT (amount FOR resource IN (teachers, health_staff, revenue))
    WHERE pupils > 0 AND amount >= 0
    WINDOW everyone AS (PARTITION BY year, resource))
SELECT year, resource, count(DISTINCT a.lga) AS lga_count,
    sum(abs(a.of_amount * b.of_pupils - b.of_amount * a.of_pupils)) / 2 AS gini,
    50 * sum(abs(a.of_amount - a.of_pupils)) FILTER (a.lga = b.lga) AS move_pct
FROM shares a JOIN shares b USING (year, resource)
GROUP BY year, resource"""


def peer_lgas(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Find each LGA's five nearest neighbors by pupils, teachers, health staff and revenue."""
    return lgas.find_nearest_peers(
        lgas.compute_yearly_totals(read_staged_domains(spark, data_dir)), year
    )


PEER_LGAS_SQL = f"""
WITH areas AS (
    FROM ({YEARLY_TOTALS_SQL})
    WHERE year = {YEAR} AND pupils > 0 AND teachers > 0 AND health_staff > 0 AND revenue > 0),
pairs AS (
    SELECT a.lga, b.lga AS peer_lga,
        sqrt((ln(a.pupils) - ln(b.pupils)) ** 2 + (ln(a.teachers) - ln(b.teachers)) ** 2
             + (ln(a.health_staff) - ln(b.health_staff)) ** 2
             + (ln(a.revenue) - ln(b.revenue)) ** 2) AS distance
    FROM areas a JOIN areas b ON a.lga <> b.lga)
SELECT lga, row_number() OVER (PARTITION BY lga ORDER BY distance, peer_lga) AS place,
    peer_lga, distance
FROM pairs
QUALIFY place <= 5"""


def match_unknown_lgas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unregistered LGA names to the register, within an edit distance of two."""
    register_df = read_extract(spark, data_dir, "lga_register")
    return names.suggest_lgas(read_domains(spark, data_dir).values(), register_df)


def repaired_lga_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly totals per LGA after correcting misspelled LGA names."""
    register_df = read_extract(spark, data_dir, "lga_register")
    corrections = names.find_lga_corrections(
        list(read_domains(spark, data_dir).values()), register_df
    )
    return lgas.compute_yearly_totals(
        names.apply_lga_corrections(read_staged_domains(spark, data_dir), corrections)
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue with YTD and trailing 12-month totals, YoY change and IGR share."""
    return revenue.compute_revenue_trend(read_staged(spark, data_dir, "revenue"))


REVENUE_TREND_SQL = f"""
WITH months AS (
    SELECT lga, year, year_month, year * 12 + year_month[6:]::BIGINT AS month,
        sum(total_revenue)::BIGINT AS revenue, sum(igr_collected) AS own
    FROM ({STAGE_REVENUE_SQL})
    WHERE lga IS NOT NULL AND year_month IS NOT NULL
    GROUP BY lga, year, year_month),
spans AS (
    SELECT now.lga, now.year_month, now.revenue, now.own,
        sum(past.revenue) FILTER (past.year = now.year)::BIGINT AS year_to_date,
        sum(past.revenue) FILTER (past.month > now.month - 12)::BIGINT AS trailing_12,
        max(past.revenue) FILTER (past.month = now.month - 12) AS earlier
    FROM months now
    JOIN months past ON past.lga = now.lga AND past.month BETWEEN now.month - 12 AND now.month
    GROUP BY now.lga, now.year_month, now.revenue, now.own)
SELECT lga, year_month, revenue, year_to_date, trailing_12,
    {divide_if_positive("100 * (revenue - earlier)", "earlier")} AS yearly_change_pct,
    {divide_if_positive("100 * own", "revenue")} AS igr_share_pct
FROM spans"""


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly revenue outliers against each LGA's rolling median, with a likely cause."""
    return revenue.find_revenue_anomalies(read_staged(spark, data_dir, "revenue"))


REVENUE_ANOMALIES_SQL = f"""
WITH months AS (
    SELECT lga, year_month, year * 12 + year_month[6:]::BIGINT AS month, count(*) AS filings,
        sum(total_revenue)::BIGINT AS revenue, sum(igr_collected + federal_allocation) AS parts
    FROM ({STAGE_REVENUE_SQL})
    WHERE lga IS NOT NULL AND year_month IS NOT NULL AND total_revenue IS NOT NULL
    GROUP BY lga, year, year_month),
compared AS (
    SELECT own.*, median(near.revenue) AS usual, usual / 1.5 AS low, usual * 1.5 AS high
    FROM months own JOIN months near ON near.lga = own.lga AND abs(near.month - own.month) <= 6
    GROUP BY own.lga, own.year_month, own.month, own.filings, own.revenue, own.parts
    HAVING count(*) >= 6)
SELECT lga, year_month, revenue, usual AS usual_revenue, filings,
    CASE WHEN revenue / filings BETWEEN low AND high THEN 'filed_again'
         WHEN parts BETWEEN low AND high THEN 'mistyped_total'
         ELSE 'unexplained' END AS likely_cause
FROM compared
WHERE usual > 0 AND revenue NOT BETWEEN low AND high"""


def revenue_gaps(
    spark: SparkSession, data_dir: str, year: int = YEAR, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Find each registered LGA's ranges of months with missing revenue in the reporting years."""
    register_df = read_extract(spark, data_dir, "lga_register")
    start = Period(first_year, 1)
    end = Period(year, 12)
    return revenue.find_filing_gaps(
        read_staged(spark, data_dir, "revenue"), register_df, start, end
    )


REVENUE_GAPS_SQL = f"""
WITH owed AS (
    SELECT *, printf('%d-%02d', month // 12, month % 12 + 1) AS year_month
    FROM (
        SELECT DISTINCT lga_name, unnest(range({FIRST_YEAR} * 12, {YEAR + 1} * 12)) AS month
        FROM lga_register)),
filed AS (
    SELECT lga AS lga_name, year_month FROM ({STAGE_REVENUE_SQL}) WHERE total_revenue IS NOT NULL),
unfiled AS (
    SELECT *, month - row_number() OVER (PARTITION BY lga_name ORDER BY month) AS run
    FROM owed ANTI JOIN filed USING (lga_name, year_month))
SELECT lga_name, min(year_month) AS gap_start, max(year_month) AS gap_end,
    count(*) AS months_missing
FROM unfiled
GROUP BY lga_name, run"""
