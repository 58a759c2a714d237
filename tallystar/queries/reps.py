"""Rep and territory queries. Facts are computed on the fly and not written to storage."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans import dimensions, facts, records, rep_history
from tallystar.plans.store import filter_by_year
from tallystar.queries.shared_sql import (
    FACTS_CTES,
    REP_FEED_CTES,
    TXNS_CTES,
    round_to_cents,
    mean_cents,
)
from tallystar.reports import reps, standing
from tallystar.reports.standing import Questions
from tallystar.sources.dataset import Dataset

_TOTAL_SALES = f"{round_to_cents('sum(total_sales_amount)')} AS total_sales"


def top_rep_of_year(
    spark: SparkSession, data_dir: str, year: int = Questions.top_rep_year
) -> DataFrame:
    """Return the rep name with the highest revenue in ``year``."""
    data = Dataset(spark, data_dir)
    daily_facts = facts.reps_facts(
        filter_by_year(data.sales, year), data.products, data.reps
    )
    return standing.top_rep_of_year(daily_facts, year)


TOP_REP_SQL = f"""
WITH {FACTS_CTES}
SELECT rep_name, {_TOTAL_SALES} FROM reps_facts WHERE year = 2022 AND rep_name IS NOT NULL
GROUP BY rep_name ORDER BY total_sales DESC NULLS LAST, rep_name LIMIT 1
"""


def rep_average_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and average sale amount by rep and quarter."""
    data = Dataset(spark, data_dir)
    return reps.average_by_quarter(
        facts.reps_facts(data.sales, data.products, data.reps)
    )


REP_QUARTER_AVERAGES_SQL = f"""
WITH {FACTS_CTES}
SELECT rep_id, rep_name, year, quarter, {_TOTAL_SALES},
    {mean_cents("sum(total_sales_amount)", "sum(txn_count)")} AS average_sales
FROM reps_facts GROUP BY ALL
"""


def rep_commission_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly commission for each stored rep."""
    data = Dataset(spark, data_dir)
    return reps.commission_by_quarter(
        facts.rep_days(data.sales, data.products), data.reps
    )


REP_COMMISSIONS_SQL = f"""
WITH {FACTS_CTES},
totals AS (
    SELECT rep_id, year, quarter, {_TOTAL_SALES},
        TRY_CAST(commission AS DECIMAL(18,6)) AS commission_rate
    FROM reps_facts JOIN stored_reps USING (rep_id) GROUP BY ALL
)
SELECT *, {round_to_cents("CAST(total_sales AS DECIMAL(30,2)) * commission_rate")} AS commission_due
FROM totals
"""


def rep_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly revenue per rep, with year-to-date and three-month rolling totals."""
    data = Dataset(spark, data_dir)
    return reps.monthly_trend(facts.rep_days(data.sales, data.products))


REP_TREND_SQL = f"""
WITH {FACTS_CTES},
monthly AS (
    SELECT rep_id, CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
        sum(total_sales_amount) AS amount
    FROM reps_facts WHERE rep_id IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT rep_id,
        CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
            AS month_start
    FROM monthly GROUP BY rep_id
),
filled AS (
    SELECT rep_id, month_start, {round_to_cents("coalesce(amount, 0)")} AS revenue
    FROM months LEFT JOIN monthly USING (rep_id, month_start)
)
SELECT *, {round_to_cents("sum(revenue) OVER this_year")} AS year_to_date,
    {round_to_cents("sum(revenue) OVER three_months")} AS trailing_revenue
FROM filled
WINDOW this_year AS (PARTITION BY rep_id, year(month_start) ORDER BY month_start),
    three_months AS (PARTITION BY rep_id ORDER BY month_start ROWS 2 PRECEDING)
"""


def rep_activity_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rep activity and revenue by year and day of the week."""
    data = Dataset(spark, data_dir)
    daily_facts = facts.rep_days(data.sales, data.products)
    return reps.activity_by_weekday(daily_facts, dimensions.time_dim(data.sales))


WEEKDAY_ACTIVITY_SQL = f"""
WITH {FACTS_CTES}
SELECT year, CAST(isodow(sale_date) AS INTEGER) AS weekday, count(DISTINCT date_id) AS selling_days,
    count(rep_id) AS rep_days, {_TOTAL_SALES}
FROM reps_facts GROUP BY ALL
"""


def rep_territory_ranking(
    spark: SparkSession, data_dir: str, year: int = Questions.top_rep_year
) -> DataFrame:
    """Rank all stored reps within their territory by revenue in ``year``."""
    data = Dataset(spark, data_dir)
    daily_facts = facts.rep_days(filter_by_year(data.sales, year), data.products)
    return reps.territory_ranking(daily_facts, data.reps, year)


TERRITORY_RANKING_SQL = f"""
WITH {FACTS_CTES},
totals AS (
    SELECT r.rep_id, first_name || ' ' || surname AS rep_name, territory,
        {round_to_cents("coalesce(sum(total_sales_amount), 0)")} AS total_sales,
        count(date_id) AS selling_days
    FROM stored_reps r LEFT JOIN reps_facts f ON f.rep_id = r.rep_id AND f.year = 2022
    GROUP BY r.rep_id, first_name, surname, territory
)
SELECT *, rank() OVER (PARTITION BY territory ORDER BY total_sales DESC) AS rank FROM totals
"""


def territory_units_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's sales by quarter and by the rep's territory as of the sale date."""
    data = Dataset(spark, data_dir)
    txns = records.parse_valid_txns(data.txn_records)
    rep_records = records.parse_valid_reps(data.rep_records)
    return rep_history.territory_units_as_of(txns, rep_records, data.reps)


TERRITORY_UNITS_AS_OF_SQL = f"""
WITH {TXNS_CTES}, {REP_FEED_CTES},
credited AS (
    SELECT t.*, coalesce(
        (SELECT f.territory FROM rep_feed f
         WHERE f.rep_id = t.rep_id AND CAST(f.received_at AS DATE) <= t.sale_date
         ORDER BY f.received_at DESC, f.file_name DESC, f.record_no DESC LIMIT 1),
        r.territory) AS territory
    FROM txns t LEFT JOIN stored_reps r ON r.rep_id = t.rep_id
)
SELECT territory, year, CAST(quarter(sale_date) AS INTEGER) AS quarter, count(*) AS sale_count,
    CAST(sum(qty) AS BIGINT) AS total_units
FROM credited GROUP BY ALL
"""


def rep_account_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of reps linked by shared customers."""
    data = Dataset(spark, data_dir)
    return reps.account_networks(data.sales, data.customers)


ACCOUNT_NETWORKS_SQL = """
WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, rep_id
    FROM stored_sales JOIN stored_customers USING (customer_name) WHERE rep_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.rep_id, b.rep_id AS other FROM accounts a JOIN accounts b USING (customer_id)
),
reach AS (
    SELECT rep_id, other FROM links
    UNION
    SELECT reach.rep_id, links.other FROM reach JOIN links ON links.rep_id = reach.other
),
members AS (SELECT rep_id, min(other) AS network_id FROM reach GROUP BY rep_id),
sizes AS (
    SELECT network_id, count(DISTINCT rep_id) AS rep_count,
        count(DISTINCT customer_id) AS customer_count
    FROM members JOIN accounts USING (rep_id) GROUP BY network_id
)
SELECT rep_id, network_id, rep_count, customer_count FROM members JOIN sizes USING (network_id)
"""
