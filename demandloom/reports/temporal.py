"""Trend, growth and seasonality reports. Windows run over one row per month or year, regardless of input size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    max_by,
    min_by,
    month,
    quarter,
    struct,
    trunc,
    when,
    year,
)

from demandloom.functions.numeric import growth_percent, percent, sample_std
from demandloom.operators import timeseries
from demandloom.operators.combining import attach, expand_scopes
from demandloom.operators.distributions import box_stats, value_counts
from demandloom.operators.matrices import complete_matrix
from demandloom.operators.ordering import top_k, with_rank
from demandloom.reports.rollups import (
    MEASURES,
    SalesRollups,
    ranking_order,
    mean_quantity,
    reaggregate,
)
from demandloom.workspace import materialize


def monthly_sales_trend(data: SalesRollups) -> DataFrame:
    """Return demand (returns clipped to 0) for each month with sales, with its trailing three-month average."""
    monthly_demand = reaggregate(data.market_months, "month_start").select(
        "month_start", col("demand_qty").alias("total_qty")
    )
    return monthly_demand.withColumn(
        "moving_avg_3",
        timeseries.moving_average("total_qty", Window.orderBy("month_start"), 3),
    )


def period_growth(data: SalesRollups) -> DataFrame:
    """Return yearly and monthly totals with growth, plus smoothed monthly growth. Partial years are not annualized."""
    grain_cols = [
        trunc("month_start", grain).alias(grain) for grain in ("year", "month")
    ]
    periods = data.market_months.unpivot(
        list(MEASURES), grain_cols, "grain", "period_start"
    )
    totals = reaggregate(periods, "grain", "period_start").select(
        "grain", "period_start", "total_qty"
    )
    growth = timeseries.with_growth(totals, "total_qty", "period_start", by=["grain"])
    return growth.withColumn(
        "growth_avg_3", when(col("grain") == "month", col("growth_avg_3"))
    )


def seasonal_profile(data: SalesRollups, markets: int = 5) -> DataFrame:
    """Return mean quantity per record by month of year and quarter overall, and by month for the top markets."""
    data.share(["market_months"])
    top_markets = top_k(
        reaggregate(data.market_months, "market"), markets, ranking_order("market")
    )
    top_market_names = top_markets.agg(collect_list("market")).scalar()
    monthly_totals = data.market_months.withColumn(
        "market", when(array_contains(top_market_names, col("market")), col("market"))
    )
    date_parts = [
        month("month_start").alias("month"),
        quarter("month_start").alias("quarter"),
    ]
    periods = expand_scopes(monthly_totals, "market").unpivot(
        ["scope", "member", *MEASURES], date_parts, "part", "period"
    )
    keys = ["scope", "member", "part", "period"]
    profile = reaggregate(
        periods.filter((col("scope") == "all") | (col("part") == "month")), *keys
    )
    return profile.select(*keys, "records", mean_quantity().alias("mean_qty"))


def year_month_matrix(data: SalesRollups) -> DataFrame:
    """Return totals by month and year for year-over-year comparison. Months without records are null."""
    totals = reaggregate(
        data.market_months,
        month("month_start").alias("month"),
        year("month_start").alias("year"),
    )
    totals = materialize(totals.select("month", "year", "total_qty"))
    return complete_matrix(
        totals, totals.select("year").distinct(), totals.select("month").distinct()
    )


def seasonal_spread(data: SalesRollups) -> DataFrame:
    """Return box plot statistics of total demand across years for each month of the year."""
    monthly_totals = reaggregate(data.market_months, "month_start").withColumn(
        "month", month("month_start")
    )
    return box_stats(
        value_counts(monthly_totals, "demand_qty", ["month"]), ["month"]
    ).withColumnRenamed("value_count", "years")


def seasonal_extremes(data: SalesRollups) -> DataFrame:
    """Return the peak and lowest months of the year and the variation between them, overall and per market."""
    scoped = expand_scopes(data.market_months, "market")
    monthly_totals = reaggregate(
        scoped, "scope", "member", month("month_start").alias("month")
    )
    return (
        monthly_totals.withColumn("mean", mean_quantity())
        .dropna(subset="mean")
        .groupBy("scope", "member")
        .agg(
            min_by("month", struct(-col("mean"), "month")).alias("peak_month"),
            F.max("mean").alias("peak_mean"),
            min_by("month", struct("mean", "month")).alias("low_month"),
            F.min("mean").alias("low_mean"),
            percent(F.max("mean") - F.min("mean"), avg("mean")).alias("variation_pct"),
        )
    )


def seasonality_strength(data: SalesRollups, dimension: str = "category") -> DataFrame:
    """Rank members from most to least seasonal by the coefficient of variation of their month-of-year means."""
    members = data.by_member([dimension], monthly=True).withColumnRenamed(
        "member", dimension
    )
    monthly_totals = reaggregate(members, dimension, month("month_start"))
    strengths = (
        monthly_totals.withColumn("mean", mean_quantity())
        .groupBy(dimension)
        .agg(
            count("mean").cast("int").alias("months"),
            when(avg("mean") > 0, sample_std("mean") / avg("mean")).alias("strength"),
        )
    )
    return with_rank(strengths, ranking_order(dimension, "strength"))


def market_growth(data: SalesRollups, k: int = 20) -> DataFrame:
    """Return the `k` fastest-growing markets between the two latest years.

    A year without sales is forward-filled from the market's last year with sales, so a closed market shows no change.
    """
    yearly = reaggregate(
        data.market_months, "market", year("month_start").alias("year")
    )
    yearly = materialize(yearly.select("market", "year", "total_qty"))
    latest_two_years = yearly.select("year").distinct().orderBy(desc("year")).limit(2)
    comparison_years = latest_two_years.agg(
        F.min("year").alias("previous_year"), F.max("year").alias("latest_year")
    )
    candidate_base_year = when(col("year") <= col("previous_year"), col("year"))
    growth = (
        attach(yearly, comparison_years)
        .filter(col("previous_year") < col("latest_year"))
        .groupBy("market", *comparison_years.columns)
        .agg(
            max_by("total_qty", candidate_base_year).alias("previous_qty"),
            max_by("total_qty", "year").alias("latest_qty"),
        )
        .withColumn("growth_pct", growth_percent("latest_qty", "previous_qty"))
    )
    return top_k(growth, k, ranking_order("market", "growth_pct")).select(
        "market", "rank", *growth.columns[1:]
    )


def top_member_trends(data: SalesRollups, k: int = 5) -> DataFrame:
    """Return monthly totals for the top `k` markets and categories. Months without sales are omitted."""
    keys = ["dimension", "member"]
    monthly_totals = materialize(
        data.by_member(["market", "category"], monthly=True).select(
            *keys, "month_start", "total_qty"
        )
    )
    totals = monthly_totals.groupBy(*keys).agg(F.sum("total_qty").alias("total_qty"))
    top_members = top_k(totals, k, ranking_order(), by=["dimension"]).select(
        *keys, "rank"
    )
    return monthly_totals.join(broadcast(top_members), keys).select(
        *keys, "rank", "month_start", "total_qty"
    )


def total_sales_decomposition(data: SalesRollups) -> DataFrame:
    """Decompose total monthly sales into trend, seasonal index and residual."""
    return timeseries.seasonal_decompose(_total_series(data))


def seasonal_indices(data: SalesRollups) -> DataFrame:
    """Return the multiplicative seasonal index per month of the year, or no rows if sales cannot be decomposed."""
    return (
        total_sales_decomposition(data)
        .select(month("date").alias("month"), "seasonal")
        .dropna()
        .distinct()
    )


def total_sales_autocorrelation(data: SalesRollups) -> DataFrame:
    """Return the autocorrelation and partial autocorrelation of total monthly sales."""
    return timeseries.autocorrelation(_total_series(data))


def _total_series(data: SalesRollups) -> DataFrame:
    return timeseries.resample_months(
        reaggregate(data.market_months, "month_start"), "total_qty", "month_start"
    )
