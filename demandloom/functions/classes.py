"""Product classification rules for lifecycle stages, age bands, demand classes and ABC classes."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, when

# Maximum age in years for each lifecycle stage of products still in production.
ACTIVE_STAGES = {
    "New (0-1 yr)": 1,
    "Growing (1-3 yrs)": 3,
    "Mature (3-7 yrs)": 7,
    "Legacy (7+ yrs)": float("inf"),
}

# Age bands in years, with exclusive lower and inclusive upper bounds.
AGE_BANDS = {
    "0-1yr": (0, 1),
    "1-3yr": (1, 3),
    "3-5yr": (3, 5),
    "5-10yr": (5, 10),
    "10+yr": (10, 100),
}

# Maximum cumulative volume percentage for classes A and B.
ABC_LIMITS = (80, 95)


def lifecycle_stage(age_years: Column, is_discontinued: Column) -> Column:
    stage_cases = (
        when(age_years <= max_age, stage) for stage, max_age in ACTIVE_STAGES.items()
    )
    return coalesce(when(is_discontinued, "Discontinued"), *stage_cases, lit("Unknown"))


def age_band(age_years: Column) -> Column:
    """Return the age band, or null for unlaunched products and placeholder dates in the distant past."""
    band_cases = (
        when((age_years > low) & (age_years <= high), band)
        for band, (low, high) in AGE_BANDS.items()
    )
    return coalesce(*band_cases)


def demand_class(activity_rate: Column, zero_rate: Column) -> Column:
    """Classify a product's demand pattern by its percentages of active months and zero-quantity records."""
    return (
        when((activity_rate >= 90) & (zero_rate < 10), "Smooth")
        .when((activity_rate >= 70) & (zero_rate < 30), "Regular")
        .when(activity_rate >= 40, "Intermittent")
        .otherwise("Sporadic")
    )


def activity_flags(activity_rate: Column, zero_rate: Column) -> Column:
    """Return an array of zero or more activity flags that apply to a product."""
    flags = {
        "full": activity_rate >= 95,
        "low": activity_rate < 50,
        "mostly_zero": zero_rate > 50,
    }
    return array_compact(
        array(*(when(condition, flag) for flag, condition in flags.items()))
    )


def abc_class(
    cumulative_pct: Column, limits: tuple[float, float] = ABC_LIMITS
) -> Column:
    """Assign the ABC class. `cumulative_pct` includes the product, so one that crosses a limit gets the lower class."""
    return (
        when(cumulative_pct <= limits[0], "A")
        .when(cumulative_pct <= limits[1], "B")
        .otherwise("C")
    )
