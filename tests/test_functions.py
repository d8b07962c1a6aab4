import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from demandloom.functions import classes
from demandloom.functions.codes import parse_code
from demandloom.functions.dates import DAYS_PER_YEAR, horizon_step
from demandloom.functions.numeric import two_places
from demandloom.functions.probability import chi_squared_tail
from demandloom.settings import Calendar


@pytest.fixture
def evaluate(spark):
    """Apply a column function to each tuple of arguments."""

    def run(function, schema, arguments):
        df = spark.createDataFrame(
            [args if isinstance(args, tuple) else (args,) for args in arguments], schema
        )
        return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]

    return run


def test_lifecycle_stage_upper_bounds_are_inclusive(evaluate):
    expected = {
        (-5, False): "New (0-1 yr)",
        (365, False): "New (0-1 yr)",
        (366, False): "Growing (1-3 yrs)",
        (1095, False): "Growing (1-3 yrs)",
        (1096, False): "Mature (3-7 yrs)",
        (2556, False): "Mature (3-7 yrs)",
        (2557, False): "Legacy (7+ yrs)",
        (None, False): "Unknown",
        (None, True): "Discontinued",
        (10, True): "Discontinued",
    }
    stages = evaluate(
        lambda d, ended: classes.lifecycle_stage(d / DAYS_PER_YEAR, ended),
        "d int, e boolean",
        expected,
    )
    assert stages == list(expected.values())


def test_age_band_lower_bounds_are_exclusive(evaluate):
    expected = {
        0.0: None,
        1.0: "0-1yr",
        1.01: "1-3yr",
        100.0: "10+yr",
        101.0: None,
        -1.0: None,
        None: None,
    }
    assert evaluate(classes.age_band, "age double", expected) == list(expected.values())


def test_demand_class_uses_first_matching_rule(evaluate):
    expected = {
        (90.0, 9.99): "Smooth",
        (90.0, 10.0): "Regular",
        (70.0, 30.0): "Intermittent",
        (40.0, 0.0): "Intermittent",
        (39.99, 0.0): "Sporadic",
        (99.0, None): "Intermittent",
        (None, 0.0): "Sporadic",
    }
    assert evaluate(
        classes.demand_class, "activity double, zeros double", expected
    ) == list(expected.values())


def test_rounding_matches_numpy(evaluate):
    values = [0.125, 0.135, 1.015, 2.675, -0.125, 1234.565]
    assert evaluate(two_places, "x double", values) == np.round(values, 2).tolist()


def test_codes_split_at_the_first_hyphen_only(evaluate):
    expected = {
        "M1-P1": ("product", "M1", "P1"),
        "M1-P-1-x": ("product", "M1", "P-1-x"),
        "M1-CAT_2": ("category", "M1", "CAT_2"),
        "M1-XCATX": ("category", "M1", "XCATX"),
        " m1-cat": ("product", " m1", "cat"),
        "M1-": ("product", "M1", ""),
        "M1": ("product", "M1", None),
    }
    parts = evaluate(
        lambda _: struct(*parse_code().values()), "unique_code string", expected
    )
    assert [tuple(row) for row in parts] == list(expected.values())


def test_only_month_starts_inside_the_horizon_have_a_step(evaluate):
    days = [
        date(2024, 10, 1),
        date(2024, 11, 1),
        date(2024, 11, 2),
        date(2025, 10, 1),
        date(2025, 11, 1),
    ]
    assert evaluate(lambda _: horizon_step("day", Calendar()), "day date", days) == [
        None,
        0,
        None,
        11,
        None,
    ]


def test_chi_squared_tail_matches_the_integral_of_the_density(evaluate):
    def integrate_tail(statistic, dof):
        sqrt_x = np.linspace(
            math.sqrt(statistic), math.sqrt(statistic + 200 + 3 * dof), 400_001
        )
        log_density = (
            (dof - 1) * np.log(sqrt_x) - sqrt_x**2 / 2 - (dof / 2 - 1) * math.log(2)
        )
        return np.trapezoid(np.exp(log_density - math.lgamma(dof / 2)), sqrt_x)

    cases = [
        (x, dof)
        for x in (0.01, 1.9, 2.1, 9.0, 60.0, 1200.0)
        for dof in (1, 2, 3, 8, 9, 51)
    ]
    p_values = evaluate(chi_squared_tail, "x double, degrees int", cases)
    np.testing.assert_allclose(
        p_values, [integrate_tail(*case) for case in cases], rtol=1e-7
    )


def test_chi_squared_tail_edge_cases(evaluate):
    assert evaluate(
        chi_squared_tail, "x double, degrees int", [(0.0, 9), (1e9, 9), (None, 0)]
    ) == [1.0, 0.0, None]
