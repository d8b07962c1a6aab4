"""The forecast error measure, as aggregate expressions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when


@dataclass(frozen=True)
class ErrorMetric:
    """Regularized weighted absolute percentage error (WAPE) of forecasts p against actuals y:

        (sum|y - p| + bias_weight * |sum y - sum p|) / (sum|y| + forecast_weight * sum|p| + epsilon)

    The bias term penalizes systematic over- or under-forecasting, and the forecast volume in the
    denominator keeps the error bounded for low-volume series. `baseline` is the mean per-series error
    that corresponds to a score of 1.
    """

    forecast_weight: float = 0.8
    bias_weight: float = 0.2
    epsilon: float = 1e-9
    baseline: float = 0.8775865632406377

    def pooled(self, actual: str, forecast: str) -> Column:
        """Aggregate the error over all rows in the group."""
        abs_error = F.abs(col(actual) - col(forecast))
        volumes = (F.abs(actual), F.abs(forecast))
        return self.of_sums(*map(F.sum, (actual, forecast, abs_error, *volumes)))

    def of_sums(
        self,
        actual: Column,
        forecast: Column,
        abs_error: Column,
        abs_actual: Column,
        abs_forecast: Column,
    ) -> Column:
        """Compute the error from the sums of y, p, |y - p|, |y| and |p|."""
        penalty = abs_error + self.bias_weight * F.abs(actual - forecast)
        return penalty / (
            abs_actual + self.forecast_weight * abs_forecast + self.epsilon
        )

    def of_series(self, actual: str, forecast: str) -> Column:
        """Aggregate like `pooled`, but return 1 for a series with no sales, or null if none were forecast either."""
        has_sales, has_forecast = (
            bool_or(col(name) != 0) for name in (actual, forecast)
        )
        return when(has_sales, self.pooled(actual, forecast)).when(has_forecast, 1.0)

    def score(self, mean_error: Column) -> Column:
        """Convert a mean error to a score relative to the baseline. Higher is better."""
        return self.baseline / (mean_error + self.epsilon)
