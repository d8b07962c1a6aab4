"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often the body or its lambdas reference it.

    A named column does not guarantee this, because the optimizer may inline its expression into a loop.
    """
    return transform(array(value), lambda x: body(x))[0]
