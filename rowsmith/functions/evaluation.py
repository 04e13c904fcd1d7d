"""Helpers that control how Spark evaluates expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that a projection evaluates it exactly once per input row.

    Spark inlines a projected expression into every filter that references it, and may defer it
    until after a later ``explode``. Neither optimization applies to the output of a generator.
    """
    return explode(array(value))


def apply_without_inlining(
    function: Callable[[Column], Column], value: Column
) -> Column:
    """Evaluate ``function(value)`` outside codegen, for large expressions that few rows need.

    The JVM does not JIT-compile generated methods over 8 KB, so a large, rarely used branch slows
    down every row. Spark interprets the body of a lambda instead of generating code for it.
    """
    return transform(array(value), lambda item: function(item))[0]
