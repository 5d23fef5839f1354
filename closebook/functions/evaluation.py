"""Performance helpers for large column expressions. None of them changes the result."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often or in which branches `body` uses it."""
    return F.transform(F.array(value), body)[0]


def isolate_codegen(column: Column) -> Column:
    """Force Spark to generate a separate method for the column expression.

    Whole-stage codegen emits one method per stage, and the JVM does not JIT-compile methods over 8 kB. With a dozen
    parsers inlined, cleaning is three times slower. Referencing the expression twice triggers subexpression
    elimination, which evaluates it once in a separate method.
    """
    return F.greatest(column, column)


def built_once(build: Callable) -> Callable:
    """Memoize an expression builder per SparkContext, since expressions are tied to the context that created them.

    Building each expression node takes a JVM call, and the cleaning expressions have thousands of nodes.
    """

    @lru_cache(maxsize=16)
    def cached_build(_context: SparkContext, *args: object) -> object:
        return build(*args)

    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
