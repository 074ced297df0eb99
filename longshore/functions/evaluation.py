"""Evaluation hints for expensive Spark expressions. They do not affect the result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark's common subexpression elimination does not apply inside conditional branches or lambdas.
    """
    return F.get(F.transform(F.array(value), body), 0)


def isolate_codegen(value: Column) -> Column:
    """Wrap an expression so that its projection is excluded from whole-stage codegen.

    Whole-stage codegen turns a wide projection into one Java method, and the JVM does not
    JIT-compile methods over 8,000 bytes. A projection containing a lambda is compiled separately,
    into small methods.
    """
    return let(value, lambda x: x)
