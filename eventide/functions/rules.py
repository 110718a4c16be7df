"""Column expressions for data-defined metric rules.

A rule filter ``{"name", "operation", "value"}`` tests one content field of a
log. ``>``, ``<``, ``>=`` and ``<=`` compare both sides as numbers and fail
when either is not a number; ``=`` and ``!=`` compare text exactly; any other
operation fails. A filter whose field the log does not carry is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.numbers import to_number

# Measures a matched log contributes, and their defaults.
UNDEFINED = "undefined"
SUCCESS_BELOW = 400


def content_value(name) -> Column:
    return F.try_element_at(F.col("content"), name if isinstance(name, Column) else F.lit(name))


def applies(f: Column) -> Column:
    """True when the log carries the filter's field."""
    return F.coalesce(F.map_contains_key(F.col("content"), f["name"]), F.lit(False))


def holds(f: Column) -> Column:
    """True when the log's value satisfies filter struct ``f``."""
    actual = content_value(f["name"])
    a = to_number(actual)
    b = to_number(f["value"])
    numeric = a.isNotNull() & b.isNotNull()
    op = f["operation"]
    result = (F.when(op == ">", numeric & (a > b))
               .when(op == "<", numeric & (a < b))
               .when(op == ">=", numeric & (a >= b))
               .when(op == "<=", numeric & (a <= b))
               .when(op == "=", actual == f["value"])
               .when(op == "!=", actual != f["value"])
               .otherwise(F.lit(False)))
    return F.coalesce(result, F.lit(False))


def all_filters_hold(filters: Column) -> Column:
    """Every applicable filter holds (filters on absent fields are skipped)."""
    return F.forall(filters, lambda f: ~applies(f) | holds(f))


def last_applicable_filter_holds(filters: Column) -> Column:
    """Only the last applicable filter decides; with none, the log matches."""
    applicable = F.filter(filters, applies)
    return F.when(F.size(applicable) == 0, F.lit(True)).otherwise(
        holds(F.element_at(applicable, -1)))


def dimension_values(groupby: Column) -> Column:
    """The content value of each group-by field, 'undefined' when absent."""
    return F.transform(groupby, lambda g: F.coalesce(content_value(g), F.lit(UNDEFINED)))


def response_time() -> Column:
    """Content ``rt`` as a number; 0 when absent, null when present but not a number."""
    text = content_value("rt")
    return F.when(text.isNull(), F.lit(0.0)).otherwise(to_number(text))


def rt_is_usable() -> Column:
    return content_value("rt").isNull() | to_number(content_value("rt")).isNotNull()


def success_flag() -> Column:
    """1 when content ``status`` is a number below 400, else 0."""
    status = to_number(content_value("status"))
    return F.when(status < SUCCESS_BELOW, F.lit(1)).otherwise(F.lit(0))


def hash_key(rule_id: Column, dims: Column) -> Column:
    """Lower-case hex SHA-1 of the rule id followed by its dimension values.

    The parts are joined without a separator, so it is a label only; grouping
    always uses the real columns.
    """
    return F.sha1(F.concat(rule_id.cast("string"), F.array_join(dims, "")))
