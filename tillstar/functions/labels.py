"""CASE WHEN helpers that map values to labels using small static mappings."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Return the value of the first ``(condition, value)`` pair whose condition is true, or ``otherwise``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def translate(
    value: Column, labels: Mapping[Any, Any], otherwise: Any = None
) -> Column:
    """Look up ``value`` in ``labels``, falling back to ``otherwise``."""
    return first_match(
        ((value == key, label) for key, label in labels.items()), otherwise
    )


def label_by_threshold(
    value: Column, labels: Mapping[int, str], otherwise: str
) -> Column:
    """Return the label of the highest threshold that ``value`` meets or exceeds, or ``otherwise``."""
    return first_match(
        (
            (value >= threshold, labels[threshold])
            for threshold in sorted(labels, reverse=True)
        ),
        otherwise,
    )
