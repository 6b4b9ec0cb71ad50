"""A semantic layer for querying named metrics and dimensions over a star schema."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillstar.operators.joins import drill_across
from tillstar.operators.lookups import lookup


@dataclass(frozen=True)
class Entity:
    """A table in the model. Its metrics can be grouped by its own dimensions and by those of its parents."""

    table: str
    key: str
    dimensions: Mapping[str, Column] = field(default_factory=dict)
    metrics: Mapping[str, Column] = field(default_factory=dict)
    #: Entities this table references. Each foreign key column has the same name as the parent's key.
    parents: Sequence["Entity"] = ()
    #: A table with a similar key distribution that is cheaper to sample for hot keys.
    sample_from: str | None = None


@dataclass(frozen=True)
class MetricModel:
    entities: Sequence[Entity]
    #: Reads a table by name. Called only for the tables that a query needs.
    read: Callable[[str], DataFrame]

    def query(
        self,
        metrics: Sequence[str],
        by: Sequence[str] = (),
        where: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Compute ``metrics`` grouped by the dimensions in ``by``.

        ``where`` maps a dimension to a required value, a list of values, or a function that builds a predicate from its
        column. Each table is aggregated separately, so combining metrics from different tables cannot cause fan-out.
        """
        where = where or {}
        available_metrics = sorted(
            name for entity in self.entities for name in entity.metrics
        )
        if not metrics or not set(metrics) <= set(available_metrics):
            raise ValueError(
                f"Choose metrics from {', '.join(available_metrics)}; got {list(metrics)}"
            )

        aggregates = []
        for entity in self.entities:
            if entity_metrics := [name for name in metrics if name in entity.metrics]:
                df = self._with_dimensions(entity, [*by, *where], entity_metrics)
                for dimension, criterion in where.items():
                    df = df.filter(_matches(col(dimension), criterion))
                aggregates.append(
                    df.groupBy(*by).agg(
                        *(entity.metrics[name].alias(name) for name in entity_metrics)
                    )
                )
        return drill_across(aggregates, by).select(*by, *metrics)

    def _with_dimensions(
        self, entity: Entity, dimensions: Sequence[str], metrics: Sequence[str]
    ) -> DataFrame:
        reachable = {
            name for source in (entity, *entity.parents) for name in source.dimensions
        }
        if unreachable := [name for name in dimensions if name not in reachable]:
            raise ValueError(
                f"{', '.join(metrics)} cannot be split or filtered by {', '.join(unreachable)}"
            )

        entity_cols = {
            name: expr for name, expr in entity.dimensions.items() if name in dimensions
        }
        df = self.read(entity.table).withColumns(entity_cols)
        for parent in entity.parents:
            if parent_cols := [
                expr.alias(name)
                for name, expr in parent.dimensions.items()
                if name in dimensions
            ]:
                parent_df = self.read(parent.table).select(parent.key, *parent_cols)
                df = lookup(
                    df,
                    parent_df,
                    parent.key,
                    entity.key,
                    self.read(entity.sample_from or entity.table),
                )
        return df


def column_dimensions(*names: str) -> dict[str, Column]:
    """Define dimensions that map directly to table columns of the same name."""
    return {name: col(name) for name in names}


def _matches(column: Column, criterion: Any) -> Column:
    if callable(criterion):
        return criterion(column)
    return (
        column.isin(list(criterion))
        if isinstance(criterion, list | tuple | set)
        else column.eqNullSafe(criterion)
    )
