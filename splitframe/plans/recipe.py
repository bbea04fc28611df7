"""Apply a list of feature additions and deletions, and track the engineered columns."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from splitframe.errors import InputError, require_choice
from splitframe.operators import features
from splitframe.operators.features import Feature


@dataclass(frozen=True)
class Delete:
    """A recipe step that drops an engineered column. Features derived from it are kept."""

    name: str


Step = Feature | Delete

STEP_KINDS = {
    "log": features.Log,
    "sqrt": features.Sqrt,
    "bins": features.Bins,
    "product": features.Product,
    "ratio": features.Ratio,
    "date_parts": features.DateParts,
    "one_hot": features.OneHot,
    "delete": Delete,
}


def parse_step(config: Mapping[str, object]) -> Step:
    """Build a step from a config such as ``{"kind": "log", "name": "log mass", "column": "mass"}``."""
    fields = dict(config)
    kind = fields.pop("kind", None)
    require_choice("feature kind", kind, STEP_KINDS)
    return STEP_KINDS[kind](**fields)


@dataclass(frozen=True)
class Engineered:
    """A DataFrame and the names of its engineered columns, in insertion order.

    Instances are immutable and start with no features, so feature names never carry over to another dataset.
    """

    data: DataFrame
    features: tuple[str, ...] = ()

    def add(self, feature: Feature) -> "Engineered":
        """Add a feature's columns, replacing existing columns with exactly the same name."""
        columns = feature.columns_for(self.data)
        return Engineered(
            self.data.withColumns(columns),
            tuple(dict.fromkeys((*self.features, *columns))),
        )

    def delete(self, name: str) -> "Engineered":
        """Drop an engineered column. Source columns cannot be dropped."""
        if name not in self.features:
            raise InputError(
                f"{name!r} is not among the engineered columns {list(self.features)}."
            )
        return Engineered(
            self.data.drop(name),
            tuple(feature for feature in self.features if feature != name),
        )


def apply_recipe(df: DataFrame, steps: Iterable[Step]) -> Engineered:
    """Apply the steps in order, each to the output of the previous step."""
    engineered = Engineered(df)
    for step in steps:
        engineered = (
            engineered.delete(step.name)
            if isinstance(step, Delete)
            else engineered.add(step)
        )
    return engineered
