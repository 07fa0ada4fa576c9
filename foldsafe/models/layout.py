"""Mapping of positions in the `features` array to feature names."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import starmap

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, transform

from foldsafe.functions.literals import typed_literal


@dataclass(frozen=True)
class Layout:
    """Feature array layout: numeric features (`numbers`), then one code per entry of `categories`.

    Code n is a column's n-th listed category, and 0 is an unseen one. Trees split directly on the
    codes, which is much cheaper than splitting on one-hot encoded features.
    """

    numbers: Sequence[str]
    categories: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        """The feature names in array order."""
        return [*self.numbers, *self.categories]

    @property
    def indicator_names(self) -> list[str]:
        """The feature names of the one-hot encoded array returned by `indicators`."""
        one_hot_names = [
            f"{name}={value}"
            for name, values in self.categories.items()
            for value in values
        ]
        return [*self.numbers, *one_hot_names]

    def without(self, features: Collection[str]) -> "Layout":
        """Return the layout with the given features dropped."""
        return Layout(
            [name for name in self.numbers if name not in features],
            {
                name: values
                for name, values in self.categories.items()
                if name not in features
            },
        )

    def indicators(self) -> Column:
        """Return the feature array with each category code one-hot encoded."""
        features = col("features")

        def one_hot_encode(index: int, values: Sequence[str]) -> Column:
            codes = typed_literal(list(range(1, len(values) + 1)), "array<float>")
            return transform(
                codes, lambda code: (features[index] == code).cast("float")
            )

        indexed = enumerate(self.categories.values(), len(self.numbers))
        return concat(
            F.slice(features, 1, len(self.numbers)), *starmap(one_hot_encode, indexed)
        )
