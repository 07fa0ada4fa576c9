"""Genetic programming search for formulas that correlate with the label, across all splits at once.

Each generation is one Spark pass over the distinct input rows. Formulas are evaluated on Arrow
batches, because compiling hundreds of single-use expressions would cost more than running them.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sqrt, try_divide, when

from foldsafe.functions.formulas import ARITY, Formula, count_nodes, evaluate, is_leaf
from foldsafe.operators.splits import IS_FIT, SPLIT
from foldsafe.settings import LABEL
from foldsafe.sources.scratch import materialize

# Search size, fitness penalty per node, and number of formulas to keep.
POPULATION_SIZE = 100
N_GENERATIONS = 5
TOURNAMENT_SIZE = 10
INITIAL_DEPTHS = (2, 4)
PARSIMONY_COEFFICIENT = 0.05
N_BEST_FORMULAS = 10

# Probability of applying each genetic operator when creating an offspring.
GENETIC_OPERATOR_PROBS = {
    "crossover": 0.7,
    "subtree": 0.1,
    "hoist": 0.05,
    "point": 0.1,
    "copy": 0.05,
}

# Round correlations so that floating-point summation order cannot affect the search.
_DECIMALS = 10

NodePath = tuple[int, ...]


@dataclass(frozen=True)
class Candidate:
    """A formula and its absolute correlation with the label."""

    formula: Formula
    correlation: float

    @property
    def fitness(self) -> float:
        """The correlation minus the parsimony penalty."""
        return self.correlation - PARSIMONY_COEFFICIENT * count_nodes(self.formula)


def _parts(formula: Formula, path: NodePath = ()) -> Iterator[tuple[NodePath, Formula]]:
    yield path, formula
    if not is_leaf(formula):
        for index, operand in enumerate(formula[1:], 1):
            yield from _parts(operand, (*path, index))


def _replace_subtree(formula: Formula, path: NodePath, subtree: Formula) -> Formula:
    if not path:
        return subtree
    index = path[0]
    return (
        *formula[:index],
        _replace_subtree(formula[index], path[1:], subtree),
        *formula[index + 1 :],
    )


class _EvolutionState:
    """The current population and all evaluated candidates for one split."""

    def __init__(self, input_cols: Sequence[str], seed: int):
        self.inputs = list(input_cols)
        self.random = random.Random(seed)
        self.measured: dict[Formula, Candidate] = {}
        random_trees = [
            self._new_tree() for _ in range(POPULATION_SIZE - len(input_cols))
        ]
        self.population: list[Formula] = [*input_cols, *random_trees]

    def _leaf(self) -> Formula:
        return self.random.choice([*self.inputs, round(self.random.uniform(-1, 1), 3)])

    def _grow(self, depth: int, leaf_prob: float) -> Formula:
        operation = self.random.choice(list(ARITY))
        leaf_mask = [
            depth == 1 or self.random.random() < leaf_prob
            for _ in range(ARITY[operation])
        ]
        operands = [
            self._leaf() if use_leaf else self._grow(depth - 1, leaf_prob)
            for use_leaf in leaf_mask
        ]
        return (operation, *operands)

    def _new_tree(self) -> Formula:
        """Generate a random tree using the "full" or "grow" method with equal probability."""
        return self._grow(
            self.random.randint(*INITIAL_DEPTHS), self.random.choice([0.0, 0.4])
        )

    def _any_part(self, formula: Formula) -> tuple[NodePath, Formula]:
        return self.random.choice(list(_parts(formula)))

    def _winner(self) -> Formula:
        contenders = self.random.choices(self.population, k=TOURNAMENT_SIZE)
        return max(contenders, key=lambda formula: self.measured[formula].fitness)

    def _child(self) -> Formula:
        parent = self._winner()
        path, subtree = self._any_part(parent)
        match self.random.choices(
            list(GENETIC_OPERATOR_PROBS), list(GENETIC_OPERATOR_PROBS.values())
        )[0]:
            case "crossover":
                subtree = self._any_part(self._winner())[1]
            case "subtree":
                subtree = self._any_part(self._new_tree())[1]
            case "hoist":
                subtree = self._any_part(subtree)[1]
            case "point" if is_leaf(subtree):
                subtree = self._leaf()
            case "point":
                same_arity_ops = [
                    name for name, arity in ARITY.items() if arity == ARITY[subtree[0]]
                ]
                subtree = (self.random.choice(same_arity_ops), *subtree[1:])
        return _replace_subtree(parent, path, subtree)

    def breed(self) -> None:
        """Replace the population with the next generation."""
        self.population = [self._child() for _ in range(POPULATION_SIZE)]

    def unmeasured(self) -> list[Formula]:
        """Return the distinct formulas in the population that have not been evaluated yet."""
        return [
            formula
            for formula in dict.fromkeys(self.population)
            if formula not in self.measured
        ]

    def best(self) -> list[Candidate]:
        """Return the fittest candidates, sorted by descending correlation.

        Constants and formulas with the same correlation as a fitter one are selected last.
        """
        unique, redundant, seen = [], [], {0.0}
        for candidate in sorted(self.measured.values(), key=lambda c: -c.fitness):
            (redundant if candidate.correlation in seen else unique).append(candidate)
            seen.add(candidate.correlation)
        return sorted(
            (unique + redundant)[:N_BEST_FORMULAS],
            key=lambda candidate: -candidate.correlation,
        )


def _evaluate_fitness(
    counts_df: DataFrame,
    input_cols: Sequence[str],
    formulas: Mapping[int, list[Formula]],
) -> dict[tuple[int, int], float]:
    """Compute the absolute correlation of each split's formulas with the label.

    Each row of `counts_df` aggregates `n` input rows, of which `ones` have a positive label.
    """

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records = []
            for split, split_pdf in batch.groupby(SPLIT):
                columns = {name: split_pdf[name].to_numpy(float) for name in input_cols}
                n = split_pdf["n"].to_numpy(float)
                positives = split_pdf["ones"].to_numpy(float)
                totals = n.sum(), positives.sum()
                for index, formula in enumerate(formulas[split]):
                    x = evaluate(formula, columns)
                    moments = (n * x).sum(), (n * x * x).sum(), (positives * x).sum()
                    records.append((split, index, *totals, *moments))
            yield pd.DataFrame(
                records, columns=[SPLIT, "place", "n", "y", "x", "xx", "xy"]
            )

    schema = (
        f"{SPLIT} int, place int, n double, y double, x double, xx double, xy double"
    )
    y, x, xx, xy = (F.sum(name) / F.sum("n") for name in ("y", "x", "xx", "xy"))
    # A variance this small relative to the mean square is floating-point error on a constant.
    variance = when(xx - x * x > 1e-9 * xx + 1e-20, xx - x * x)
    abs_correlation = F.abs(try_divide(xy - x * y, sqrt(variance * y * (1 - y))))
    partial_sums_df = counts_df.mapInPandas(compute_partial_sums, schema)
    correlations_df = (
        partial_sums_df.groupBy(SPLIT, "place")
        .agg(abs_correlation.alias("strength"))
        .dropna()
    )
    return {
        (split, index): round(value, _DECIMALS)
        for split, index, value in correlations_df.collect()
    }


def search_formulas(
    df: DataFrame,
    input_cols: Sequence[str],
    seeds: Mapping[int, int],
    label_col: str = LABEL,
) -> dict[int, list[Candidate]]:
    """Evolve formulas over `input_cols` on each split's training rows, using that split's seed."""
    counts_df = materialize(
        df.where(IS_FIT)
        .groupBy(SPLIT, *input_cols)
        .agg(count("*").alias("n"), F.sum(label_col).alias("ones"))
    )
    states = {split: _EvolutionState(input_cols, seed) for split, seed in seeds.items()}
    for generation in range(1, N_GENERATIONS + 1):
        pending = {split: state.unmeasured() for split, state in states.items()}
        correlations = _evaluate_fitness(counts_df, input_cols, pending)
        for split, state in states.items():
            for index, formula in enumerate(pending[split]):
                state.measured[formula] = Candidate(
                    formula, correlations.get((split, index), 0.0)
                )
            if generation < N_GENERATIONS:
                state.breed()
    return {split: state.best() for split, state in states.items()}
