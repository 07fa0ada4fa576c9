"""Small arithmetic formulas: an input's name, a constant, or an operation with its operands."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

Formula = str | float | Sequence

# A division by something this close to zero gives 1, and a root is taken of the magnitude.
MIN_DIVISOR = 0.001

ARITY = {"add": 2, "sub": 2, "mul": 2, "div": 2, "sqrt": 1, "tanh": 1}

_SQL_TEMPLATES = {
    "add": "({0} + {1})",
    "sub": "({0} - {1})",
    "mul": "({0} * {1})",
    "div": f"if(abs({{1}}) > {MIN_DIVISOR}D, try_divide({{0}}, {{1}}), 1D)",
    "sqrt": "sqrt(abs({0}))",
    "tanh": "tanh({0})",
}


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    safe = np.abs(divisor) > MIN_DIVISOR
    return np.where(safe, dividend / np.where(safe, divisor, 1.0), 1.0)


_NUMPY_OPERATORS = {
    "add": np.add,
    "sub": np.subtract,
    "mul": np.multiply,
    "div": _safe_divide,
    "sqrt": lambda value: np.sqrt(np.abs(value)),
    "tanh": np.tanh,
}


def is_leaf(formula: Formula) -> bool:
    """Tell an input or a constant from an operation."""
    return isinstance(formula, str | float)


def count_nodes(formula: Formula) -> int:
    """Count the operations, inputs and constants."""
    return 1 if is_leaf(formula) else 1 + sum(map(count_nodes, formula[1:]))


def as_text(formula: Formula) -> str:
    """Write a formula like `div(age,sqrt(unit_fare))`."""
    if is_leaf(formula):
        return str(formula)
    return f"{formula[0]}({','.join(map(as_text, formula[1:]))})"


def _to_sql(formula: Formula) -> str:
    if is_leaf(formula):
        return f"`{formula}`" if isinstance(formula, str) else f"{formula}D"
    return _SQL_TEMPLATES[formula[0]].format(*map(_to_sql, formula[1:]))


def as_column(formula: Formula) -> Column:
    """Compute a formula from the columns that its inputs name."""
    return expr(_to_sql(formula))


def evaluate(formula: Formula, inputs: Mapping[str, np.ndarray]) -> np.ndarray | float:
    """Compute a formula on a batch of rows."""
    if is_leaf(formula):
        return inputs[formula] if isinstance(formula, str) else formula
    return _NUMPY_OPERATORS[formula[0]](
        *[evaluate(operand, inputs) for operand in formula[1:]]
    )
