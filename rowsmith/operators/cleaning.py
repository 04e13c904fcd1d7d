"""Generic DataFrame cleaning steps, and functions to apply them as ordered lists (recipes).

    clean(customers, [Step("strip", "name"), Step("fill_blank", "name", "GUEST")])

All steps except ``drop_duplicates`` are row-level, so a recipe needs at most one shuffle.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, explode, lit, nanvl, when

from rowsmith.functions import numbers, text
from rowsmith.functions.aggregates import total
from rowsmith.functions.columns import column_named
from rowsmith.functions.evaluation import evaluate_once

RECIPE_COLUMN = "recipe"

_TRANSFORMS: dict[str, Callable[[Column], Column]] = {
    "strip": text.strip,
    "title_case": text.title,
    "upper_case": text.upper,
    "lower_case": text.lower,
    "parse_number": numbers.parse_amount,
    "parse_int": numbers.parse_long,
}
_FILLS: dict[str, Callable[[Column, Column], Column]] = {
    "fill_blank": lambda col, value: when(col != "", col).otherwise(
        value.cast("string")
    ),
    "fill_null": coalesce,
}
_FILTERS: dict[str, Callable[[Column, Column], Column]] = {
    "drop_blank": lambda col, _: col != "",
    "drop_null": lambda col, _: col.isNotNull(),
    "drop_below": lambda col, value: nanvl(col, lit(None)) >= value,
}
_NEEDS_VALUE = {*_FILLS, "drop_below"}
_PARSERS = {"parse_number", "parse_int"}
ACTIONS = ("drop_duplicates", *_TRANSFORMS, *_FILLS, *_FILTERS)


@dataclass(frozen=True)
class Step:
    """A cleaning action applied to a single column.

    ===================  ======================================================================
    ``drop_duplicates``  Deduplicate rows on all columns. Takes no column.
    ``strip``            Trim leading and trailing whitespace.
    ``title_case``       Convert the case; likewise ``upper_case`` and ``lower_case``.
    ``parse_number``     Parse as a double, ignoring commas; invalid values become null.
    ``parse_int``        Parse as a 64-bit integer; invalid values become null.
    ``fill_blank``       Replace nulls and empty strings with ``value``.
    ``fill_null``        Replace nulls with ``value``.
    ``drop_blank``       Drop rows where the column is null or an empty string.
    ``drop_null``        Drop rows where the column is null.
    ``drop_below``       Drop rows where the column is null, NaN or less than ``value``.
    ===================  ======================================================================
    """

    action: str
    column: str | None = None
    value: str | float | None = None

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(
                f"Unknown cleaning action {self.action!r}; choose from {ACTIONS}"
            )
        if (self.column is None) != (self.action == "drop_duplicates"):
            raise ValueError(
                "Every action but drop_duplicates takes exactly one column"
            )
        if (self.value is None) == (self.action in _NEEDS_VALUE):
            raise ValueError(
                f"Exactly these actions take a value: {sorted(_NEEDS_VALUE)}"
            )

    @classmethod
    def parse(cls, spec: str) -> "Step":
        """Parse ``action[:column[:value]]``. The value is JSON (e.g. ``50``) or a plain string."""
        action, column, value = (*spec.split(":", 2), None, None)[:3]
        with suppress(TypeError, ValueError):
            value = json.loads(value)
        return cls(action, column, value)

    @property
    def is_filter(self) -> bool:
        return self.action in _FILTERS

    @property
    def cell(self) -> Column:
        return column_named(self.column)

    def keeps(self) -> Column:
        """Return a filter step's predicate: true for rows to keep, false or null otherwise."""
        return _FILTERS[self.action](self.cell, lit(self.value))

    def result(self) -> Column:
        """Return the new column value for a transform or fill step."""
        if self.action in _FILLS:
            return _FILLS[self.action](self.cell, lit(self.value))
        return _TRANSFORMS[self.action](self.cell.cast("string"))

    def apply(self, df: DataFrame, condition: Column | None = None) -> DataFrame:
        """Apply the step to all rows, or only to those matching ``condition``."""
        if self.column is None:
            return df.dropDuplicates()
        if self.is_filter and condition is None:
            return df.filter(self.keeps())
        if self.is_filter:
            # Block predicate pushdown, which would double the expression at each conditional step.
            flagged_df = df.withColumn(
                "_keep", evaluate_once(~condition | self.keeps())
            )
            return flagged_df.filter("_keep").drop("_keep")
        result = (
            self.result()
            if condition is None
            else when(condition, self.result()).otherwise(self.cell)
        )
        return df.withColumn(self.column, result)


DROP_DUPLICATES = Step("drop_duplicates")
Recipes = Mapping[str, Sequence[Step]]


def clean(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the cleaning steps in order."""
    for step in steps:
        df = step.apply(df)
    return df


def clean_by_recipe(df: DataFrame, recipes: Recipes) -> DataFrame:
    """Clean each row with the recipe named in its ``recipe`` column, in a single pass.

    Rows with an unknown recipe are dropped.
    """
    df = df.filter(F.col(RECIPE_COLUMN).isin(*recipes))
    for step, condition in _interleave_steps(recipes):
        df = step.apply(df, condition)
    return df


def clean_by_every_recipe(df: DataFrame, recipes: Recipes) -> DataFrame:
    """Apply every recipe in a single pass, labelling each output row in the ``recipe`` column."""
    return clean_by_recipe(*_fan_out(df, recipes))


def audit_recipes(df: DataFrame, recipes: Recipes) -> DataFrame:
    """Compute audit counts for dropping exact duplicates and then applying each recipe.

    Returns one row per ``recipe`` with ``input_rows``, ``dropped_repeats``, ``output_rows`` and:

    * ``dropped_<column>``: rows whose first failing filter was on that column;
    * ``filled_<column>``: output rows where that column was filled;
    * ``null_<column>``: output rows where that column is null.
    """
    columns = {name: column_named(name) for name in df.columns}
    deduplicated_df = df.groupBy(*columns.values()).agg(count("*").alias("_copies"))
    audit_df, remaining_steps = _fan_out(deduplicated_df, recipes)
    audit_df = audit_df.withColumn("_dropped_by", lit(None).cast("string"))
    dropped_by = F.col("_dropped_by")
    is_retained = dropped_by.isNull()
    metrics = {
        "input_rows": total("_copies"),
        "dropped_repeats": total(F.col("_copies") - 1),
        "output_rows": count_if(is_retained),
    }
    for step, condition in _interleave_steps(remaining_steps):
        step_applies = lit(True) if condition is None else condition
        if step.is_filter:
            fails_filter = step_applies & ~step.keeps().eqNullSafe(True)
            first_failed_column = coalesce(dropped_by, when(fails_filter, step.column))
            audit_df = audit_df.withColumn("_dropped_by", first_failed_column)
            metrics[f"dropped_{step.column}"] = count_if(dropped_by == step.column)
            continue
        if step.action in _FILLS:
            filled_flag = f"filled_{step.column}"
            audit_df = audit_df.withColumn(
                filled_flag, step_applies & ~step.result().eqNullSafe(step.cell)
            )
            metrics[filled_flag] = count_if(is_retained & F.col(filled_flag))
        audit_df = step.apply(audit_df, condition)
    metrics |= {
        f"null_{name}": count_if(is_retained & col.isNull())
        for name, col in columns.items()
    }
    metrics_df = audit_df.groupBy(RECIPE_COLUMN).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    recipes_df = df.sparkSession.tvf.explode(lit(list(recipes))).toDF(RECIPE_COLUMN)
    return recipes_df.join(metrics_df, RECIPE_COLUMN, "left").fillna(0)


def _fan_out(df: DataFrame, recipes: Recipes) -> tuple[DataFrame, Recipes]:
    """Apply the leading transforms shared by all recipes, then replicate each row per recipe.

    Returns the exploded DataFrame and each recipe's remaining steps.
    """

    def is_shared(steps: tuple[Step, ...]) -> bool:
        return len(set(steps)) == 1 and steps[0].action in _TRANSFORMS

    shared_steps = [
        steps[0] for steps in takewhile(is_shared, zip(*recipes.values(), strict=False))
    ]
    exploded_df = clean(df, shared_steps).withColumn(
        RECIPE_COLUMN, explode(lit(list(recipes)))
    )
    return exploded_df, {
        name: steps[len(shared_steps) :] for name, steps in recipes.items()
    }


def _interleave_steps(recipes: Recipes) -> Iterator[tuple[Step, Column | None]]:
    """Yield each distinct step in topological order with its row condition (None for all rows)."""
    sorter = TopologicalSorter()
    for steps in recipes.values():
        for index, step in enumerate(steps):
            sorter.add(step, *steps[:index])
    try:
        ordered_steps = list(sorter.static_order())
    except CycleError as error:
        raise ValueError(
            "Recipes that run together must agree on the order of steps"
        ) from error
    for step in ordered_steps:
        recipe_names = [name for name, steps in recipes.items() if step in steps]
        if len(recipe_names) == len(recipes):
            yield step, None
        elif step.column is None or step.action in _PARSERS:
            raise ValueError(f"Recipes that run together must all have {step}, or none")
        else:
            yield step, F.col(RECIPE_COLUMN).isin(*recipe_names)
