"""Term names and fitted effects for the levels of categorical columns."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def level_name(factor: str) -> Column:
    """Return the model term name for a row's level of a categorical column, e.g. 'band=1-9' or 'band is null'."""
    return F.coalesce(
        F.concat(F.lit(f"{factor}="), F.col(factor).cast("string")),
        F.lit(f"{factor} is null"),
    )


def constant(value, data_type: str) -> Column:
    """Build a nested literal from JSON, which Spark parses once, to avoid one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sum_of_effects(
    factors: Iterable[str],
    models: Sequence[Mapping[str, float]],
    model_index: Column | int = 0,
) -> Column:
    """Return a model's 'intercept' plus each factor's effect, looked up by `level_name` (0 if absent).

    `model_index` selects each row's model. Indexing into lookup tables keeps the generated code
    size independent of the number of models, and therefore small enough for the JVM to compile.
    """
    total = constant([model["intercept"] for model in models], "array<double>")[
        model_index
    ]
    for factor in factors:
        prefix, level = f"{factor}=", F.col(factor).cast("string")
        null_effects = [model.get(f"{factor} is null", 0.0) for model in models]
        level_effects = [
            {
                k.removeprefix(prefix): v
                for k, v in model.items()
                if k.startswith(prefix)
            }
            for model in models
        ]
        effect = F.coalesce(
            constant(level_effects, "array<map<string,double>>")[model_index][level],
            F.lit(0.0),
        )
        total += F.when(
            level.isNull(), constant(null_effects, "array<double>")[model_index]
        ).otherwise(effect)
    return total
