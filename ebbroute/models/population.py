"""Estimate a settlement's population from its class and nearby map elements."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    exp,
    explode,
    expr,
    isnull,
    lit,
    log,
    log1p,
    nullif,
    when,
)

from ebbroute.functions.aggregates import total
from ebbroute.functions.cells import CELL, cell_columns
from ebbroute.functions.geometry import has_valid_position
from ebbroute.functions.tags import parse_population, tag
from ebbroute.maps.elements import get_current_elements
from ebbroute.models.regression import fit_ridge, prediction
from ebbroute.operators.lookup import join_summary
from ebbroute.sources.inputs import read_table
from ebbroute.workspace import stage, work_folder

# Baseline population per class. The model learns the factor by which a settlement differs from it.
TYPICAL_POPULATION = {"city": 50_000, "town": 5_000, "village": 500, "hamlet": 50}

# Count features over the 3x3 cells around a settlement, and their resolutions in cells per degree.
NEIGHBOURHOOD_FILTERS = {
    "nodes": "true",
    "facilities": "is_facility",
    "settlements": "place_class IS NOT NULL",
    "cities": "place_class = 'city'",
}
SCALES = (128, 32)

_HOLDOUT_MODULUS = 5


def _typical_population() -> Column:
    baselines = create_map(
        *(lit(item) for entry in TYPICAL_POPULATION.items() for item in entry)
    )
    return baselines[col("place_class")]


def build_settlement_features(elements: DataFrame) -> DataFrame:
    """Return (id, place_class, population, features) for every current settlement node.

    No feature is derived from a population value, which prevents target leakage.
    """
    nodes = get_current_elements(
        elements,
        "node",
        has_valid_position(),
        "lat",
        "lon",
        when(tag("place").isin(*TYPICAL_POPULATION), tag("place")).alias("place_class"),
        nullif(parse_population(), lit(0)).alias("population"),
        tag("amenity").isNotNull().alias("is_facility"),
    )
    node_cells = stage(nodes).withColumn("scale", explode(lit(list(SCALES))))
    node_cells = node_cells.withColumns(cell_columns(col("scale")))

    key = ["scale", *CELL]
    counts = node_cells.groupBy(*key).agg(
        *(
            expr(f"count_if({predicate}) AS {name}")
            for name, predicate in NEIGHBOURHOOD_FILTERS.items()
        )
    )
    for axis in CELL:
        counts = counts.withColumn(
            axis, expr(f"explode(sequence({axis} - 1, {axis} + 1))")
        )
    neighbourhood_counts = counts.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in NEIGHBOURHOOD_FILTERS)
    )

    class_features = [
        expr(f"double(place_class = '{name}')") for name in TYPICAL_POPULATION
    ]
    density_features = [
        log1p(total(name, col("scale") == scale))
        for scale in SCALES
        for name in NEIGHBOURHOOD_FILTERS
    ]
    return (
        join_summary(
            node_cells.filter("place_class IS NOT NULL"), neighbourhood_counts, key
        )
        .groupBy("id", "place_class", "population")
        .agg(array(*class_features, *density_features).alias("features"))
    )


def fit_population_model(settlements: DataFrame) -> LinearRegressionModel | None:
    """Fit on settlements with features and a known population; return None if there are none."""
    return fit_ridge(
        settlements.withColumn("label", log(col("population") / _typical_population())),
        0.01,
    )


def with_estimate(
    settlements: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add the `estimate` predicted from `features`, or the class baseline if `model` is None."""
    return settlements.withColumn(
        "estimate", _typical_population() * exp(prediction(model))
    )


def score_settlements(elements: DataFrame, model_path: str) -> DataFrame:
    """Estimate settlement populations in another map extract using a saved model."""
    model = LinearRegressionModel.load(model_path)
    return with_estimate(build_settlement_features(elements), model).drop("features")


def population_estimate_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Impute the population of settlements whose population tag is missing or unparseable.

    They are otherwise absent from all figures. Every fifth id with a known population is held out
    as the 'test' split for evaluation. The model is saved as `population_model`.
    """
    split = (
        when(isnull("population"), "unlabelled")
        .when(col("id") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    settlements = build_settlement_features(read_table(spark, data_dir, "map_elements"))
    settlements = stage(settlements.withColumn("split", split))
    model = fit_population_model(settlements.filter("split = 'train'"))
    if model is not None:
        model.write().overwrite().save(
            f"{work_folder(spark, output_dir)}/population_model"
        )
    predictions = with_estimate(settlements, model)
    return predictions.select("id", "place_class", "split", "population", "estimate")
