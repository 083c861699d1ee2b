"""Graph and learning jobs over the catalogue."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.catalogue import COMPANIES, GENRES
from reelhouse.functions.casts import utc_year
from reelhouse.functions.lists import element_names, parse_list
from reelhouse.operators.components import connected_components, star_edges
from reelhouse.plans.catalogue_reports import film_rows


def company_collaboration_components(typed: DataFrame) -> DataFrame:
    """Clusters of production company ids linked by appearing on the same film row.

    One row per company id found on any row: component_id (smallest id in the
    cluster) and component_size.
    """
    # Repeated rows add no new links, so rows are not deduplicated (that would
    # shuffle whole rows, text columns included, for nothing).
    companies = typed.select(F.transform(parse_list(COMPANIES), lambda e: e.getField("id")).alias("ids"))
    nodes = companies.select(F.explode("ids").alias("node")).where(F.col("node").isNotNull()).distinct()
    found = connected_components(nodes, star_edges(companies, "ids"))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return found.join(sizes, "component").select(
        F.col("node").alias("production_company_id"), F.col("component").alias("component_id"), "component_size"
    )


def popularity_features(typed: DataFrame) -> DataFrame:
    """One row per film row with an id: genre names, budget, runtime, year and the label."""
    rows = film_rows(typed, keep=["id", "title", "popularity", "genres", "budget", "runtime", "release_date"])
    budget = F.col("budget").cast("double")
    return rows.select(
        "id",
        "title",
        "popularity",
        element_names(parse_list(GENRES)).alias("genre_names"),
        F.log1p(F.greatest(F.coalesce(budget, F.lit(0.0)), F.lit(0.0))).alias("log_budget"),
        F.when(budget.isNull() | (budget <= 0), 1.0).otherwise(0.0).alias("budget_unknown"),
        F.coalesce(F.when(~F.isnan("runtime"), F.col("runtime")), F.lit(0.0)).alias("runtime_min"),
        F.when(F.col("runtime").isNull() | F.isnan("runtime"), 1.0).otherwise(0.0).alias("runtime_unknown"),
        F.coalesce(utc_year("release_date").cast("double"), F.lit(0.0)).alias("year"),
        F.when(F.col("release_date").isNull(), 1.0).otherwise(0.0).alias("year_unknown"),
        # A stable split: about one film in five is held out for evaluation.
        (F.abs(F.xxhash64("id")) % 5 == 0).alias("held_out"),
    )


def popularity_prediction(typed: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """Fit a linear model of popularity on genres, budget, runtime and year; score every film row.

    Trained on rows with a finite popularity outside the held-out fifth; returns
    id, title, popularity, predicted_popularity and held_out for every row.
    """
    features = popularity_features(typed)
    train = features.where(~F.col("held_out") & F.col("popularity").isNotNull() & ~F.isnan("popularity"))
    pipeline = Pipeline(
        stages=[
            # Hashed names need no vocabulary, so none is gathered or cut short.  With the default
            # number of slots, no two of the catalogue's genres share one.
            HashingTF(inputCol="genre_names", outputCol="genre_vec", binary=True),
            VectorAssembler(
                inputCols=["genre_vec", "log_budget", "budget_unknown", "runtime_min", "runtime_unknown", "year", "year_unknown"],
                outputCol="features",
            ),
            LinearRegression(featuresCol="features", labelCol="popularity", predictionCol="predicted_popularity",
                             regParam=reg_param, elasticNetParam=0.0, standardization=True),
        ]
    )
    model = pipeline.fit(train)
    return model.transform(features).select("id", "title", "popularity", "predicted_popularity", "held_out")
