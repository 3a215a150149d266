"""Model evaluation: overall metrics, per-market comparison and out-of-time backtesting."""

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, var_pop

from gridpanel.functions.clock import month_start
from gridpanel.market import HOUR_KEY
from gridpanel.models.factors import Factor, collect_factors, factorize, merge_factors
from gridpanel.models.features import Observations
from gridpanel.models.forest import Forest
from gridpanel.models.linear import LinearModel, Solution, least_squares, squared_error
from gridpanel.models.splits import TEST, TRAIN
from gridpanel.session import create_local_dataframe
from gridpanel.storage.workspace import materialize

Model = LinearModel | Forest

# Per-market and backtest fits require more than this many training observations per feature.
OBSERVATIONS_PER_FEATURE = 2


def predict(df: DataFrame, model: Model | None) -> DataFrame:
    """Return each observation's ``actual`` label and ``prediction``. Empty if the model is None."""
    if model is None:
        model = LinearModel(0.0, {})
        df = df.where(lit(False))
    actual = col("label").alias("actual")
    return model.predict(df).select(*HOUR_KEY, "split", actual, "prediction")


def score_models(
    observations: Observations, models: Mapping[str, Model | None]
) -> DataFrame:
    """Compute each model's RMSE and R-squared on the train, test and full datasets in one pass.

    Metrics are null for an empty split or a model that could not be fitted.
    """
    fitted = {name: model for name, model in models.items() if model}
    df = observations.rows
    # Forest prediction requires a join. Apply it last so feature columns are pruned before the join.
    for name, model in sorted(
        fitted.items(), key=lambda item: isinstance(item[1], Forest)
    ):
        df = model.predict(df, f"{name}_prediction")
    mse_exprs = [
        avg((col("label") - col(f"{name}_prediction")) ** 2).alias(name)
        for name in fitted
    ]
    stats_df = df.rollup("split").agg(
        count("*").alias("n"), var_pop("label").alias("spread"), *mse_exprs
    )
    stats_by_split = {row.split or "all": row.asDict() for row in stats_df.collect()}

    def compute_metrics(name: str, split: str) -> tuple:
        stats = stats_by_split.get(split, {"n": 0})
        mse = stats.get(name)
        if mse is None:
            return name, split, stats["n"], None, None
        r2 = 1 - mse / stats["spread"] if stats["spread"] else None
        return name, split, stats["n"], math.sqrt(mse), r2

    return create_local_dataframe(
        df.sparkSession,
        [
            compute_metrics(name, split)
            for name in models
            for split in (TRAIN, TEST, "all")
        ],
        "model string, split string, n bigint, rmse double, r2 double",
    )


def _rmse(fit: Solution, factor: Factor | None) -> float | None:
    return factor and math.sqrt(
        squared_error(factor, fit.intercept, fit.coefficients) / factor.n
    )


def compare_market_models(observations: Observations) -> DataFrame:
    """Compare each market's linear model with the pooled model on that market's test set.

    The observations are scanned once. Per-market models are fitted on the executors from their QR
    factors, and the same factors are merged to fit the pooled model.
    """
    row_threshold = OBSERVATIONS_PER_FEATURE * len(observations.features)
    factors_df = materialize(
        factorize(observations.rows, ["iso", "split"], observations.features)
    )
    pooled_factor = collect_factors(merge_factors(factors_df, ["split"]), "split").get(
        TRAIN
    )
    pooled_fit = pooled_factor and least_squares(pooled_factor)

    def evaluate_market(key: tuple, market_pdf: pd.DataFrame) -> pd.DataFrame:
        factors = {
            row.split: Factor.unpack(row.n, row.factor)
            for row in market_pdf.itertuples()
        }
        train = factors.get(TRAIN)
        test = factors.get(TEST)
        if not train or train.n <= row_threshold:
            return pd.DataFrame()
        market_fit = least_squares(train)
        rmses = (
            _rmse(market_fit, train),
            _rmse(market_fit, test),
            _rmse(pooled_fit, test),
        )
        return pd.DataFrame([(*key, train.n, test.n if test else 0, *rmses)])

    return factors_df.groupBy("iso").applyInPandas(
        evaluate_market,
        "iso string, n_train bigint, n_test bigint, train_rmse double, test_rmse double, "
        "pooled_test_rmse double",
    )


def backtest_by_month(observations: Observations) -> DataFrame:
    """Backtest the linear model on each month, training on all earlier observations.

    A single pass computes one QR factor per calendar month. These are merged cumulatively to form
    the expanding training window.
    """
    features = observations.features
    period_df = observations.rows.withColumn("period", month_start("timestamp"))
    monthly_factors = collect_factors(
        factorize(period_df, ["period"], features), "period"
    )
    rows, train = [], None
    for month, test in sorted(monthly_factors.items()):
        if train and train.n > OBSERVATIONS_PER_FEATURE * len(features):
            rmse = _rmse(least_squares(train), test)
            variance = (
                squared_error(test, test.means[-1], np.zeros(len(features))) / test.n
            )
            rows.append(
                (
                    month,
                    train.n,
                    test.n,
                    rmse,
                    1 - rmse**2 / variance if variance else None,
                )
            )
        train = train + test if train else test
    schema = "month date, n_train bigint, n_test bigint, rmse double, r2 double"
    return create_local_dataframe(period_df.sparkSession, rows, schema)
