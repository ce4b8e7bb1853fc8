"""Supervised models on the sales panel: regression solved from aggregates, and pooled tree models."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.operators import evaluate as ev
from tempora.operators.indicators import indicator_table
from tempora.operators.windows import series_window, whole_series
from tempora.plans.sales_features import resolve_catalog
from tempora.session import run_dir
from tempora.sources.sales import CELL, SERIES, sales_panel
from tempora.sources.tables import read_table, stored, write_table

# Catalog variable names and the indicator-table columns they denote.
CATALOG_COLUMNS = {
    "Prod_Sales": "y", "Month_Int": "month", "Weekday": "weekday",
    "Prod_Sales_MA_7": "ma_7", "Prod_Sales_MA_21": "ma_21", "26_EMA": "ema_26",
    "12_EMA": "ema_12", "MACD": "macd", "20_SD": "sd_20", "Upper_BB": "upper_bb",
    "Lower_BB": "lower_bb", "Prod_Sales_ROC": "roc", "Prod_Sales_EMA": "ema_05",
    "Prod_Sales_Momentum": "momentum",
}

FOREST_SEED = 0


def predictive_features(spark: SparkSession, data_dir: str) -> list[str]:
    """Indicator columns the catalog marks predictive (the catalog is a small fixed table)."""
    names = [r["column_name"] for r in
             resolve_catalog(read_table(spark, data_dir, "variable_catalog")).collect()]
    return sorted({CATALOG_COLUMNS[n] for n in names if n in CATALOG_COLUMNS and n != "Prod_Sales"})


def model_frame(spark: SparkSession, data_dir: str, features: list[str] | None = None,
                past: dict[str, Column] | None = None) -> tuple[DataFrame, list[str]]:
    """Indicator table with features lagged one row, null targets dropped, three-way split.

    ``past`` adds columns computed over all rows of the panel, those with null targets included.
    """
    features = features or predictive_features(spark, data_dir)
    panel = sales_panel(spark, data_dir)
    ind = indicator_table(panel, SERIES, "sale_date", "y").withColumn("month", F.month("sale_date"))
    w = series_window(SERIES, "sale_date")
    lagged = ind.select(*CELL, "y", *[F.lag(c, 1).over(w).alias(f"x_{c}") for c in features],
                        *[c.alias(name) for name, c in (past or {}).items()])
    rows = lagged.filter(F.col("y").isNotNull())
    return ev.holdout_split(rows, SERIES, "sale_date"), [f"x_{c}" for c in features]


def scaled_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of y on lagged ema_12 and ema_26 per series, solved from centred moments.

    The fit needs only per-series means, variances and covariances of the
    training rows (partial aggregation, no grouped map). A singular system
    (fewer than 3 training rows or collinear features) gives no rows.
    """
    panel = sales_panel(spark, data_dir)
    ind = indicator_table(panel, SERIES, "sale_date", "y")
    w = series_window(SERIES, "sale_date")
    d = ind.select(*CELL, "y", F.lag("ema_12", 1).over(w).alias("x1"),
                   F.lag("ema_26", 1).over(w).alias("x2"))
    d = d.filter(F.col("y").isNotNull() & F.col("x1").isNotNull() & F.col("x2").isNotNull())
    d = ev.chronological_split(d, SERIES, "sale_date")
    tr_rows = d.filter(F.col("split") == "train")
    m = tr_rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("x1").alias("_m1"), F.avg("x2").alias("_m2"),
        F.avg("y").alias("_my"), F.var_pop("x1").alias("_v1"), F.var_pop("x2").alias("_v2"),
        F.covar_pop("x1", "x2").alias("_c12"), F.covar_pop("x1", "y").alias("_c1y"),
        F.covar_pop("x2", "y").alias("_c2y"))
    det = F.col("_v1") * F.col("_v2") - F.col("_c12") * F.col("_c12")
    ok = (F.col("_n") >= 3) & (det > 1e-12 * F.col("_v1") * F.col("_v2")) & (det > 0)
    coef = m.filter(ok).select(
        *SERIES, "_m1", "_m2", "_my",
        ((F.col("_c1y") * F.col("_v2") - F.col("_c2y") * F.col("_c12")) / det).alias("c1"),
        ((F.col("_c2y") * F.col("_v1") - F.col("_c1y") * F.col("_c12")) / det).alias("c2"))
    coef = coef.withColumn("c0", F.col("_my") - F.col("c1") * F.col("_m1") - F.col("c2") * F.col("_m2"))
    test = d.filter(F.col("split") == "test").join(coef, SERIES)
    return test.select(*CELL, "y", (F.col("c0") + F.col("c1") * F.col("x1") + F.col("c2") * F.col("x2"))
                       .alias("prediction"))


# ---------------------------------------------------------------------------
# One model for all series
# ---------------------------------------------------------------------------

#: Bins of an input between which trees split.
BINS = 64

#: Parts in which a forest draws the rows of one combination of bins.
DRAWS = 16


def _pooled_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Rows of all series with the names of their inputs, stored for repeated passes.

    A series enters by the mean of its training rows, beside the lagged
    predictive features, so a model's size does not follow the number of
    series. Rows with a missing lagged feature (each series' first row) are left
    out.
    """
    frame, xcols = model_frame(spark, data_dir)
    level = F.avg(F.when(F.col("split") == "train", F.col("y"))).over(whole_series(SERIES))
    rows = frame.withColumn("series_mean", F.coalesce(level, F.lit(0.0))).dropna(subset=xcols)
    inputs = ["series_mean", *xcols]
    return stored(rows.select(*CELL, "split", "y", *inputs), "pooled_rows"), inputs


def binning(rows: DataFrame, inputs: list[str], bins: int = BINS) -> PipelineModel:
    """Cuts each input into bins that hold about equally many rows, and joins the bins to a ``features`` vector."""
    names = [f"{c}_bin" for c in inputs]
    cuts = QuantileDiscretizer(inputCols=inputs, outputCols=names, numBuckets=bins, handleInvalid="keep").fit(rows)
    return PipelineModel([cuts, VectorAssembler(inputCols=names, outputCol="features")])


def binned_rows(rows: DataFrame, bins: PipelineModel, label: str, draws: int = 1) -> DataFrame:
    """One row per combination of bins: mean label, number of rows (``weight``) and squared deviations (``within``).

    Trees split between bins only, so they can never part rows that share all
    bins, and such rows count by their mean and number alone. Training then takes
    as long as there are combinations, however many rows were added up. A forest
    draws rows for each of its trees; ``draws`` deals out each combination in so many parts.
    """
    cuts, vector = bins.stages
    names = cuts.getOutputCols()
    part = F.pmod(F.xxhash64(*CELL), F.lit(draws))
    sums = cuts.transform(rows).groupBy(*names, part.alias("part")).agg(
        F.avg(label).alias(label), F.count(F.lit(1)).cast("double").alias("weight"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("within"))
    # bins are in order; without their metadata they are not taken for categories
    ordered = [F.col(c).alias(c, metadata={}) for c in names]
    return vector.transform(stored(sums.select(*ordered, label, "weight", "within"), "binned_rows"))


def pooled_random_forest(spark: SparkSession, data_dir: str, n_trees: int = 100,
                         max_depth: int = 8) -> DataFrame:
    """One MLlib random forest trained on all series at once; predictions for every test and holdout row."""
    rows, inputs = _pooled_rows(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    bins = binning(train, inputs)
    model = RandomForestRegressor(labelCol="y", weightCol="weight", maxBins=BINS, numTrees=n_trees, maxDepth=max_depth, seed=FOREST_SEED).fit(
        binned_rows(train, bins, "y", DRAWS))
    return model.transform(bins.transform(rows.filter(F.col("split") != "train"))).select(*CELL, "split", "y", "prediction")


def cross_val_predict(spark: SparkSession, data_dir: str, folds: int = 5, n_trees: int = 20, max_depth: int = 8) -> DataFrame:
    """Every sales row predicted by a forest that never saw it: each series is cut into contiguous folds.

    For each fold one forest is trained on the other folds of all series. The mean that stands for a series is
    that of its rows outside the fold. Missing lagged features count as 0. Series with fewer rows than folds are
    left out.
    """
    frame, xcols = model_frame(spark, data_dir)
    series = whole_series(SERIES)
    dealt = frame.withColumn("fold", F.ntile(folds).over(series_window(SERIES, "sale_date"))).filter("y IS NOT NULL")
    outside = [F.avg(F.when(F.col("fold") != k, F.col("y"))).over(series).alias(f"mean_{k}") for k in range(1, folds + 1)]
    rows = dealt.select(*CELL, "y", "fold", F.count(F.lit(1)).over(series).alias("_n"), *outside, *[
        F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in xcols]).filter(F.col("_n") >= folds)
    rows = stored(rows, "fold_rows")
    out = None
    for k in range(1, folds + 1):
        others = rows.filter(F.col("fold") != k)
        bins = binning(others, [f"mean_{k}", *xcols])
        model = RandomForestRegressor(labelCol="y", weightCol="weight", maxBins=BINS, numTrees=n_trees, maxDepth=max_depth, seed=FOREST_SEED).fit(
            binned_rows(others, bins, "y", DRAWS))
        part = model.transform(bins.transform(rows.filter(F.col("fold") == k))).select(*CELL, "fold", "y", "prediction")
        out = part if out is None else out.unionByName(part)
    return out


def pooled_gradient_boosting(spark: SparkSession, data_dir: str, rounds: int = 20, max_depth: int = 4, rate: float = 0.3,
                             out_dir: str | None = None) -> DataFrame:
    """Squared-error boosted trees trained on all series at once; predictions for every test and holdout row.

    Under ``out_dir``, ``errors`` holds the RMSE on train and test rows after each
    round, which shows where further rounds stop to help.
    """
    out_dir = out_dir or run_dir(spark, "pooled_gradient_boosting")
    rows, inputs = _pooled_rows(spark, data_dir)
    bins = binning(rows.filter(F.col("split") == "train"), inputs)
    sums = {split: binned_rows(rows.filter(F.col("split") == split), bins, "y") for split in ("train", "test")}
    model = GBTRegressor(labelCol="y", weightCol="weight", maxBins=BINS, maxIter=rounds, maxDepth=max_depth, stepSize=rate, seed=FOREST_SEED).fit(
        sums["train"])
    errors = []
    for split, binned in sums.items():
        within = binned.agg(F.try_divide(F.sum("within"), F.sum("weight"))).first()[0] or 0.0
        errors += [(split, k, (mse + within) ** 0.5) for k, mse in enumerate(model.evaluateEachIteration(binned, "squared"), 1)]
    write_table(spark.createDataFrame(errors, "split string, round int, rmse double"), f"{out_dir}/errors")
    return model.transform(bins.transform(rows.filter(F.col("split") != "train"))).select(*CELL, "split", "y", "prediction")


def pooled_sales_model(spark: SparkSession, data_dir: str, depths: tuple[int, ...] = (3, 5, 7), n_trees: int = 20,
                       out_dir: str | None = None) -> DataFrame:
    """Choose, train, save and reload one forest for all series, and forecast every test and holdout row.

    The forest predicts how far a day lies from the mean of the series' last 14
    values, from the last value, the last four of the same weekday, the calendar
    and the lagged predictive features. Depths are compared on two later periods
    of the training rows. Under ``out_dir``: ``errors`` (RMSE by depth and
    period), ``model`` and ``importance`` (by feature).
    """
    out_dir = out_dir or run_dir(spark, "pooled_sales_model")
    before = series_window(SERIES, "sale_date")
    same_weekday = Window.partitionBy(*SERIES, F.weekday("sale_date")).orderBy("sale_date")
    past = {"last_y": F.last("y", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, -1)),
            "level": F.avg("y").over(before.rowsBetween(-14, -1)),
            "weekday_y": F.avg("y").over(same_weekday.rowsBetween(-4, -1))}
    frame, xcols = model_frame(spark, data_dir, past=past)
    level = F.coalesce("level", "last_y", F.lit(0.0))
    inputs = {"level": level, "last": F.coalesce(F.col("last_y") - level, F.lit(0.0)),
              "same_weekday": F.coalesce(F.col("weekday_y") - level, F.lit(0.0)),
              "weekday": F.weekday("sale_date").cast("double"), "month": F.month("sale_date").cast("double"),
              **{c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in xcols}}
    rows = stored(frame.select(*CELL, "split", "y", (F.col("y") - level).alias("off_level"),
                               F.struct(*[c.alias(n) for n, c in inputs.items()]).alias("x")).select(
        *CELL, "split", "y", "off_level", "x.*"), "pooled_rows")
    train = rows.filter(F.col("split") == "train")

    def fitted(part: DataFrame, depths: tuple[int, ...]) -> dict[int, PipelineModel]:
        bins = binning(part, list(inputs), 32)
        binned = binned_rows(part, bins, "off_level")
        return {depth: PipelineModel([*bins.stages, RandomForestRegressor(
            labelCol="off_level", weightCol="weight", maxBins=BINS, numTrees=n_trees, maxDepth=depth, seed=FOREST_SEED).fit(binned)])
            for depth in depths}

    first, last = train.agg(F.min("sale_date"), F.max("sale_date")).first()
    ends = [first + (last - first) * share for share in (0.6, 0.8, 1.0)]
    errors = []
    for start, end in zip(ends, ends[1:]):
        known, later = train.filter(F.col("sale_date") <= start), train.filter(F.col("sale_date").between(
            start + dt.timedelta(days=1), end))
        for depth, model in fitted(known, depths).items():
            rmse = model.transform(later).agg(
                F.sqrt(F.avg(F.pow(F.col("off_level") - F.col("prediction"), 2)))).first()[0]
            errors.append((depth, start, end, rmse))
    write_table(spark.createDataFrame(errors, "depth int, fitted_until date, scored_until date, rmse double"), f"{out_dir}/errors")
    best = min(depths, key=lambda d: sum(e[3] or 0.0 for e in errors if e[0] == d))
    model = fitted(train, (best,))[best]
    model.write().save(f"{out_dir}/model")
    importance = list(zip(inputs, map(float, model.stages[-1].featureImportances.toArray())))
    write_table(spark.createDataFrame(importance, "feature string, importance double"), f"{out_dir}/importance")
    scored = PipelineModel.load(f"{out_dir}/model").transform(rows.filter(F.col("split") != "train"))
    return scored.select(*CELL, "split", "y", (F.col("level") + F.col("prediction")).alias("prediction"))
