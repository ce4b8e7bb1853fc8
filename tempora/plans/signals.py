"""Jobs over labelled heart signals (one sample array per row, 128 samples per second)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.operators import spectral as sp
from tempora.operators.evaluate import test_count
from tempora.operators.windows import global_rank
from tempora.session import run_dir
from tempora.sources.tables import read_table, write_table

RATE = 128.0


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "heart_signals")


def signal_samples_long(spark: SparkSession, data_dir: str, length: int = 1000) -> DataFrame:
    """One row per sample of each signal's prefix; a per-row generator, no shuffle."""
    s = signals(spark, data_dir)
    return (s.select("signal_id", "label",
                     F.posexplode(F.slice("samples", 1, length)).alias("pos", "value"))
             .select("signal_id", "label", F.col("pos").cast("int"),
                     (F.col("pos") / RATE).alias("t"), "value"))


def heart_signal_spectrum(spark: SparkSession, data_dir: str, length: int = 1000) -> DataFrame:
    out = sp.signal_spectrum(signals(spark, data_dir), ["signal_id", "label"], "samples", length,
                             RATE)
    return out.select("signal_id", "label", "k", "freq_hz", "re", "im", "amplitude", "phase")


def wavelet_scalogram(spark: SparkSession, data_dir: str, length: int = 128) -> DataFrame:
    out = sp.wavelet_scalogram(signals(spark, data_dir), ["signal_id", "label"], "samples", length)
    return out.select("signal_id", "label", "scale", "b", "period_s", "magnitude")


def heart_signal_classify(spark: SparkSession, data_dir: str, share: float = 0.2, seed: int = 0,
                          out_dir: str | None = None) -> DataFrame:
    """Learn the class of a signal from its spectrum; predictions for a random share of the signals.

    The test signals are those first in the order of a hash of id and seed, so
    the split does not depend on row order or files. The model and the table of
    test signals per label and prediction are written under ``out_dir``; the
    predictions come from the reloaded model. With no signal left to train on,
    they are null.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IndexToString, StringIndexer
    from pyspark.ml.functions import array_to_vector, vector_to_array

    out_dir = out_dir or run_dir(spark, "heart_signal_classify")
    rows = sp.band_levels(signals(spark, data_dir), "samples", "levels").select(
        "signal_id", "label", array_to_vector("levels").alias("features"), F.xxhash64("signal_id", F.lit(seed)).alias("draw"))
    ranked = global_rank(rows, ["draw", "signal_id"])
    is_test = F.col("rank") < test_count(F.lit(ranked.count()), share)
    train, test = ranked.where(~is_test), ranked.where(is_test)
    if train.isEmpty():
        return test.select("signal_id", "label", F.lit(None).cast("string").alias("predicted"),
                           F.lit(None).cast("double").alias("probability"))
    index = StringIndexer(inputCol="label", outputCol="label_index").fit(train)
    model = LogisticRegression(labelCol="label_index", regParam=0.02).fit(index.transform(train))
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=index.labels)
    PipelineModel([model, names]).write().save(f"{out_dir}/model")
    scored = PipelineModel.load(f"{out_dir}/model").transform(test).select(
        "signal_id", "label", "predicted", F.array_max(vector_to_array("probability")).alias("probability"))
    write_table(scored.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n")), f"{out_dir}/confusion")
    return scored


# DuckDB statement of the result of signal_samples_long, used by the tests.
SIGNAL_SAMPLES_LONG_SQL = """
SELECT signal_id, label, CAST(pos AS INTEGER) AS pos, pos / 128.0 AS t, samples[pos + 1] AS value
FROM (SELECT signal_id, label, samples,
             unnest(range(0, least(1000, len(samples)))) AS pos FROM heart_signals)"""
