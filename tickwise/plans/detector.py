"""Detector jobs: train all symbols, store the model set, analyse recent trades.

``train_all_models`` fits every symbol in one Spark job (one grouped Pandas
UDF call over all symbols), writes the model set as Parquet and returns it.
``analyze_recent_trades`` loads a stored set, scores the newest trades and
logs the per-symbol report, the counts and the skipped symbols.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import detector, reports
from tickwise.session import checkpoint_root, job_dir, ship_package
from tickwise.sources import tables

log = logging.getLogger(__name__)


def save_models(models: DataFrame, path: str) -> None:
    """Write the model set (one row per symbol, trees included) as Parquet."""
    models.write.mode("overwrite").parquet(path)


def load_models(spark: SparkSession, path: str) -> tuple[DataFrame, bool]:
    """Read a stored model set. A missing store gives no rows and ``False``, not an error."""
    try:
        return spark.read.schema(detector.MODEL_STORE_SCHEMA).parquet(path), True
    except Exception as exc:  # the store does not exist or cannot be read
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        log.warning("no model store at %s: %s", path, exc)
        return spark.createDataFrame([], detector.MODEL_STORE_SCHEMA), False


def _trades(spark: SparkSession, base: str) -> DataFrame:
    return tables.trades_table(spark, base)


def training_slice(spark: SparkSession, base: str) -> DataFrame:
    return detector.training_slice(_trades(spark, base))


def baseline_stats(spark: SparkSession, base: str) -> DataFrame:
    return detector.baseline_stats(training_slice(spark, base))


def scaled_features(spark: SparkSession, base: str) -> DataFrame:
    return detector.scaled_features(training_slice(spark, base))


def scoring_slice(spark: SparkSession, base: str) -> DataFrame:
    """The newest trades to score, materialised once (a bounded top-N) for the steps that reuse it."""
    return _materialised(detector.scoring_slice(_trades(spark, base)))


def _materialised(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def trades_with_baseline(spark: SparkSession, base: str) -> DataFrame:
    return (detector.with_baseline(scoring_slice(spark, base), baseline_stats(spark, base))
                    .select("trade_id", "symbol", "price", "volume", "price_mean", "price_std",
                            "volume_mean", "volume_std"))


def zscore_anomalies(spark: SparkSession, base: str) -> DataFrame:
    z = detector.zscores(detector.with_baseline(scoring_slice(spark, base), baseline_stats(spark, base)))
    return z.select("trade_id", "symbol", "price_z", "volume_z", "price_flag", "volume_flag")


def anomaly_types(spark: SparkSession, base: str) -> DataFrame:
    z = detector.zscores(detector.with_baseline(scoring_slice(spark, base), baseline_stats(spark, base)))
    return detector.zscore_types(z)


def unmodelled_symbols(spark: SparkSession, base: str) -> DataFrame:
    return detector.unmodelled_symbols(scoring_slice(spark, base), training_slice(spark, base))


def trained_models(spark: SparkSession, base: str) -> DataFrame:
    ship_package(spark)
    return detector.train(_trades(spark, base))


def iforest_train(spark: SparkSession, base: str) -> DataFrame:
    return trained_models(spark, base).select(
        "symbol", "n_train", "sample_size", "n_trees", "contamination", "threshold")


def train_all_models(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Fit every symbol, save the set to ``store`` and return the stored rows."""
    store = store or job_dir(spark, "models")
    save_models(trained_models(spark, base), store)
    models, _ = load_models(spark, store)
    return models.select(*detector.MODEL_COLUMNS)


def model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    return train_all_models(spark, base)


def stored_models(spark: SparkSession, base: str) -> DataFrame:
    store = job_dir(spark, "models")
    save_models(trained_models(spark, base), store)
    models, _ = load_models(spark, store)
    return models


def model_store_missing(spark: SparkSession, base: str) -> DataFrame:
    """What loading the model set reports where none was saved, and where training has saved one."""
    saved = job_dir(spark, "models")
    save_models(trained_models(spark, base), saved)
    return model_store_report(spark, "empty", job_dir(spark, "no-models")).unionByName(model_store_report(spark, "saved", saved))


def model_store_report(spark: SparkSession, location: str, path: str) -> DataFrame:
    """One row: whether ``path`` holds a model set, how many models, and the failure if it holds none."""
    models, loaded = load_models(spark, path)
    failure = None if loaded else f"no model set at {path}"
    return models.agg(F.count(F.lit(1)).alias("model_count")).select(
        F.lit(location).alias("location"), F.lit(loaded).alias("loaded"), "model_count",
        F.lit(failure).cast("string").alias("failure"))


def analyze_skipped_symbols(spark: SparkSession, base: str) -> DataFrame:
    """The symbols an analyse run cannot score for lack of a model, and their trades."""
    return detector.skipped_symbols(_trades(spark, base), scoring_slice(spark, base), stored_models(spark, base))


def iforest_score(spark: SparkSession, base: str) -> DataFrame:
    ship_package(spark)
    return detector.forest_scores(scoring_slice(spark, base), stored_models(spark, base))


def detect_anomalies(spark: SparkSession, base: str) -> DataFrame:
    ship_package(spark)
    return detector.detect(scoring_slice(spark, base), stored_models(spark, base))


def anomaly_report(spark: SparkSession, base: str) -> DataFrame:
    return detector.anomaly_report(detect_anomalies(spark, base))


def anomaly_counts(spark: SparkSession, base: str) -> DataFrame:
    return detector.anomaly_counts(detect_anomalies(spark, base))


def detector_label_agreement(spark: SparkSession, base: str) -> DataFrame:
    ship_package(spark)
    scored = scoring_slice(spark, base)
    models = stored_models(spark, base)
    return detector.label_agreement(scored, models, detector.detect(scored, models))


def backtest_detector(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of the trained detector against the labels of the whole stored history."""
    ship_package(spark)
    return detector.backtest(_trades(spark, base), stored_models(spark, base))


def analyze(spark: SparkSession, trades: DataFrame, store: str, symbol: str | None = None,
            limit: int = detector.SCORING_LIMIT) -> DataFrame:
    """The analyse job: score the newest ``limit`` trades (of ``symbol`` if given) with the stored models.

    Logs skipped symbols, the first five anomalies per symbol and the counts;
    returns the detected anomalies. A missing store is reported and gives no rows.
    """
    ship_package(spark)
    models, ok = load_models(spark, store)
    if not ok:
        log.warning("model store %s is missing; nothing analysed", store)
    scored = _materialised(detector.scoring_slice(trades, limit, symbol))
    for row in detector.unmodelled_symbols(scored, models).collect():
        log.info("skipped %s: no model", row["symbol"])
    detected = detector.detect(scored, models)
    for row in detector.anomaly_report(detected).collect():
        log.info("%s #%d %s %s %s", row["symbol"], row["rank"], row["trade_id"], row["score"], row["types_text"])
    for row in detector.anomaly_counts(detected).collect():
        log.info("anomalies %s: %d", row["symbol"] or "total", row["anomaly_count"])
    return detected


def analyze_recent_trades(spark: SparkSession, base: str) -> DataFrame:
    store = job_dir(spark, "models")
    save_models(trained_models(spark, base), store)
    return analyze(spark, _trades(spark, base), store)


def analyze_symbol_trades(spark: SparkSession, base: str, symbol: str | None = None) -> DataFrame:
    trades = _trades(spark, base)
    symbol = symbol if symbol is not None else reports.busiest_symbol(trades)
    store = job_dir(spark, "models")
    save_models(trained_models(spark, base), store)
    return analyze(spark, trades, store, symbol=symbol)
