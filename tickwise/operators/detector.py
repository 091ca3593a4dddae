"""Per-symbol anomaly detector: training slice, baselines, scaler, forest, verdicts.

Training keeps each symbol's oldest ``max_rows`` trades. Trades per symbol and
hour are counted first, so only the hours that hold those trades are numbered,
however long a symbol's history is. Training works on those bounded slices;
statistics tables have one row per symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.money import cents, from_cents
from tickwise.operators import features as feats
from tickwise.operators import iforest
from tickwise.operators.reports import recent_trades
from tickwise.schemas import FEATURES
from tickwise.session import checkpoint_root, python_stage_partitions

MAX_ROWS = 1000
MIN_ROWS = 20
CONTAMINATION = 0.05
N_TREES = 100
SEED = 42
Z_LIMIT = 3.0
SCORING_LIMIT = 100
REPORT_PER_SYMBOL = 5
#: Trades that a forest scores in one go.
SCORE_ROWS = 20_000

BY_TIME = ("timestamp", "trade_id")

MODEL_COLUMNS = ["symbol", "n_train", "contamination", "price_mean", "price_std", "volume_mean",
                 "volume_std", "sample_size", "threshold"]
DETECT_COLUMNS = ["trade_id", "timestamp", "symbol", "price", "volume", "score", "types", "price_z",
                  "volume_z"]


def training_slice(trades: DataFrame, max_rows: int = MAX_ROWS, min_rows: int = MIN_ROWS) -> DataFrame:
    """Each symbol's oldest ``max_rows`` trades numbered by ``seq``; symbols under ``min_rows`` dropped."""
    w = Window.partitionBy("symbol")
    ts = F.col("timestamp")
    rows = trades.withColumn("_hour", F.coalesce(F.unix_date(F.to_date(ts)) * 24 + F.hour(ts), F.lit(-2 ** 31)))
    hours = (rows.groupBy("symbol", "_hour").agg(F.count(F.lit(1)).alias("_n"))
                 .select("symbol", "_hour", F.sum("_n").over(w).alias("_all"),
                         (F.sum("_n").over(w.orderBy("_hour")) - F.col("_n")).alias("_before"))
                 .where((F.col("_all") >= min_rows) & (F.col("_before") < max_rows)))
    return (rows.join(hours, ["symbol", "_hour"], "left_semi")
                .withColumn("seq", F.row_number().over(w.orderBy(*BY_TIME))).where(F.col("seq") <= max_rows)
                .select("trade_id", "symbol", F.col("seq").cast("int").alias("seq"), "timestamp", "price",
                        "volume", "total_value", "is_anomaly"))


def baseline_stats(slice_: DataFrame) -> DataFrame:
    """Per symbol: rows, mean and sample standard deviation of price and volume."""
    price = F.col("price").cast("double")
    volume = F.col("volume").cast("double")
    return slice_.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("int").alias("n_train"),
        from_cents(F.sum(cents(F.col("price"))) / F.count("price")).alias("price_mean"), F.coalesce(F.stddev_samp(price), F.lit(0.0)).alias("price_std"),
        F.avg(volume).alias("volume_mean"), F.coalesce(F.stddev_samp(volume), F.lit(0.0)).alias("volume_std"))


def slice_features(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The filled features of a bounded slice, frames starting at the slice's first row."""
    w = Window.partitionBy("symbol").orderBy(*BY_TIME)
    raw = rows.select("*", *[c.alias(n) for n, c in feats.feature_columns(w).items()])
    return feats.feature_table(raw, keep)


def scaler_stats(filled: DataFrame) -> DataFrame:
    """Per symbol: feature means and population deviations (0 replaced by 1), as arrays."""
    aggs = []
    for f in FEATURES:
        aggs.append(F.avg(f).alias(f"_m_{f}"))
        aggs.append(F.stddev_pop(f).alias(f"_s_{f}"))
    stats = filled.groupBy("symbol").agg(*aggs)
    scale = [F.when(F.col(f"_s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{f}")) for f in FEATURES]
    return stats.select("symbol", F.array(*[F.col(f"_m_{f}") for f in FEATURES]).alias("feature_mean"),
                        F.array(*scale).alias("feature_scale"))


def standardise(filled: DataFrame, scaler: DataFrame) -> DataFrame:
    """Each feature as (value - mean) / scale with the symbol's scaler."""
    j = filled.join(scaler, "symbol")
    cols = [((F.col(f) - F.col("feature_mean")[i]) / F.col("feature_scale")[i]).alias(f)
            for i, f in enumerate(FEATURES)]
    keep = [c for c in filled.columns if c not in FEATURES]
    return j.select(*keep, *cols)


def scaled_features(slice_: DataFrame) -> DataFrame:
    filled = slice_features(slice_)
    return standardise(filled, scaler_stats(filled))


def fit_forests(scaled: DataFrame, n_trees: int = N_TREES, contamination: float = CONTAMINATION,
                seed: int = SEED) -> DataFrame:
    """One forest per symbol: (symbol, sample_size, n_trees, threshold, trees)."""
    forest_cols = ", ".join(f"{c} {t}" for c, t in iforest.FOREST_COLUMNS.items())
    schema = f"symbol string, sample_size int, n_trees int, threshold double, {forest_cols}"
    def fn(pdf):
        return iforest.fit_group(pdf, FEATURES, n_trees, contamination, seed)

    # An explicit partition count keeps adaptive execution from coalescing this
    # small-but-CPU-heavy input into one Python worker; the groupBy reuses it.
    parts = python_stage_partitions(scaled.sparkSession)
    return (scaled.select("trade_id", "symbol", *FEATURES).repartition(parts, "symbol")
                  .groupBy("symbol").applyInPandas(fn, schema))


def train(trades: DataFrame, max_rows: int = MAX_ROWS, min_rows: int = MIN_ROWS,
          n_trees: int = N_TREES, contamination: float = CONTAMINATION, seed: int = SEED) -> DataFrame:
    """The model set: one row per modelled symbol with baseline, scaler and forest.

    The training slice (at most ``max_rows`` rows per symbol) feeds the
    baseline, the scaler and the forests; it is materialised once with a
    reliable checkpoint so the trades are scanned and windowed once, and a
    lost executor recovers it from the checkpoint rather than the scan.
    """
    checkpoint_root(trades.sparkSession)
    slice_ = training_slice(trades, max_rows, min_rows).checkpoint(eager=True)
    filled = slice_features(slice_)
    scaler = scaler_stats(filled)
    forests = fit_forests(standardise(filled, scaler), n_trees, contamination, seed)
    return (baseline_stats(slice_).join(scaler, "symbol").join(forests, "symbol")
            .select("symbol", "n_train", F.lit(contamination).alias("contamination"), "price_mean",
                    "price_std", "volume_mean", "volume_std", "feature_mean", "feature_scale",
                    "sample_size", "n_trees", "threshold", *iforest.FOREST_COLUMNS))


def scoring_slice(trades: DataFrame, limit: int = SCORING_LIMIT, symbol: str | None = None) -> DataFrame:
    """The newest ``limit`` trades overall, or of one symbol."""
    rows = trades if symbol is None else trades.where(F.col("symbol") == F.lit(symbol))
    return recent_trades(rows, limit)


def with_baseline(scored: DataFrame, models: DataFrame) -> DataFrame:
    """Scored trades with their symbol's baseline; trades of unmodelled symbols drop out."""
    base = models.select("symbol", "price_mean", "price_std", "volume_mean", "volume_std")
    return scored.join(base, "symbol")


def _z(x: Column, mean: Column, std: Column) -> Column:
    # Zero deviation: infinitely far if the value differs from the mean, undefined if equal.
    return (F.when(std == 0, F.when(x != mean, F.lit(float("inf"))))
             .otherwise(F.abs(x - mean) / std))


def zscores(with_base: DataFrame, limit: float = Z_LIMIT) -> DataFrame:
    """Absolute z-scores of price and volume against the training baseline, with > limit flags."""
    pz = _z(F.col("price").cast("double"), F.col("price_mean"), F.col("price_std"))
    vz = _z(F.col("volume").cast("double"), F.col("volume_mean"), F.col("volume_std"))
    return (with_base.withColumn("price_z", pz).withColumn("volume_z", vz)
                     .withColumn("price_flag", F.coalesce(F.col("price_z") > limit, F.lit(False)))
                     .withColumn("volume_flag", F.coalesce(F.col("volume_z") > limit, F.lit(False))))


def _types(*pairs: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(flag, F.lit(name)) for flag, name in pairs]))


def zscore_types(z: DataFrame) -> DataFrame:
    """Trades flagged by the z rules alone, with their ordered types."""
    types = _types((F.col("price_flag"), "price"), (F.col("volume_flag"), "volume"))
    return (z.where(F.col("price_flag") | F.col("volume_flag"))
             .select("trade_id", "symbol", types.alias("types"), "price_z", "volume_z"))


def forest_scores(scored: DataFrame, models: DataFrame) -> DataFrame:
    """Forest score and pattern verdict per scored trade of a modelled symbol.

    Features are computed within the scored rows per symbol.
    """
    filled = slice_features(scored.join(models.select("symbol"), "symbol", "left_semi"))
    return score_features(filled, models, scored, {"trade_id": "string", "symbol": "string"})


def score_features(filled: DataFrame, models: DataFrame, trades: DataFrame, keep: dict[str, str],
                   group_rows: int = SCORE_ROWS) -> DataFrame:
    """The ``keep`` columns (name to type) of each feature row with its forest ``score`` and ``pattern`` verdict.

    A symbol's rows meet its model in groups of about ``group_rows``, each with a copy of the
    model. ``trades``, from which the features come, are counted to tell the number of groups.
    """
    groups = (trades.groupBy("symbol").agg(F.ceil(F.count(F.lit(1)) / group_rows).cast("int").alias("_groups")))
    rows = (filled.join(groups, "symbol")
                  .withColumn("_bucket", F.pmod(F.xxhash64("trade_id"), "_groups").cast("int")).drop("_groups"))
    reps = models.join(groups, "symbol").select(
        "symbol", "feature_mean", "feature_scale", "sample_size", "n_trees", "threshold", *iforest.FOREST_COLUMNS,
        F.explode(F.sequence(F.lit(0), F.col("_groups") - 1)).alias("_bucket"))
    parts = python_stage_partitions(filled.sparkSession)
    rows = rows.repartition(parts, "symbol", "_bucket")
    reps = reps.repartition(parts, "symbol", "_bucket")
    schema = ", ".join(f"{name} {kind}" for name, kind in keep.items()) + ", score double, pattern boolean"
    return (rows.groupBy("symbol", "_bucket").cogroup(reps.groupBy("symbol", "_bucket"))
                .applyInArrow(iforest.score_group(FEATURES, list(keep)), schema))


def backtest(trades: DataFrame, models: DataFrame) -> DataFrame:
    """How many labelled anomalies the rules and the forests find in all ``trades``, per modelled symbol.

    Trades that the models were trained on and later ones are counted apart.
    """
    last = training_slice(trades).groupBy("symbol").agg(F.max(F.struct(*BY_TIME)).alias("_last"))
    known = with_baseline(feats.with_features(trades), models).join(last, "symbol")
    judged = zscores(known).select(
        "*", (F.struct(*BY_TIME) <= F.col("_last")).alias("trained_on"),
        F.coalesce("is_anomaly", F.lit(False)).alias("labelled"), (F.col("price_flag") | F.col("volume_flag")).alias("rule"))
    keep = {"symbol": "string", "trained_on": "boolean", "labelled": "boolean", "rule": "boolean"}
    scored = score_features(feats.feature_table(judged, ["trade_id", *keep]), models, trades, keep)
    labelled, rule, found = F.col("labelled"), F.col("rule"), F.col("rule") | F.col("pattern")
    return (scored.groupBy("symbol", "trained_on")
                  .agg(F.count(F.lit(1)).alias("trade_count"), F.count_if(labelled).alias("labelled_count"),
                       F.count_if(rule).alias("rule_detected"), F.count_if(rule & labelled).alias("rule_hits"),
                       F.count_if(found).alias("detected"), F.count_if(found & labelled).alias("hits"))
                  .select("*", F.try_divide("hits", "detected").alias("precision"),
                          F.try_divide("hits", "labelled_count").alias("recall")))


def detect(scored: DataFrame, models: DataFrame, use_forest: bool = True) -> DataFrame:
    """Combined verdict: rows where any rule fires, types ordered pattern, price, volume."""
    z = zscores(with_baseline(scored, models))
    if use_forest:
        s = forest_scores(scored, models).select("trade_id", "score", "pattern")
        z = z.join(s, "trade_id", "left")
    else:
        z = z.withColumn("score", F.lit(None).cast("double")).withColumn("pattern", F.lit(False))
    pattern = F.coalesce(F.col("pattern"), F.lit(False))
    types = _types((pattern, "pattern"), (F.col("price_flag"), "price"), (F.col("volume_flag"), "volume"))
    return (z.withColumn("types", types).where(F.size("types") > 0).select(*DETECT_COLUMNS))


def anomaly_report(detected: DataFrame, per_symbol: int = REPORT_PER_SYMBOL) -> DataFrame:
    """First ``per_symbol`` anomalies of each symbol, newest first, as the analyse job prints them."""
    w = Window.partitionBy("symbol").orderBy(F.col("timestamp").desc(), F.col("trade_id").desc())
    return (detected.withColumn("rank", F.row_number().over(w).cast("int"))
                    .where(F.col("rank") <= per_symbol)
                    .select("symbol", "rank", "trade_id", "timestamp", "price", "volume", "score",
                            F.array_join("types", ", ").alias("types_text")))


def anomaly_counts(detected: DataFrame) -> DataFrame:
    """Detected anomalies per symbol plus a total row whose symbol is null."""
    per = detected.groupBy("symbol").agg(F.count(F.lit(1)).alias("anomaly_count"))
    # A global aggregate always yields one row, so the total exists (0) even
    # when nothing was detected; it reuses the per-symbol exchange.
    total = per.agg(F.coalesce(F.sum("anomaly_count"), F.lit(0)).cast("long").alias("anomaly_count"))
    return per.unionByName(total.select(F.lit(None).cast("string").alias("symbol"), "anomaly_count"))


def label_agreement(scored: DataFrame, models: DataFrame, detected: DataFrame) -> DataFrame:
    """Cross-count of planted label and detector verdict over scored trades with a model."""
    base = scored.join(models.select("symbol"), "symbol", "left_semi")
    hits = detected.select("trade_id", F.lit(True).alias("_hit"))
    return (base.join(hits, "trade_id", "left")
                .select(F.coalesce(F.col("is_anomaly"), F.lit(False)).alias("labelled"),
                        F.coalesce(F.col("_hit"), F.lit(False)).alias("detected"))
                .groupBy("labelled", "detected").agg(F.count(F.lit(1)).alias("trade_count")))


def unmodelled_symbols(scored: DataFrame, modelled: DataFrame) -> DataFrame:
    """Distinct symbols of the scored trades that have no model."""
    return scored.select("symbol").distinct().join(modelled.select("symbol"), "symbol", "left_anti")


def skipped_symbols(trades: DataFrame, scored: DataFrame, modelled: DataFrame) -> DataFrame:
    """Symbols without a model: how many of their trades go unscored, in all and among the ``scored`` ones."""
    newest = scored.groupBy("symbol").agg(F.count(F.lit(1)).alias("newest_skipped"))
    return (trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("skipped_trades"))
                  .join(modelled.select("symbol"), "symbol", "left_anti").join(newest, "symbol", "left")
                  .select("symbol", "skipped_trades", F.coalesce("newest_skipped", F.lit(0)).cast("bigint").alias("newest_skipped")))


MODEL_STORE_SCHEMA = (
    "symbol string, n_train int, contamination double, price_mean double, price_std double, "
    "volume_mean double, volume_std double, feature_mean array<double>, feature_scale array<double>, "
    "sample_size int, n_trees int, threshold double, "
    + ", ".join(f"{c} {t}" for c, t in iforest.FOREST_COLUMNS.items()))


TRAINING_SLICE_SQL = """
SELECT trade_id, symbol, CAST(seq AS INTEGER) AS seq, "timestamp", price, volume, total_value, is_anomaly
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp", trade_id) AS seq,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM trades
) WHERE seq <= 1000 AND n >= 20
"""

BASELINE_STATS_SQL = """
SELECT symbol, CAST(count(*) AS INTEGER) AS n_train,
       CAST(sum(CAST(price * 100 AS BIGINT)) AS DOUBLE) / count(price) / 100 AS price_mean, coalesce(stddev_samp(CAST(price AS DOUBLE)), 0) AS price_std,
       avg(CAST(volume AS DOUBLE)) AS volume_mean, coalesce(stddev_samp(CAST(volume AS DOUBLE)), 0) AS volume_std
FROM (""" + TRAINING_SLICE_SQL + """) GROUP BY symbol
"""

SCORING_SLICE_SQL = """
SELECT trade_id, "timestamp", symbol, price, volume, trade_type, total_value, is_anomaly
FROM trades ORDER BY "timestamp" DESC, trade_id DESC LIMIT 100
"""

TRADES_WITH_BASELINE_SQL = """
SELECT s.trade_id, s.symbol, s.price, s.volume, b.price_mean, b.price_std, b.volume_mean, b.volume_std
FROM (""" + SCORING_SLICE_SQL + """) s JOIN (""" + BASELINE_STATS_SQL + """) b USING (symbol)
"""

ZSCORES_SQL = """
WITH t AS (""" + TRADES_WITH_BASELINE_SQL + """), z AS (
  SELECT trade_id, symbol,
    CASE WHEN price_std = 0 THEN (CASE WHEN CAST(price AS DOUBLE) <> price_mean THEN 'Infinity'::DOUBLE END)
         ELSE abs(CAST(price AS DOUBLE) - price_mean) / price_std END AS price_z,
    CASE WHEN volume_std = 0 THEN (CASE WHEN CAST(volume AS DOUBLE) <> volume_mean THEN 'Infinity'::DOUBLE END)
         ELSE abs(CAST(volume AS DOUBLE) - volume_mean) / volume_std END AS volume_z
  FROM t
)
SELECT trade_id, symbol, price_z, volume_z, coalesce(price_z > 3, false) AS price_flag,
       coalesce(volume_z > 3, false) AS volume_flag
FROM z
"""

ANOMALY_TYPES_SQL = """
SELECT trade_id, symbol,
  list_filter([CASE WHEN price_flag THEN 'price' END, CASE WHEN volume_flag THEN 'volume' END],
              lambda x: x IS NOT NULL) AS types,
  price_z, volume_z
FROM (""" + ZSCORES_SQL + """) WHERE price_flag OR volume_flag
"""

UNMODELLED_SYMBOLS_SQL = """
SELECT DISTINCT symbol FROM (""" + SCORING_SLICE_SQL + """)
WHERE symbol NOT IN (SELECT symbol FROM (""" + TRAINING_SLICE_SQL + """))
"""


SKIPPED_SYMBOLS_SQL = """
SELECT symbol, count(*) AS skipped_trades,
       count(*) FILTER (trade_id IN (SELECT trade_id FROM (""" + SCORING_SLICE_SQL + """))) AS newest_skipped
FROM trades WHERE symbol NOT IN (SELECT symbol FROM (""" + TRAINING_SLICE_SQL + """)) GROUP BY symbol
"""


def _scaled_sql() -> str:
    from tickwise.operators.features import FEATURES_SQL, filled_features_sql

    filled = filled_features_sql(FEATURES_SQL.format(source="(" + TRAINING_SLICE_SQL + ")"))
    stats = ", ".join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}"
                      for c in FEATURES)
    cols = ", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in FEATURES)
    return (f"WITH f AS ({filled}), s AS (SELECT symbol, {stats} FROM f GROUP BY symbol) "
            f"SELECT trade_id, symbol, {cols} FROM f JOIN s USING (symbol)")


SCALED_FEATURES_SQL = _scaled_sql()
