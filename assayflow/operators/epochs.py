"""Best-epoch selection from trainer log histories.

A trainer logs training entries (fractional epochs, no score) and one
evaluation entry per epoch carrying ``eval_score``.  Per run and fold the
best entry is the earliest maximum in log order: an entry wins only when its
score is strictly above every earlier one, so NaN and minus infinity never
win.  When no score qualifies, the last evaluation entry stands in, with a
NULL score.

Both choices are plain aggregates (``min_by`` / ``max_by`` over an ordering
struct), so they run as a partial aggregate before the shuffle instead of a
window over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_KEYS = ("run_id", "fold")


def evaluation_entries(log: DataFrame) -> DataFrame:
    """Entries carrying a score, with exact copies collapsed."""
    return log.filter(F.col("eval_score").isNotNull()).dropDuplicates()


def best_entries(entries: DataFrame, keys: tuple[str, ...] = LOG_KEYS) -> DataFrame:
    """Per group: ``*keys, best_epoch, best_step, best_score, best_logged_at``.

    ``entries`` carries ``epoch, step, eval_score, logged_at``; log order is
    (logged_at, step).
    """
    score = F.col("eval_score")
    qualifies = ~F.isnan(score) & (score > F.lit(float("-inf")))
    entry = F.struct(F.col("epoch").alias("epoch"), F.col("step").alias("step"),
                     score.alias("score"), F.col("logged_at").alias("logged_at"))
    # Earliest maximum: smallest (-score, logged_at, step) among qualifying entries.
    order_best = F.when(qualifies, F.struct(-score, F.col("logged_at"), F.col("step")))
    order_last = F.struct(F.col("logged_at"), F.col("step"))
    agg = entries.groupBy(*keys).agg(F.min_by(entry, order_best).alias("_best"),
                                     F.max_by(entry, order_last).alias("_last"),
                                     F.count(F.when(qualifies, F.lit(1))).alias("_n_ok"))
    chosen = F.when(F.col("_n_ok") > 0, F.col("_best")).otherwise(F.col("_last"))
    return agg.select(*keys,
                      chosen["epoch"].alias("best_epoch"), chosen["step"].alias("best_step"),
                      F.when(F.col("_n_ok") > 0, chosen["score"]).alias("best_score"),
                      chosen["logged_at"].alias("best_logged_at"))


def snapped_epoch(epoch):
    """The epoch with float noise above an integer removed (e - floor(e) < 1e-9 -> floor(e))."""
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.when(e - F.floor(e) < F.lit(1e-9), F.floor(e).cast("double")).otherwise(e)
