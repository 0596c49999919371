"""The contest metric set as one aggregate pass.

With label y, prediction p (pIC50) and Y, P their values in nM:

* ``rmse`` = sqrt(mean((p - y)^2)), ``mae`` = mean |p - y|;
* ``r2`` = 1 - mean((p - y)^2) / var_pop(y), 0 when y is constant;
* ``rmse_ic50`` = sqrt(mean((Y - P)^2));
* ``A_nrmse`` = rmse_ic50 / (max Y - min Y), divided by 1 when that range is
  at most 1e-12, not capped;
* ``B_r2`` = squared Pearson correlation of y and p, 0 when either is constant;
* ``score`` = 0.4 (1 - min(A_nrmse, 1)) + 0.6 B_r2.

Only pairs with neither side NULL nor NaN count.  A group without such pairs
keeps its row with ``n_pairs`` 0 and NULL metrics.  :func:`metric_partials`
gives the aggregate expressions (use them in any ``groupBy().agg``) and
:func:`metric_columns` the final columns computed from them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayflow.functions.numeric import pic50_to_ic50

METRICS = ("score", "A_nrmse", "B_r2", "rmse_ic50", "rmse", "mae", "r2")


def valid_pair(y: Column, p: Column) -> Column:
    return y.isNotNull() & p.isNotNull() & ~F.isnan(y) & ~F.isnan(p)


def metric_partials(y: Column | str, p: Column | str) -> list[Column]:
    """Aggregate expressions, all over the valid pairs only."""
    y = F.col(y) if isinstance(y, str) else y
    p = F.col(p) if isinstance(p, str) else p
    ok = valid_pair(y, p)
    yv, pv = F.when(ok, y), F.when(ok, p)
    err = pv - yv
    big_y, big_p = pic50_to_ic50(yv), pic50_to_ic50(pv)
    return [
        F.count(F.when(ok, F.lit(1))).alias("n_pairs"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("_mae"),
        F.var_pop(yv).alias("_var_y"),
        F.avg((big_y - big_p) * (big_y - big_p)).alias("_mse_ic50"),
        F.max(big_y).alias("_max_y"),
        F.min(big_y).alias("_min_y"),
        F.covar_pop(yv, pv).alias("_cov"),
        F.stddev_pop(yv).alias("_sd_y"),
        F.stddev_pop(pv).alias("_sd_p"),
    ]


PARTIAL_NAMES = ("_mse", "_mae", "_var_y", "_mse_ic50", "_max_y", "_min_y", "_cov", "_sd_y", "_sd_p")


def metric_columns(prefix: str = "") -> list[Column]:
    """The seven metrics from the partials, named ``prefix + name``."""
    has = F.col("n_pairs") > 0
    rmse = F.sqrt("_mse")
    r2 = F.when(F.col("_var_y") == 0, F.lit(0.0)).otherwise(F.lit(1.0) - F.col("_mse") / F.col("_var_y"))
    rmse_ic50 = F.sqrt("_mse_ic50")
    spread = F.col("_max_y") - F.col("_min_y")
    a_nrmse = rmse_ic50 / F.when(spread <= F.lit(1e-12), F.lit(1.0)).otherwise(spread)
    r = F.coalesce(F.try_divide(F.col("_cov"), F.col("_sd_y") * F.col("_sd_p")), F.lit(0.0))
    b_r2 = r * r
    score = F.lit(0.4) * (F.lit(1.0) - F.least(a_nrmse, F.lit(1.0))) + F.lit(0.6) * b_r2
    named = {"score": score, "A_nrmse": a_nrmse, "B_r2": b_r2, "rmse_ic50": rmse_ic50,
             "rmse": rmse, "mae": F.col("_mae"), "r2": r2}
    return [F.when(has, named[m]).cast("double").alias(prefix + m) for m in METRICS]

