"""Ordinary least squares of a measure on one categorical factor, in closed form.

With an intercept, k levels, level sizes n_j, level means m_j and baseline
level b, the least-squares fit is: intercept ``m_b``, effect ``m_j - m_b``,
``SSE = sum_j n_j * var_pop_j``. So the whole fit needs one ``groupBy(level)``
with count / mean / var_pop (partial aggregation, k output rows) and a global
aggregate of those k rows: no design matrix and no data on the driver. The
tail probabilities are computed on the k-row result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import distributions as D
from civicflow.functions.distributions import chi2_2df_upper_p


def _nan_to_null(c):
    return F.when(~F.isnan(c), c)


def level_moments(df: DataFrame, y: str, factor: str) -> DataFrame:
    """Per level: n, mean, var_pop of ``y``; rows with NULL y or level dropped."""
    clean = df.where(F.col(y).isNotNull() & F.col(factor).isNotNull())
    return clean.groupBy(F.col(factor).alias("level")).agg(
        F.count(F.lit(1)).alias("n_j"),
        F.avg(F.col(y).cast("double")).alias("mean_j"),
        F.var_pop(F.col(y).cast("double")).alias("var_j"),
    )


def _fit_table(df: DataFrame, y: str, factor: str, baseline) -> DataFrame:
    """Level moments with the baseline's moments and global fit sums attached."""
    m = level_moments(df, y, factor)
    if baseline is None:
        base = m.agg(F.min("level").alias("b_level"))
        m = m.crossJoin(F.broadcast(base))
    else:
        m = m.withColumn("b_level", F.lit(baseline))
    w_all = Window.partitionBy()  # over the k level rows only
    m = (
        m.withColumn("n", F.sum("n_j").over(w_all))
        .withColumn("k", F.count(F.lit(1)).over(w_all))
        .withColumn("sse", F.sum(F.col("n_j") * F.col("var_j")).over(w_all))
        .withColumn("grand", F.sum(F.col("n_j") * F.col("mean_j")).over(w_all) / F.col("n"))
        .withColumn("ssb", F.sum(F.col("n_j") * F.pow(F.col("mean_j") - F.col("grand"), 2)).over(w_all))
        .withColumn("is_base", F.col("level") == F.col("b_level"))
        .withColumn("n_b", F.max(F.when(F.col("is_base"), F.col("n_j"))).over(w_all))
        .withColumn("mean_b", F.max(F.when(F.col("is_base"), F.col("mean_j"))).over(w_all))
    )
    df_resid = F.col("n") - F.col("k")
    return m.withColumn("df_resid", df_resid).withColumn(
        "s2", F.when((df_resid > 0) & (F.col("sse") > 0), F.col("sse") / df_resid)
    )


def ols_coefficients(df: DataFrame, y: str, factor: str, baseline=None,
                     intercept_name: str = "Intercept") -> DataFrame:
    """One row per term: term, estimate, std_error, t_value, p_value, ci_low, ci_high.

    The baseline level (default: the smallest) becomes the intercept; every
    other level present gets an effect. Statistics that are undefined (no
    residual degrees of freedom, or a perfect fit) are NULL.
    """
    t = _fit_table(df, y, factor, baseline).where(F.col("n_b").isNotNull())
    est = F.when(F.col("is_base"), F.col("mean_b")).otherwise(F.col("mean_j") - F.col("mean_b"))
    var_factor = F.when(F.col("is_base"), 1.0 / F.col("n_b")).otherwise(
        1.0 / F.col("n_j") + 1.0 / F.col("n_b")
    )
    se = F.sqrt(F.col("s2") * var_factor)
    out = t.select(
        F.when(F.col("is_base"), F.lit(intercept_name)).otherwise(F.col("level").cast("string")).alias("term"),
        est.alias("estimate"),
        se.alias("std_error"),
        F.col("df_resid").cast("double").alias("_df"),
    ).withColumn("t_value", F.col("estimate") / F.col("std_error"))
    # The remaining columns are evaluated on k rows with the t distribution.
    out = out.withColumn("p_value", _nan_to_null(D.t_two_sided_p_udf("t_value", "_df")))
    q = _nan_to_null(D.t_quantile_udf(F.lit(0.975), F.col("_df")))
    out = out.withColumn("_q", F.when(F.col("std_error").isNotNull(), q))
    return out.select(
        "term", "estimate", "std_error", "t_value", "p_value",
        (F.col("estimate") - F.col("_q") * F.col("std_error")).alias("ci_low"),
        (F.col("estimate") + F.col("_q") * F.col("std_error")).alias("ci_high"),
    )


def ols_fit_summary(df: DataFrame, y: str, factor: str) -> DataFrame:
    """One row: n, df_model, df_resid, r_squared, adj_r_squared, f_stat,
    f_p_value, log_likelihood, aic, bic."""
    t = _fit_table(df, y, factor, None).limit(1)
    n, k, sse, ssb = F.col("n"), F.col("k"), F.col("sse"), F.col("ssb")
    sst = sse + ssb
    r2 = F.when(sst > 0, 1.0 - sse / sst)
    defined = (n > k) & (sse > 0)
    adj = F.when(defined & (sst > 0), 1.0 - (1.0 - r2) * (n - 1) / (n - k))
    fstat = F.when(defined & (k > 1), (ssb / (k - 1)) / (sse / (n - k)))
    ll = F.when(sse > 0, -n / 2.0 * (F.log(2.0 * math.pi * sse / n) + 1.0))
    out = t.select(
        n.cast("bigint").alias("n"),
        (k - 1).cast("bigint").alias("df_model"),
        (n - k).cast("bigint").alias("df_resid"),
        r2.alias("r_squared"),
        adj.alias("adj_r_squared"),
        fstat.alias("f_stat"),
        ll.alias("log_likelihood"),
        k.alias("_k"),
    )
    out = out.withColumn(
        "f_p_value",
        _nan_to_null(D.f_upper_p_udf(F.col("f_stat"), (F.col("_k") - 1).cast("double"), F.col("df_resid").cast("double"))),
    )
    return out.select(
        "n", "df_model", "df_resid", "r_squared", "adj_r_squared", "f_stat", "f_p_value",
        "log_likelihood",
        (2.0 * F.col("_k") - 2.0 * F.col("log_likelihood")).alias("aic"),
        (F.col("_k") * F.log(F.col("n").cast("double")) - 2.0 * F.col("log_likelihood")).alias("bic"),
    )


_DIAG_SCHEMA = (
    "n bigint, skew double, kurtosis double, omnibus double, omnibus_p double, "
    "jarque_bera double, jarque_bera_p double, durbin_watson double, condition_number double"
)


def skewness_score(skew: float, n: float) -> float:
    """A sample's skewness as a standard normal score, if the population is
    normal (D'Agostino 1970): a Johnson curve with the variance and kurtosis
    that the skewness of ``n`` normal values has."""
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    kurtosis = 18 * (n * n + 27 * n - 70) / (variance * (n + 5) * (n + 7) * (n + 9))
    square = math.sqrt(2 * kurtosis - 2) - 1
    return math.asinh(skew * math.sqrt((square - 1) / (2 * variance))) / math.sqrt(math.log(square) / 2)


def kurtosis_score(kurtosis: float, n: float) -> float:
    """A sample's (Pearson) kurtosis as a standard normal score, if the
    population is normal (Anscombe and Glynn 1983): a chi-square curve with the
    same first three moments, made normal by its cube root."""
    mean = 3 - 6 / (n + 1)
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + (16 / skew + 8 * math.sqrt(1 + 4 / skew**2)) / skew
    ratio = (1 - 2 / freedom) / (1 + (kurtosis - mean) * math.sqrt(2 / (variance * (freedom - 4))))
    unit = 2 / (9 * freedom)
    return (1 - unit - float(np.cbrt(ratio))) / math.sqrt(unit)


def _diagnose(pdf: pd.DataFrame) -> pd.DataFrame:
    """Diagnostics from the residual moments and level counts (one row in)."""
    r = pdf.iloc[0]
    n = float(r["n"])
    skew, kurt = r["skew"], r["kurtosis"]  # kurtosis here is Pearson's (excess + 3)
    out = {"n": int(n), "skew": skew, "kurtosis": kurt}
    ok = n >= 8 and skew is not None and not pd.isna(skew) and not pd.isna(kurt)
    if ok:
        try:
            k2 = skewness_score(skew, n) ** 2 + kurtosis_score(kurt, n) ** 2
        except (ValueError, ZeroDivisionError):
            k2 = math.nan
        jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
        out.update(omnibus=k2, omnibus_p=chi2_2df_upper_p(k2) if k2 == k2 else math.nan,
                   jarque_bera=jb, jarque_bera_p=chi2_2df_upper_p(jb))
    else:
        out.update(omnibus=math.nan, omnibus_p=math.nan, jarque_bera=math.nan, jarque_bera_p=math.nan)
    out["durbin_watson"] = r["dw_num"] / r["dw_den"] if r["dw_den"] else math.nan
    counts = np.asarray(r["level_counts"], dtype=float)
    # X'X of intercept + (k-1) indicators depends only on the level counts.
    k = len(counts)
    xtx = np.zeros((k, k))
    xtx[0, 0] = counts.sum()
    others = counts[1:]
    xtx[0, 1:] = others
    xtx[1:, 0] = others
    xtx[np.arange(1, k), np.arange(1, k)] = others
    eig = np.linalg.eigvalsh(xtx)
    out["condition_number"] = float(math.sqrt(eig[-1] / eig[0])) if eig[0] > 0 else math.nan
    return pd.DataFrame([out])


def ols_diagnostics(df: DataFrame, y: str, factor: str, order_by) -> DataFrame:
    """Residual skew, kurtosis, omnibus and Jarque-Bera tests, Durbin-Watson
    (residuals in ``order_by`` order) and the condition number of X'X.

    Residuals are ``y - mean of its level``, from a join of the k level means
    back to the observations; Durbin-Watson needs a global order, which is
    meant for period totals (a few hundred rows), not raw events.
    """
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    clean = df.where(F.col(y).isNotNull() & F.col(factor).isNotNull())
    means = level_moments(clean, y, factor)
    res = clean.join(F.broadcast(means), clean[factor] == means["level"]).select(
        *order_by, (F.col(y) - F.col("mean_j")).alias("e")
    )
    w = Window.orderBy(*order_by)
    res = res.withColumn("d", F.col("e") - F.lag("e").over(w))
    moments = res.agg(
        F.count(F.lit(1)).alias("n"),
        F.skewness("e").alias("skew"),
        (F.kurtosis("e") + 3.0).alias("kurtosis"),
        F.sum(F.col("d") * F.col("d")).alias("dw_num"),
        F.sum(F.col("e") * F.col("e")).alias("dw_den"),
    )
    counts = means.agg(F.array_sort(F.collect_list(F.struct("level", "n_j"))).alias("lc")).select(
        F.transform("lc", lambda s: s["n_j"]).alias("level_counts")
    )
    one = moments.crossJoin(counts).withColumn("_g", F.lit(0))
    out = one.groupBy("_g").applyInPandas(_diagnose, _DIAG_SCHEMA)
    return out.select(*[
        _nan_to_null(F.col(c)).alias(c) if c != "n" else F.col(c)
        for c in ["n", "skew", "kurtosis", "omnibus", "omnibus_p", "jarque_bera",
                  "jarque_bera_p", "durbin_watson", "condition_number"]
    ])


def ols_factor_plus_trend_forecast(df: DataFrame, y: str, factor: str, x: str, at: float) -> DataFrame:
    """OLS of y on a categorical factor (all levels, via intercept + indicators)
    plus a numeric covariate x; returns per level the fitted value at x = at.

    By the Frisch-Waugh theorem the slope is the pooled within-level slope
    ``sum((x - xbar_j)(y - ybar_j)) / sum((x - xbar_j)^2)`` and each level's
    fitted line passes through its means, so one window over the level groups
    and a global sum give the exact fit.
    """
    clean = df.where(F.col(y).isNotNull() & F.col(factor).isNotNull() & F.col(x).isNotNull())
    w = Window.partitionBy(factor)
    d = clean.select(
        factor,
        F.col(x).cast("double").alias("_x"),
        F.col(y).cast("double").alias("_y"),
    ).withColumn("_xm", F.avg("_x").over(w)).withColumn("_ym", F.avg("_y").over(w))
    slope = d.agg(
        (F.sum((F.col("_x") - F.col("_xm")) * (F.col("_y") - F.col("_ym")))
         / F.sum(F.pow(F.col("_x") - F.col("_xm"), 2))).alias("slope")
    )
    levels = d.groupBy(factor).agg(F.first("_xm").alias("_xm"), F.first("_ym").alias("_ym"))
    return levels.crossJoin(F.broadcast(slope)).select(
        factor,
        (F.col("_ym") + F.col("slope") * (F.lit(float(at)) - F.col("_xm"))).alias("forecast"),
    )


def factor_plus_trend_intervals(df: DataFrame, y: str, factor: str, trend: str, at: float, level: float) -> DataFrame:
    """Per level of ``factor``: the forecast at ``trend = at`` and the bounds
    of its prediction interval, from the fit of ``y`` on both with intercept.

    Around its level's means an observation follows one common slope, so a
    forecast's leverage is ``1 / n_j + (at - mean trend_j)^2 / Sxx``, with the
    sums of squares taken within levels. A slope that the data do not determine
    gives NULL, as do bounds without residual degrees of freedom.
    """
    x, v = F.col(trend).cast("double"), F.col(y).cast("double")
    n = F.count(F.lit(1))
    levels = df.groupBy(factor).agg(
        n.alias("n_j"), F.avg(x).alias("x_j"), F.avg(v).alias("y_j"), (n * F.var_pop(x)).alias("xx"),
        (n * F.var_pop(v)).alias("yy"), (n * F.covar_pop(x, v)).alias("xy"),
    )
    over = Window.partitionBy()  # over the level rows only
    sums = {c: F.sum(c).over(over) for c in ("xx", "yy", "xy")}
    fit = levels.withColumns({**sums, "df": (F.sum("n_j").over(over) - F.count(F.lit(1)).over(over) - 1).cast("double")})
    slope = F.when(F.col("xx") > 0, F.col("xy") / F.col("xx"))
    ahead = F.lit(float(at)) - F.col("x_j")
    sse = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    spread = F.sqrt(sse / F.col("df") * (1 + 1 / F.col("n_j") + ahead * ahead / F.col("xx")))
    fit = fit.select(factor, "df", (F.col("y_j") + slope * ahead).alias("forecast"),
                     F.when((F.col("df") > 0) & (F.col("xx") > 0), spread).alias("spread"))
    width = F.col("spread") * _nan_to_null(D.t_quantile_udf(F.lit((1 + level) / 2), F.greatest("df", F.lit(1.0))))
    return fit.withColumn("width", width).select(
        factor, "forecast", (F.col("forecast") - F.col("width")).alias("lower"), (F.col("forecast") + F.col("width")).alias("upper"))
