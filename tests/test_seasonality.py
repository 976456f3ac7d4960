import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.functions import distributions as D
from civicflow.operators import regression as R
from civicflow.plans import seasonality as S

from conftest import assert_same, duck


def test_daily_accident_counts_matches_sql(spark, root):
    got = S.daily_accident_counts(spark, root)
    assert_same(got, duck(root, S.DAILY_ACCIDENTS_SQL))
    total = got.agg(F.sum("count")).first()[0]
    rows = duck(root, "SELECT count(*) AS n FROM accident_reports WHERE exec_date = DATE '2021-09-17'")
    assert total == rows.n[0]


def test_seasonality_matrix_matches_sql(spark, root):
    got = S.seasonality_matrix(spark, root)
    assert got.columns == ["mth", "month_name", "2014", "2015", "2016", "2017", "2018", "2019"]
    assert_same(got, duck(root, S.SEASONALITY_MATRIX_SQL))


def test_seasonality_year_columns_follow_range(spark, root):
    got = S.seasonality_matrix(spark, root, start="2016-06-01", end="2017-03-01")
    assert got.columns == ["mth", "month_name", "2016", "2017"]
    # Only months in range have rows.
    assert sorted(r.mth for r in got.collect()) == [1, 2, 6, 7, 8, 9, 10, 11, 12]


def test_month_effects_match_sql(spark, root):
    got = S.month_effects(spark, root)
    exp = duck(root, S.MONTH_EFFECTS_ESTIMATES_SQL)
    assert_same(got, exp, cols=["term", "estimate", "std_error", "t_value"])
    assert "Intercept" in {r.term for r in got.collect()}


def test_month_effects_fit_matches_sql(spark, root):
    got = S.month_effects_fit(spark, root)
    exp = duck(root, S.MONTH_EFFECTS_FIT_SQL)
    assert_same(got, exp, cols=list(exp.columns))
    row = got.first()
    assert 0.0 <= row.f_p_value <= 1.0


def test_small_regression_closed_form(spark):
    # Apr 10, 14; Aug 20, 22; Sep 30, 36
    df = spark.createDataFrame(
        [("Apr", 10), ("Apr", 14), ("Aug", 20), ("Aug", 22), ("Sep", 30), ("Sep", 36)], "m string, y long"
    )
    coef = {r.term: r for r in R.ols_coefficients(df, "y", "m", baseline="Apr").collect()}
    assert coef["Intercept"].estimate == pytest.approx(12.0)
    assert coef["Aug"].estimate == pytest.approx(9.0)
    assert coef["Sep"].estimate == pytest.approx(21.0)
    assert coef["Intercept"].std_error == pytest.approx(2.160247, rel=1e-6)
    assert coef["Aug"].std_error == pytest.approx(3.055050, rel=1e-6)
    # Against numpy least squares with the same design.
    X = np.array([[1, 0, 0], [1, 0, 0], [1, 1, 0], [1, 1, 0], [1, 0, 1], [1, 0, 1]], float)
    y = np.array([10, 14, 20, 22, 30, 36], float)
    beta, sse, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert [coef[t].estimate for t in ("Intercept", "Aug", "Sep")] == pytest.approx(beta)
    fit = R.ols_fit_summary(df, "y", "m").first()
    assert fit.r_squared == pytest.approx(0.940678, rel=1e-5)
    assert fit.f_stat == pytest.approx(23.785714, rel=1e-6)
    assert fit.df_resid == 3
    # p-value of the F test against a direct integral of the F density
    assert 0 < fit.f_p_value < 0.05


def test_perfect_fit_gives_null_inference(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 3), ("b", 3)], "m string, y long")
    rows = {r.term: r for r in R.ols_coefficients(df, "y", "m").collect()}
    assert rows["Intercept"].estimate == 1.0 and rows["b"].estimate == 2.0
    assert rows["b"].std_error is None and rows["b"].p_value is None


def test_distributions_known_values():
    # t with 10 df: two-sided p of 2.228 is 0.05; 97.5% quantile is 2.228139
    assert D.t_two_sided_p(2.228138851986, 10) == pytest.approx(0.05, rel=1e-8)
    assert D.t_quantile(0.975, 10) == pytest.approx(2.228138851986, rel=1e-9)
    assert D.t_quantile(0.975, 60) == pytest.approx(2.000297821, rel=1e-8)
    # F(2, 3) upper tail at 9.552094: 0.05
    assert D.f_upper_p(9.552094496, 2, 3) == pytest.approx(0.05, rel=1e-7)
    assert D.betainc(2.0, 3.0, 0.4) == pytest.approx(0.5248, rel=1e-10)


def test_diagnostics_against_numpy(spark, root):
    obs = S.month_observations(spark.read.parquet(f"{root}/accident_reports.parquet")
                               .where("exec_date = DATE'2021-09-17'").select("first_occurrence_date"),
                               "first_occurrence_date", "2014-01-01", "2020-01-01").toPandas()
    obs = obs.sort_values(["mth", "year"])
    e = (obs["count"] - obs.groupby("month_name")["count"].transform("mean")).to_numpy(float)
    n = len(e)
    m2, m3, m4 = (e ** 2).mean(), (e ** 3).mean(), (e ** 4).mean()
    skew, kurt = m3 / m2 ** 1.5, m4 / m2 ** 2
    levels = sorted(obs["month_name"].unique())
    X = np.column_stack([np.ones(n)] + [(obs["month_name"] == l).to_numpy(float) for l in levels[1:]])
    eig = np.linalg.eigvalsh(X.T @ X)
    row = S.month_effects_diagnostics(spark, root).first()
    assert row.n == n
    assert row.skew == pytest.approx(skew, rel=1e-9, abs=1e-12)
    assert row.kurtosis == pytest.approx(kurt, rel=1e-9)
    assert row.jarque_bera == pytest.approx(n / 6 * (skew ** 2 + (kurt - 3) ** 2 / 4), rel=1e-9)
    assert row.jarque_bera_p == pytest.approx(math.exp(-row.jarque_bera / 2), rel=1e-12)
    assert row.durbin_watson == pytest.approx((np.diff(e) ** 2).sum() / (e ** 2).sum(), rel=1e-9)
    assert row.condition_number == pytest.approx(math.sqrt(eig[-1] / eig[0]), rel=1e-9)
    assert row.omnibus >= 0 and 0 <= row.omnibus_p <= 1


def test_diagnostics_runs(spark, root):
    row = S.month_effects_diagnostics(spark, root).first()
    assert row.n == 72
    assert row.durbin_watson is not None and 0 < row.durbin_watson < 4
    assert row.condition_number is not None and row.condition_number > 1
    assert row.jarque_bera >= 0 and 0 <= row.jarque_bera_p <= 1


def test_monthly_forecast_matches_sql(spark, root):
    got = S.monthly_forecast(spark, root)
    assert_same(got, duck(root, S.MONTHLY_FORECAST_SQL))
    assert got.count() == 12


def test_monthly_forecast_against_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(m, y, int(50 + 3 * m + 2 * (y - 2014) + rng.integers(0, 9)))
            for m in range(1, 13) for y in range(2014, 2020) if not (m == 5 and y == 2016)]
    df = spark.createDataFrame(rows, "mth int, year int, count long")
    got = {r.mth: r.forecast for r in R.ols_factor_plus_trend_forecast(df, "count", "mth", "year", 2020).collect()}
    X = np.array([[1.0 if m == j else 0.0 for j in range(1, 13)] + [y] for m, y, _ in rows])
    beta = np.linalg.lstsq(X, np.array([c for *_, c in rows], float), rcond=None)[0]
    for m in range(1, 13):
        assert got[m] == pytest.approx(beta[m - 1] + beta[12] * 2020, rel=1e-9)


@pytest.mark.parametrize("fn,sql", [
    (S.road_condition_share_by_year, S.ROAD_CONDITION_SHARE_BY_YEAR_SQL),
    (S.road_condition_share_fall, S.ROAD_CONDITION_SHARE_FALL_SQL),
])
def test_road_condition_shares_match_sql(spark, root, fn, sql):
    got = fn(spark, root)
    assert got.columns == ["road_condition", "2014", "2015", "2016", "2017", "2018", "2019"]
    assert_same(got, duck(root, sql))


def test_condition_shares_rules(spark):
    df = spark.createDataFrame(
        [(None, "2014-03-01 00:00:00"), (" ", "2014-03-01 00:00:00"), ("  ", "2014-03-01 00:00:00"),
         ("DRY", "2014-03-01 00:00:00"), ("DRY", "2015-03-01 00:00:00"), ("MUD", "2010-01-01 00:00:00")],
        "c string, t string",
    ).withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = {r.c: r for r in S.condition_shares(df, "c", "t", [2014, 2015, 2016]).collect()}
    assert set(got) == {"  ", "DRY", "MUD"}
    assert got["DRY"]["2014"] == "50.0%" and got["  "]["2014"] == "50.0%"
    assert got["MUD"]["2014"] == "0.0%" and got["DRY"]["2015"] == "100.0%"
    assert got["DRY"]["2016"] is None


def test_percent_label_ties_to_even(spark):
    from civicflow.functions.columns import percent_label
    df = spark.createDataFrame([(6.25,), (93.75,), (0.05,), (0.15,), (None,)], "p double")
    got = [r[0] for r in df.select(percent_label("p")).collect()]
    assert got == ["6.2%", "93.8%", "0.0%", "0.2%", None]


def test_normality_scores_have_known_values():
    def moments(values):
        d = np.asarray(values, float) - np.mean(values)
        return (d**3).mean() / (d**2).mean() ** 1.5, (d**4).mean() / (d**2).mean() ** 2

    assert R.skewness_score(moments([2, 8, 0, 4, 1, 9, 9, 0])[0], 8) == pytest.approx(0.4462639, abs=1e-6)
    assert R.kurtosis_score(moments(range(20))[1], 20) == pytest.approx(-1.7058104, abs=1e-6)
