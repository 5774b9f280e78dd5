"""DuckDB SQL equivalents of the queries in ``griya.queries.models`` that do not require a fitted model."""

REGRESSION_METRICS = """
SELECT run_version, model, scenario, count(*) AS n_scored,
       CASE WHEN count(DISTINCT harga) > 1
            THEN round(1 - sum(pow(error, 2)) / sum(pow(harga - mean_price, 2)), 4) END AS r2,
       round(avg(abs(error)) / 1e6, 2) AS mae_million,
       round(sqrt(avg(pow(error, 2))) / 1e6, 2) AS rmse_million,
       round(100 * avg(abs(error) / harga), 2) AS mape_pct
FROM (
    SELECT *, harga - (exp(pred_log) - 1) AS error,
           avg(harga) OVER (PARTITION BY run_version, model, scenario) AS mean_price
    FROM (SELECT DISTINCT * FROM prediction_log)
    WHERE harga > 0 AND isfinite(harga) AND isfinite(pred_log) AND isfinite(exp(pred_log)))
GROUP BY run_version, model, scenario"""

COMPARE_RUN_VERSIONS = f"""WITH runs AS ({REGRESSION_METRICS})
SELECT r.run_version, r.model, r.scenario, r.r2, r.mae_million, earlier.run_version AS previous_version,
       round(r.r2 - earlier.r2, 4) AS r2_change, round(r.mae_million - earlier.mae_million, 2) AS mae_change,
       round(r.r2 - base.r2, 4) AS r2_over_baseline, round(r.mae_million - base.mae_million, 2) AS mae_over_baseline
FROM runs r
ASOF LEFT JOIN runs earlier
    ON earlier.model = r.model AND earlier.scenario = r.scenario AND r.run_version > earlier.run_version
LEFT JOIN runs base
    ON base.run_version = r.run_version AND base.model = r.model
   AND base.scenario = 'baseline' AND r.scenario = 'engineered'"""
