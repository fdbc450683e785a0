"""DuckDB reference SQL for the model evaluation queries."""

from wakeline.queries.shared_sql import R2_EXPR, boxplot_stats_sql


def _metrics_sql(y_true: str, y_pred: str, suffix: str) -> str:
    return f"""avg(abs({y_true} - {y_pred})) AS mae{suffix}, avg(({y_true} - {y_pred}) ** 2) AS mse{suffix},
        100 * avg(abs({y_true} - {y_pred}) / greatest(abs({y_true}), 2.220446049250313e-16)) AS mape{suffix},
        sqrt(avg(({y_true} - {y_pred}) ** 2)) AS rmse{suffix}"""


_EVALUATION_CTES = f"""
    usable AS (SELECT DISTINCT *, direction AS y, direction_pred AS p FROM predictions
        WHERE isfinite(direction) AND isfinite(direction_pred)),
    tracks AS (SELECT test_number, pengs_trips, count(*) AS n_rows, {_metrics_sql("y", "p", "")},
        {_metrics_sql("180 * y", "180 * p", "_deg")} FROM usable GROUP BY ALL),
    runs AS (SELECT test_number, count(*) AS n_rows, {R2_EXPR} AS r2 FROM usable GROUP BY ALL),
    evaluated AS (SELECT test_number, row_id, pengs_trips, direction, direction_pred,
        abs(y - p) AS ae, 180 * y AS direction_deg, 180 * p AS direction_pred_deg,
        abs(180 * y - 180 * p) AS ae_deg, mae, mse, mape, rmse, mae_deg, mse_deg, mape_deg,
        rmse_deg, r2
        FROM usable JOIN tracks USING (test_number, pengs_trips) JOIN runs USING (test_number))"""

EVALUATED_ROWS = f"WITH {_EVALUATION_CTES} SELECT * FROM evaluated"

TRACK_METRICS = f"WITH {_EVALUATION_CTES} SELECT * FROM tracks"

RUN_SCORES = f"WITH {_EVALUATION_CTES} SELECT *, (SELECT {R2_EXPR} FROM usable) AS r2_total FROM runs"

RUN_ERRORS = f"""WITH {_EVALUATION_CTES}
    SELECT test_number, count(*) AS n_rows, 180 * avg(abs(y - p)) AS mae_deg,
        180 * sqrt(avg((y - p) ** 2)) AS rmse_deg, {R2_EXPR} AS r2
    FROM usable GROUP BY ALL"""

FIRST_VALUES = """
    SELECT test_number, pengs_trips, min(row_id) AS first_row_id,
        first(y ORDER BY row_id) FILTER (isfinite(y)) AS direction,
        first(p ORDER BY row_id) FILTER (isfinite(p)) AS direction_pred,
        first(abs(y - p) ORDER BY row_id) FILTER (isfinite(y) AND isfinite(p)) AS ae
    FROM (SELECT test_number, pengs_trips, row_id, direction AS y, direction_pred AS p
        FROM predictions)
    GROUP BY ALL"""

CIRCULAR_ERRORS = f"""WITH {_EVALUATION_CTES}
    SELECT test_number, count(*) AS n_rows, count(*) FILTER (abs(y - p) > 1) AS n_wrapped,
        avg(plain) AS mae_deg, avg(circular) AS circular_mae_deg,
        sqrt(avg(circular ** 2)) AS circular_rmse_deg
    FROM (SELECT *, 180 * abs(y - p) AS plain, least(plain % 360, 360 - plain % 360) AS circular
        FROM usable)
    GROUP BY ALL"""

ERROR_STABILITY = f"""WITH {_EVALUATION_CTES},
    misses AS (SELECT pengs_trips, row_id, avg(y - p) AS miss FROM usable GROUP BY ALL)
    SELECT pengs_trips, count(*) AS n_runs, avg(mae_deg) AS mae_deg_mean,
        stddev_samp(mae_deg) AS mae_deg_sd, min(mae_deg) AS mae_deg_min,
        max(mae_deg) AS mae_deg_max,
        (SELECT 180 * avg(abs(miss)) FROM misses WHERE misses.pengs_trips = tracks.pengs_trips)
            AS ensemble_mae_deg
    FROM tracks GROUP BY pengs_trips"""

WORST_TRACKS = f"""WITH {_EVALUATION_CTES}
    SELECT test_number, row_number() OVER (PARTITION BY test_number
        ORDER BY round(mae_deg, 6) DESC, pengs_trips) AS place, pengs_trips, n_rows, mae_deg
    FROM tracks QUALIFY place <= 10"""

_ROW_METRICS_UNPIVOT = """UNPIVOT evaluated ON ae, ae_deg, mae, mape, mse, mae_deg, mape_deg, mse_deg, r2
    INTO NAME metric VALUE value"""

ERROR_BOXPLOT_STATS = (
    f"WITH {_EVALUATION_CTES} {boxplot_stats_sql(_ROW_METRICS_UNPIVOT, 'metric')}"
)

_TRACK_METRICS_UNPIVOT = """UNPIVOT (SELECT * FROM evaluated
        QUALIFY row_id = min(row_id) OVER (PARTITION BY test_number, pengs_trips))
    ON ae, mae, mape, mse, mae_deg, mape_deg, mse_deg, rmse, rmse_deg
    INTO NAME metric VALUE value"""

ERROR_BOXPLOT_STATS_BY_RUN = f"WITH {_EVALUATION_CTES} {boxplot_stats_sql(_TRACK_METRICS_UNPIVOT, 'test_number, metric')}"

SCATTER_GRID = f"""WITH {_EVALUATION_CTES}
    SELECT test_number, least(greatest(floor(20 * y), -20), 19)::BIGINT AS true_cell,
        least(greatest(floor(20 * p), -20), 19)::BIGINT AS pred_cell, count(*) AS n_rows
    FROM usable GROUP BY ALL"""
