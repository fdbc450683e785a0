"""DuckDB reference SQL for the queries on baselines and saved networks."""

from wakeline.queries.shared_sql import TRACK_LABEL_EXPR, R2_EXPR
from wakeline.schema import FEATURES

HAS_FINITE_FEATURES = " AND ".join(f"isfinite({name})" for name in FEATURES)
_HAS_VALID_SCALER = " AND ".join(
    f"isfinite(feature_mean.{name}) AND isfinite(nullif(feature_scale.{name}, 0))"
    for name in FEATURES
)
_HAS_VALID_WEIGHTS = " AND ".join(f"isfinite(u.w_{name})" for name in FEATURES)
_UNIT_INPUT_EXPR = " + ".join(
    f"({name} - feature_mean.{name}) / feature_scale.{name} * u.w_{name}"
    for name in FEATURES
)

USABLE_MODELS = f"""SELECT * FROM saved_models
    WHERE activation IN ('identity', 'tanh', 'relu') AND isfinite(output_bias) AND {_HAS_VALID_SCALER}
        AND len(units) > 0 AND len(units) = len([
            u FOR u IN units IF isfinite(u.bias) AND isfinite(u.w_out) AND {_HAS_VALID_WEIGHTS}])"""

PREDICTION_EXPR = f"""output_bias + list_sum([u.w_out * CASE activation
    WHEN 'tanh' THEN tanh(u.bias + {_UNIT_INPUT_EXPR})
    WHEN 'relu' THEN greatest(u.bias + {_UNIT_INPUT_EXPR}, 0)
    ELSE u.bias + {_UNIT_INPUT_EXPR} END FOR u IN units])"""

MODEL_PREDICTIONS = f"""
    SELECT model_id, row_id, {PREDICTION_EXPR} AS direction_pred,
        180 * direction_pred AS direction_pred_deg
    FROM feature_rows JOIN ({USABLE_MODELS}) ON {HAS_FINITE_FEATURES}"""

MODEL_LEADERBOARD = f"""
    SELECT *, row_number() OVER (ORDER BY round(rmse_deg, 6), model_id) AS place
    FROM (SELECT model_id, count(*) AS n_rows,
        180 * avg(abs(direction - direction_pred)) AS mae_deg,
        180 * sqrt(avg((direction - direction_pred) ** 2)) AS rmse_deg,
        CASE WHEN min(direction) < max(direction)
            THEN 1 - avg((direction - direction_pred) ** 2) / var_pop(direction) END AS r2
        FROM ({MODEL_PREDICTIONS}) JOIN feature_rows USING (row_id)
        WHERE isfinite(direction) GROUP BY ALL)"""

FIRST_MODEL_PREDICTIONS = f"""
    SELECT row_id, model_id, CASE WHEN {HAS_FINITE_FEATURES} THEN {PREDICTION_EXPR} END AS direction_pred,
        CASE WHEN isfinite(direction) AND isfinite(direction_pred)
            THEN 180 * abs(direction - direction_pred) END AS ae_deg
    FROM feature_rows LEFT JOIN ({USABLE_MODELS} ORDER BY model_id LIMIT 1) ON true"""

SCORABLE_ROW_PREDICTIONS = f"""
    SELECT row_id, {PREDICTION_EXPR} AS direction_pred
    FROM feature_rows JOIN ({USABLE_MODELS} ORDER BY model_id LIMIT 1) ON {HAS_FINITE_FEATURES}"""

_RMSE_EXPR = f"180 * sqrt(avg((direction - ({PREDICTION_EXPR})) ** 2))"
_FEATURE_ABLATION_RMSE = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, {_RMSE_EXPR} AS rmse_deg
    FROM (SELECT * REPLACE (feature_mean.{name} AS {name}) FROM complete)"""
    for name in FEATURES
)

FEATURE_IMPORTANCE = f"""
    WITH complete AS (SELECT * FROM feature_rows JOIN ({USABLE_MODELS} ORDER BY model_id LIMIT 1)
        ON {HAS_FINITE_FEATURES} AND isfinite(direction))
    SELECT *, rmse_deg - (SELECT {_RMSE_EXPR} FROM complete) AS rmse_rise_deg
    FROM ({_FEATURE_ABLATION_RMSE}) WHERE rmse_deg IS NOT NULL"""

PERSISTENCE_ERRORS = f"""
    SELECT {TRACK_LABEL_EXPR} AS pengs_trips, count(*) AS n_rows, 180 * avg(abs(y - p)) AS mae_deg,
        180 * sqrt(avg((y - p) ** 2)) AS rmse_deg,
        180 * avg(abs(y - p - 2 * round((y - p) / 2))) AS circular_mae_deg, {R2_EXPR} AS r2
    FROM (SELECT *, direction AS y,
        lag(direction) OVER (PARTITION BY peng_number, trip ORDER BY row_id) AS p
        FROM feature_rows WHERE isfinite(direction))
    WHERE p IS NOT NULL GROUP BY ALL"""

TRACK_FORECASTS = f"""
    WITH RECURSIVE model AS ({USABLE_MODELS} ORDER BY model_id LIMIT 1),
    states AS (
        SELECT peng_number, trip, 0::BIGINT AS step, 0e0 AS direction_pred, lon, lat, time_travel,
            temp_gradient
        FROM feature_rows WHERE {HAS_FINITE_FEATURES}
        QUALIFY row_id = max(row_id) OVER (PARTITION BY peng_number, trip)
        UNION ALL
        SELECT peng_number, trip, step + 1, predicted, lon - 0.005 * cos(pi() * predicted),
            lat - 0.005 * sin(pi() * predicted) / cos(radians(lon)), time_travel + 300,
            temp_gradient
        FROM (SELECT *, {PREDICTION_EXPR} AS predicted FROM states JOIN model ON step < 12))
    SELECT * EXCLUDE (temp_gradient) FROM states WHERE step > 0"""
