"""DuckDB SQL equivalents of the queries on the ``fixes`` table."""

from wakeline.queries.shared_sql import (
    GRID_CELL_EXPRS,
    TRACK_LABEL_EXPR,
    IN_MAP_BOUNDS,
    bearing_sql,
    boxplot_stats_sql,
    cleaning_ctes,
    finite_or_null,
    is_sigma_outlier,
    with_geodesic,
)

_TRACK_KEYS = "peng_number, trip"
_TRACK_WINDOW = f"(PARTITION BY {_TRACK_KEYS} ORDER BY datetime, seq)"
_IS_AT_SURFACE = "isfinite(depth) AND depth < 5"
_HAS_VALID_POSITION = "isfinite(lon) AND abs(lat) <= 90"
_TIMESTAMPED_SURFACE_FIXES = (
    f"SELECT * FROM fixes WHERE datetime IS NOT NULL AND {_IS_AT_SURFACE}"
)
_CLEANING_CTES = cleaning_ctes(_TIMESTAMPED_SURFACE_FIXES, _TRACK_KEYS, "datetime, seq")
_SANITIZED_FIXES = f"""SELECT * REPLACE ({finite_or_null("temp")} AS temp, {finite_or_null("lon")} AS lon,
    CASE WHEN abs(lat) <= 90 THEN lat END AS lat) FROM fixes WHERE {_IS_AT_SURFACE}"""
_TIME_BIN_EXPR = "time_bucket(INTERVAL 5 MINUTES, datetime)"

SURFACE_FIXES = f"""
    SELECT seq, {TRACK_LABEL_EXPR} AS pengs_trips, datetime, depth, temp, lon, lat FROM ({_SANITIZED_FIXES})"""

SPEEDS = f"""WITH {_CLEANING_CTES}
    SELECT seq, {_TRACK_KEYS}, datetime, lon, lat, delta_time, lon_shift, lat_shift, delta_space, speed
    FROM speeds"""

SPEEDS_WITHOUT_POSITIONS = (
    f"SELECT * EXCLUDE (lon, lat, lon_shift, lat_shift) FROM ({SPEEDS})"
)

_CONSECUTIVE_FIX_PAIRS = f"""SELECT *, lag(seq) OVER w AS prev_seq,
    (epoch_us(datetime) - epoch_us(lag(datetime) OVER w)) / 1e6 AS delta_time,
    lag(lon) OVER w AS lon_shift, lag(lat) OVER w AS lat_shift
    FROM ({_TIMESTAMPED_SURFACE_FIXES}) WHERE {_HAS_VALID_POSITION} WINDOW w AS {_TRACK_WINDOW}"""

CONSISTENT_HOPS = f"""
    SELECT seq, {_TRACK_KEYS}, prev_seq, delta_time, delta_space,
        3600 * delta_space / nullif(delta_time, 0) AS speed,
        CASE WHEN lon <> lon_shift OR lat <> lat_shift
            THEN {bearing_sql("lat_shift", "lat", "lon - lon_shift")} END AS bearing
    FROM ({with_geodesic(_CONSECUTIVE_FIX_PAIRS)}) WHERE prev_seq IS NOT NULL"""

SPEED_OUTLIER_FLAGS = f"""WITH {_CLEANING_CTES}
    SELECT seq, {_TRACK_KEYS}, speed, avg(speed) OVER track AS speed_mean,
        stddev_samp(speed) OVER track AS speed_sd, outlier
    FROM moving WINDOW track AS (PARTITION BY {_TRACK_KEYS})"""

CLEAN_FIXES = f"""WITH {_CLEANING_CTES}
    SELECT seq, {_TRACK_KEYS}, datetime, depth, temp, lon, lat, delta_time, delta_space, speed
    FROM clean"""

MOVEMENT_FEATURES = f"""WITH {_CLEANING_CTES}
    SELECT seq, {TRACK_LABEL_EXPR} AS pengs_trips, lon, lat, temp_gradient, time_travel, direction
    FROM features"""

_OUTCOME_RULES = {
    "n_no_time": "f.datetime IS NULL",
    "n_not_surface": "seq NOT IN (SELECT seq FROM surface)",
    "n_incomplete": "delta_time IS NULL",
    "n_no_speed": "speed IS NULL",
    "n_still": "speed = 0",
    "n_too_fast": "speed >= 60",
    "n_speed_outliers": "seq NOT IN (SELECT seq FROM steady)",
    "n_temp_outliers": "seq NOT IN (SELECT seq FROM clean)",
    "n_clean": "true",
}
_OUTCOME_CASES = " ".join(
    f"WHEN {condition} THEN '{outcome}'"
    for outcome, condition in _OUTCOME_RULES.items()
)
_OUTCOME_COUNTS = ", ".join(
    f"count(*) FILTER (fate = '{outcome}') AS {outcome}" for outcome in _OUTCOME_RULES
)

CLEANING_FUNNEL = f"""WITH {_CLEANING_CTES}
    SELECT {_TRACK_KEYS}, count(*) AS n_fixes, {_OUTCOME_COUNTS}
    FROM (SELECT f.peng_number, f.trip, CASE {_OUTCOME_CASES} END AS fate
        FROM fixes f LEFT JOIN speeds USING (seq))
    GROUP BY ALL"""

TRACED_FIXES = f"""WITH {_CLEANING_CTES}
    SELECT seq, f.peng_number, f.trip,
        row_number() OVER (PARTITION BY f.peng_number, f.trip ORDER BY f.datetime NULLS LAST, seq)
            - 1 AS row_no,
        (CASE {_OUTCOME_CASES} END)[3:] AS fate, speed, temp_gradient, time_travel, direction
    FROM fixes f LEFT JOIN speeds USING (seq)
        LEFT JOIN (SELECT seq, temp_gradient, time_travel, direction FROM features) USING (seq)"""

_COLONY_FIX_PAIRS = """SELECT seq, lon, lat, -60.76e0 AS lon_shift, -62.94e0 AS lat_shift
    FROM speeds WHERE speed < 60"""

OUTINGS = f"""WITH {_CLEANING_CTES},
    ranged AS (SELECT fixes.*, range_km,
        datetime > lag(datetime) OVER {_TRACK_WINDOW} + INTERVAL 6 HOURS AS resumes
        FROM fixes LEFT JOIN ({with_geodesic(_COLONY_FIX_PAIRS, "range_km")}) USING (seq)
        WHERE datetime IS NOT NULL),
    stretched AS (SELECT *, count(*) FILTER (resumes) OVER {_TRACK_WINDOW} AS stretch FROM ranged),
    placed AS (SELECT *, row_number() OVER so_far AS place, count(*) OVER whole AS n_places,
        coalesce(last_value(range_km IGNORE NULLS) OVER so_far,
            first_value(range_km IGNORE NULLS) OVER whole) > 2 AS away
        FROM stretched
        WINDOW so_far AS (PARTITION BY {_TRACK_KEYS}, stretch ORDER BY datetime, seq),
            whole AS (PARTITION BY {_TRACK_KEYS}, stretch ORDER BY datetime, seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
    islands AS (SELECT *, place - row_number() OVER {_TRACK_WINDOW} AS island FROM placed WHERE away)
    SELECT {_TRACK_KEYS},
        row_number() OVER (PARTITION BY {_TRACK_KEYS} ORDER BY stretch, island) AS outing_no,
        min(datetime) AS start_time, max(datetime) AS end_time, count(*) AS n_fixes,
        max(range_km) AS reach_km, min(place) > 1 AND max(place) < max(n_places) AS whole
    FROM islands GROUP BY {_TRACK_KEYS}, stretch, island"""

SPEED_LIMIT_SWEEP = " UNION ALL ".join(
    f"""(WITH {cleaning_ctes(_TIMESTAMPED_SURFACE_FIXES, _TRACK_KEYS, "datetime, seq", limit)}
    SELECT f.peng_number, f.trip, {limit}::BIGINT AS speed_limit, count(m.seq) AS n_moving,
        count(c.seq) AS n_clean, avg(c.speed) AS mean_speed, max(c.speed) AS max_speed
    FROM fixes f LEFT JOIN moving m ON f.seq = m.seq LEFT JOIN clean c ON f.seq = c.seq
    GROUP BY f.peng_number, f.trip)"""
    for limit in (60, 72)
)

SIGMA_BOUNDS = f"""
    WITH readings AS (UNPIVOT ({_SANITIZED_FIXES}) ON depth, temp, lon, lat INTO NAME column_name VALUE v),
    flagged AS (SELECT *, {is_sigma_outlier("v", f"{_TRACK_KEYS}, column_name")} AS outlier FROM readings)
    SELECT {_TRACK_KEYS}, column_name, count(*) AS n_values, avg(v) AS mean, stddev_samp(v) AS sd,
        mean - 3 * sd AS low, mean + 3 * sd AS high, count(*) FILTER (outlier) AS n_outliers
    FROM flagged GROUP BY {_TRACK_KEYS}, column_name"""

ITERATIVE_SIGMA_CLIPPING = f"""WITH RECURSIVE {_CLEANING_CTES},
    clipped AS (SELECT seq, {_TRACK_KEYS}, speed, outlier, 1::BIGINT AS repetition FROM moving
        UNION ALL SELECT seq, {_TRACK_KEYS}, speed, {is_sigma_outlier("speed", _TRACK_KEYS)}, repetition + 1
        FROM (SELECT * FROM clipped QUALIFY bool_or(outlier) OVER (PARTITION BY {_TRACK_KEYS}))
        WHERE NOT outlier)
    SELECT seq, {_TRACK_KEYS}, speed, min(repetition) FILTER (outlier) AS removed_round
    FROM clipped GROUP BY ALL"""

FIVE_MINUTE_MEANS = f"""WITH {_CLEANING_CTES},
    binned AS (SELECT *, {_TIME_BIN_EXPR} AS bin_start FROM clean),
    calendar AS (SELECT {_TRACK_KEYS},
        unnest(generate_series(min(bin_start), max(bin_start), INTERVAL 5 MINUTES)) AS bin_start
        FROM binned GROUP BY {_TRACK_KEYS})
    SELECT {_TRACK_KEYS}, bin_start, count(seq) AS n_fixes, avg(depth) AS depth, avg(temp) AS temp,
        avg(lon) AS lon, avg(lat) AS lat, avg(speed) AS speed
    FROM calendar LEFT JOIN binned USING ({_TRACK_KEYS}, bin_start) GROUP BY ALL"""

INTERPOLATED_MEANS = f"""
    WITH known AS (SELECT *, epoch(bin_start) AS t,
        CASE WHEN n_fixes > 0 THEN struct_pack(lon, lat, temp, t := t) END AS bin
        FROM ({FIVE_MINUTE_MEANS})),
    framed AS (SELECT *,
        last_value(bin IGNORE NULLS) OVER (PARTITION BY {_TRACK_KEYS} ORDER BY t) AS a,
        last_value(bin IGNORE NULLS) OVER (PARTITION BY {_TRACK_KEYS} ORDER BY t DESC) AS b FROM known)
    SELECT {_TRACK_KEYS}, bin_start, a.lon + (b.lon - a.lon) * part AS lon,
        a.lat + (b.lat - a.lat) * part AS lat, a.temp + (b.temp - a.temp) * part AS temp,
        n_fixes = 0 AS filled
    FROM (SELECT *, if(n_fixes > 0, 0, (t - a.t) / (b.t - a.t)) AS part FROM framed)"""

LONGEST_TRACK = f"""
    WITH longest AS (SELECT {_TRACK_KEYS} FROM fixes GROUP BY ALL
        ORDER BY count(*) DESC, {_TRACK_KEYS} LIMIT 1)
    SELECT seq, {TRACK_LABEL_EXPR} AS pengs_trips,
        row_number() OVER (ORDER BY datetime NULLS LAST, seq) - 1 AS row_no, datetime,
        {finite_or_null("depth")} AS depth, {finite_or_null("temp")} AS temp,
        {finite_or_null("lon")} AS lon, {finite_or_null("lat")} AS lat
    FROM fixes SEMI JOIN longest USING ({_TRACK_KEYS})"""

TIMESTAMP_QUALITY_REPORT = f"""
    SELECT {_TRACK_KEYS}, count(*) AS n_fixes, count(*) FILTER (datetime IS NULL) AS n_no_time,
        count(*) FILTER (late) AS n_late, count(*) FILTER (step = 0) AS n_same_time,
        median(step) FILTER (step > 0) AS median_step, max(step) FILTER (step > 0) AS longest_step
    FROM (SELECT *, datetime < max(datetime) OVER (PARTITION BY {_TRACK_KEYS} ORDER BY seq) AS late,
        (epoch_us(datetime) - epoch_us(lag(datetime) OVER {_TRACK_WINDOW})) / 1e6 AS step FROM fixes)
    GROUP BY ALL"""

_STAGE_SPEEDS = " UNION ALL ".join(
    f"SELECT {_TRACK_KEYS}, '{stage}' AS stage, speed AS value FROM {table}"
    for stage, table in (("step1", "speeds"), ("step2", "moving"), ("step3", "steady"))
)

SPEED_BOXPLOT_STATS = f"""WITH {_CLEANING_CTES} {boxplot_stats_sql(_STAGE_SPEEDS, f"{_TRACK_KEYS}, stage")}"""

TEMPERATURE_HISTOGRAM = f"""WITH {_CLEANING_CTES},
    spread AS (SELECT {_TRACK_KEYS}, count(*) AS n, min(temp) AS lo, max(temp) - lo AS r,
        quantile_cont(temp, 0.75) - quantile_cont(temp, 0.25) AS q FROM clean GROUP BY {_TRACK_KEYS}),
    sized AS (SELECT *, if(r = 0, 1, ceil(greatest(log2(n) + 1,
        r * pow(n, 1 / 3) / nullif(2 * q, 0))))::BIGINT AS k FROM spread),
    binned AS (SELECT {_TRACK_KEYS}, seq,
        if(r = 0, 0, least(floor((temp - lo) / r * k), k - 1))::BIGINT AS bin
        FROM clean JOIN sized USING ({_TRACK_KEYS})),
    bins AS (SELECT {_TRACK_KEYS}, bin, if(r = 0, lo - 0.5, lo + bin * r / k) AS bin_low,
        if(r = 0, lo + 0.5, bin_low + r / k) AS bin_high
        FROM (SELECT *, unnest(range(k)) AS bin FROM sized))
    SELECT {_TRACK_KEYS}, bin, bin_low, bin_high, count(seq) AS n_fixes
    FROM bins LEFT JOIN binned USING ({_TRACK_KEYS}, bin) GROUP BY ALL"""

LINE_SEGMENTS = f"""WITH {_CLEANING_CTES}
    SELECT {TRACK_LABEL_EXPR} AS pengs_trips, (row_no - 1) // 1000 AS piece, count(*) AS n_points,
        min(datetime) AS start_time, max(datetime) AS end_time,
        list(struct_pack(lon, lat, depth) ORDER BY row_no) AS points
    FROM (SELECT *, row_number() OVER {_TRACK_WINDOW} AS row_no FROM clean) GROUP BY ALL"""

_START_FIX_PAIRS = f"""SELECT * REPLACE (first(lon) OVER {_TRACK_WINDOW} AS lon_shift,
    first(lat) OVER {_TRACK_WINDOW} AS lat_shift) FROM clean"""

TRIP_SUMMARIES = f"""WITH {_CLEANING_CTES}
    SELECT {_TRACK_KEYS}, count(*) AS n_fixes, min(datetime) AS start_time, max(datetime) AS end_time,
        sum(delta_space) AS path_km, sum(delta_time) AS travel_seconds,
        3600 * path_km / travel_seconds AS mean_speed, max(from_start) AS reach_km,
        avg(temp) AS mean_temp
    FROM ({with_geodesic(_START_FIX_PAIRS, "from_start")}) GROUP BY {_TRACK_KEYS}"""

DAILY_ACTIVITY = f"""WITH {_CLEANING_CTES}
    SELECT peng_number, datetime::DATE AS day, count(DISTINCT trip) AS n_trips,
        count(*) FILTER ({_IS_AT_SURFACE}) AS n_surface,
        count(*) FILTER (isfinite(depth) AND depth >= 5) AS n_fishing,
        max({finite_or_null("depth")}) AS max_depth, coalesce(sum(delta_space), 0) AS path_km
    FROM fixes LEFT JOIN (SELECT seq, delta_space FROM clean) USING (seq)
    WHERE datetime IS NOT NULL GROUP BY ALL"""

DIVES = f"""
    WITH marked AS (SELECT *, depth >= 5 AND coalesce(lag(depth) OVER w, 0) < 5 AS begins,
        last_value(CASE WHEN depth < 5 AND {_HAS_VALID_POSITION} THEN struct_pack(lon, lat) END IGNORE NULLS)
            OVER w AS place
        FROM fixes WHERE datetime IS NOT NULL AND isfinite(depth) WINDOW w AS {_TRACK_WINDOW}),
    numbered AS (SELECT *, count(*) FILTER (begins) OVER {_TRACK_WINDOW} AS dive_no FROM marked)
    SELECT {_TRACK_KEYS}, dive_no, min(datetime) AS start_time, max(datetime) AS end_time,
        count(*) AS n_fixes, max(depth) AS max_depth, place.lon AS lon, place.lat AS lat
    FROM numbered WHERE depth >= 5 GROUP BY ALL"""

FISHING_MAP = f"""
    SELECT {GRID_CELL_EXPRS}, count(*) AS n_dives, count(DISTINCT peng_number) AS n_animals,
        sum(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS dive_seconds,
        avg(max_depth) AS mean_max_depth
    FROM ({DIVES}) WHERE {IN_MAP_BOUNDS} GROUP BY ALL"""

TEMPERATURE_MAP = f"""WITH {_CLEANING_CTES}
    SELECT date_trunc('month', datetime)::DATE AS month, {GRID_CELL_EXPRS}, count(*) AS n_fixes,
        count(DISTINCT ({_TRACK_KEYS})) AS n_tracks, avg(temp) AS mean_temp, min(temp) AS min_temp,
        max(temp) AS max_temp
    FROM clean WHERE {IN_MAP_BOUNDS} GROUP BY ALL"""

SURFACE_MEANS = f"""
    SELECT {_TRACK_KEYS}, {_TIME_BIN_EXPR} AS bin_start, count(*) AS n_fixes, avg(temp) AS temp, avg(lon) AS lon,
        avg(lat) AS lat
    FROM ({_SANITIZED_FIXES}) WHERE datetime IS NOT NULL GROUP BY ALL"""

TRACK_STATUS = f"""
    WITH latest AS (SELECT {_TRACK_KEYS}, datetime AS position_time, lon, lat FROM ({_TIMESTAMPED_SURFACE_FIXES})
        WHERE {_HAS_VALID_POSITION} QUALIFY lead(seq) OVER {_TRACK_WINDOW} IS NULL),
    totals AS (SELECT {_TRACK_KEYS}, count(*) AS n_fixes, max(datetime) AS last_seen,
        max({finite_or_null("depth")}) AS max_depth FROM fixes GROUP BY ALL)
    SELECT * FROM totals LEFT JOIN latest USING ({_TRACK_KEYS})"""
