"""DuckDB reference SQL for the queries on raw logger files."""

from wakeline.queries import tracks_sql
from wakeline.queries.models_sql import (
    PREDICTION_EXPR,
    HAS_FINITE_FEATURES,
    USABLE_MODELS,
)
from wakeline.queries.shared_sql import TRACK_LABEL_EXPR, cleaning_ctes, parse_decimal

_TRACK_FILE_PATTERN = r"'(?s)^viaje([0-9]{1,18})_newpeng([0-9]{1,18})([_.].*)?\.csv$'"
_TRACK_KEY_EXPRS = f"""TRY_CAST(regexp_extract(file_name, {_TRACK_FILE_PATTERN}, 2) AS BIGINT) AS peng_number,
    TRY_CAST(regexp_extract(file_name, {_TRACK_FILE_PATTERN}, 1) AS BIGINT) AS trip"""
_IS_LOGGER_FILE = "file_name LIKE 'viaje%.csv'"
_TYPED_COLUMNS = (
    "file_name, line_no, peng_number, trip, name, datetime, depth, temp, lon, lat"
)
_LABELLED_COLUMNS = "lon, lat, temp_gradient, time_travel, direction"


def _typed_lines_ctes(has_nest_expr: str) -> str:
    """Build CTEs that parse lines into typed columns; ``has_nest_expr`` selects the layout."""
    return rf"""
    split AS (SELECT *, regexp_extract_all(line, '[^ \t\r\n\v\f]+') AS f, len(f) AS n_fields,
        {_TRACK_KEY_EXPRS} FROM logger_lines WHERE {_IS_LOGGER_FILE} AND n_fields > 0),
    laid_out AS (SELECT *, coalesce({has_nest_expr}, false) AS nest,
        first(n_fields) OVER file AS first_fields, lag(f) OVER file AS previous_fields
        FROM split WINDOW file AS (PARTITION BY file_name ORDER BY line_no)),
    typed AS (SELECT *, f[1] AS name, if(nest, 19, 17) AS layout,
        if(nest, f[5] || ' ' || f[6], f[2] || ' ' || f[3]) AS moment,
        CASE WHEN regexp_full_match(moment, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d?:\d\d?\.\d{{1,6}}')
            AND moment NOT LIKE '%/0000 %'
            THEN try_strptime(moment, '%d/%m/%Y %H:%M:%S.%f') END AS datetime,
        {parse_decimal("f[if(nest, 10, 8)]")} AS depth, {parse_decimal("f[if(nest, 11, 9)]")} AS temp,
        {parse_decimal("f[if(nest, 12, 10)]")} AS lat, {parse_decimal("f[if(nest, 13, 11)]")} AS lon
        FROM laid_out)"""


_FILE_CTES = f"""{_typed_lines_ctes("first(f[2] = 'nido') OVER file")},
    listed AS (SELECT *, {_TRACK_KEY_EXPRS} FROM logger_files WHERE {_IS_LOGGER_FILE}),
    names AS (SELECT file_name, {_TRACK_KEY_EXPRS} FROM (SELECT file_name FROM logger_files
        UNION SELECT file_name FROM logger_lines) WHERE {_IS_LOGGER_FILE}),
    faults(file_name, priority, reason, line_no) AS (
        SELECT file_name, 1, 'empty', NULL::BIGINT FROM names ANTI JOIN typed USING (file_name)
        UNION ALL SELECT file_name, 2, 'short_first_line', line_no FROM typed
            WHERE first_fields < if(nest, 13, 11)
        UNION ALL SELECT file_name, 3, 'extra_fields', line_no FROM typed
            WHERE n_fields > first_fields
        UNION ALL SELECT file_name, 4, 'bad_datetime', line_no FROM typed
            WHERE moment IS NOT NULL AND datetime IS NULL
        UNION ALL SELECT file_name, 5, 'bad_name', NULL FROM names WHERE trip IS NULL),
    ingested AS (SELECT {_TYPED_COLUMNS} FROM typed ANTI JOIN faults USING (file_name))"""

_ANALYSIS_CTES = f"""{_FILE_CTES},
    {cleaning_ctes("SELECT * FROM ingested WHERE depth < 5", "file_name", "line_no")}"""

_VALIDATION_CTES = f"""{_typed_lines_ctes("f[2] = 'nido'")},
    judged AS (SELECT *, CASE WHEN trip IS NULL THEN 'bad_name'
        WHEN n_fields <> layout THEN 'field_count'
        WHEN datetime IS NULL THEN 'bad_datetime' END AS reason FROM typed)"""

FILES_PER_ANIMAL = f"""WITH {_FILE_CTES}
    SELECT peng_number, count(*) AS n_files, count(DISTINCT trip) AS n_trips
    FROM listed WHERE trip IS NOT NULL GROUP BY ALL"""

FOLDER_TOTALS = f"""WITH {_FILE_CTES}
    SELECT count(trip) AS n_files, count(DISTINCT peng_number) AS n_animals,
        n_files / nullif(n_animals, 0) AS mean_trips, count(*) FILTER (trip IS NULL) AS n_misnamed
    FROM listed"""

INGESTED_FIXES = f"WITH {_FILE_CTES} SELECT * FROM ingested"

FAILURE_LOG = f"""WITH {_FILE_CTES}
    SELECT file_name, if(reason = 'bad_name', 'penguin_original_data', 'parse_data') AS step,
        reason, line_no
    FROM faults QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY priority, line_no) = 1"""

REJECTED_LINES = f"""WITH {_VALIDATION_CTES}
    SELECT file_name, line_no, reason, line FROM judged WHERE reason IS NOT NULL"""

ACCEPTED_LINES = (
    f"WITH {_VALIDATION_CTES} SELECT {_TYPED_COLUMNS} FROM judged WHERE reason IS NULL"
)

FILE_PROFILES = f"""WITH {_FILE_CTES}
    SELECT file_name, layout::BIGINT AS layout, count(*) AS n_lines,
        count(*) FILTER (n_fields < layout) AS n_short,
        count(*) FILTER (n_fields > layout) AS n_long,
        count(*) FILTER (f = previous_fields) AS n_repeated,
        count(*) FILTER (depth IS NULL) AS n_bad_depth,
        count(*) FILTER (temp IS NULL) AS n_bad_temp,
        count(*) FILTER (lon IS NULL OR lat IS NULL OR abs(lat) > 90) AS n_bad_position
    FROM typed GROUP BY ALL"""

FINAL_ROWS = f"""WITH {_ANALYSIS_CTES}
    SELECT file_name, line_no, peng_number, trip, {_LABELLED_COLUMNS} FROM features"""

_STAGES = {
    "penguin_original_data": "ingested",
    "step0": "surface",
    "step1": "speeds",
    "step2": "moving",
    "step3": "steady",
    "step5": "clean",
    "final": "clean",
}

SNAPSHOT_SIZES = f"WITH {_ANALYSIS_CTES} " + " UNION ALL ".join(
    f"""SELECT file_name, '{stage}' AS stage,
        printf('penguin%02d_trip%d_{stage}', peng_number, trip) AS snapshot_name,
        (SELECT count(*) FROM {table} t WHERE t.file_name = files.file_name) AS n_rows
    FROM (SELECT DISTINCT file_name, peng_number, trip FROM ingested) files"""
    for stage, table in _STAGES.items()
)

LEDGER_AFTER_RESTART = f"""WITH {_ANALYSIS_CTES}
    SELECT file_name,
        if(row_number() OVER (ORDER BY uploaded_at, file_name) <= count(*) OVER () // 2, 1, 2)
            ::BIGINT AS run_number,
        if(file_name IN (SELECT file_name FROM ingested), 'done', 'failed') AS status,
        (SELECT count(*) FROM clean WHERE clean.file_name = listed.file_name) AS n_rows
    FROM listed"""

_LATEST_EXPORTS_CTE = """winners AS (SELECT file_name FROM listed SEMI JOIN ingested USING (file_name)
    QUALIFY row_number() OVER (PARTITION BY peng_number, trip
        ORDER BY uploaded_at DESC, file_name DESC) = 1)"""

LATEST_TRACKS = f"""WITH {_ANALYSIS_CTES}, {_LATEST_EXPORTS_CTE}
    SELECT peng_number, trip, line_no, file_name, {_LABELLED_COLUMNS}
    FROM features SEMI JOIN winners USING (file_name)"""

NUMBERED_DATASET = f"""
    SELECT peng_number, trip,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_no,
        {TRACK_LABEL_EXPR} AS pengs_trips, {_LABELLED_COLUMNS}
    FROM ({LATEST_TRACKS}) QUALIFY lon > -61.4e0"""

_STAGE_MAP_ROWS = " UNION ALL ".join(
    f"""SELECT {TRACK_LABEL_EXPR} AS pengs_trips, '{stage}' AS stage, lon, lat, depth,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_no
    FROM {_STAGES[stage]} SEMI JOIN winners USING (file_name)"""
    for stage in ("step1", "step2", "final")
)

STAGE_LINES = f"""WITH {_ANALYSIS_CTES}, {_LATEST_EXPORTS_CTE}
    SELECT pengs_trips, stage, row_no // 1000 AS piece, count(*) AS n_points,
        count(*) FILTER (lon <= -61.4e0) AS n_west,
        list(struct_pack(lon, lat, depth) ORDER BY row_no) AS points
    FROM ({_STAGE_MAP_ROWS}) GROUP BY ALL"""

TRIP_REPORTS = f"""WITH {_FILE_CTES}, {_LATEST_EXPORTS_CTE},
    fixes AS MATERIALIZED (SELECT line_no AS seq, * EXCLUDE (line_no, name)
        FROM ingested SEMI JOIN winners USING (file_name))
    SELECT peng_number, trip, file_name, n_fixes, coalesce(n_dives, 0) AS n_dives,
        coalesce(dive_micros / 1e6, 0) AS dive_seconds, coalesce(n_clean, 0) AS n_clean,
        coalesce(n_bins, 0) AS n_bins, path_km, reach_km, median AS median_speed
    FROM (SELECT peng_number, trip, file_name, count(*) AS n_fixes FROM fixes GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT peng_number, trip, count(*) AS n_dives,
        sum(epoch_us(end_time) - epoch_us(start_time)) AS dive_micros
        FROM ({tracks_sql.DIVES}) GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT peng_number, trip, n_fixes AS n_clean, path_km, reach_km
        FROM ({tracks_sql.TRIP_SUMMARIES}))
    NATURAL LEFT JOIN (SELECT peng_number, trip, count(*) AS n_bins
        FROM ({tracks_sql.FIVE_MINUTE_MEANS}) GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT peng_number, trip, median
        FROM ({tracks_sql.SPEED_BOXPLOT_STATS}) WHERE stage = 'step3')"""

TRACK_PREDICTION_ERRORS = f"""WITH {_ANALYSIS_CTES}, {_LATEST_EXPORTS_CTE},
    model AS ({USABLE_MODELS} ORDER BY model_id LIMIT 1),
    errors AS (SELECT file_name, line_no,
        CASE WHEN lon > -61.4e0 AND {HAS_FINITE_FEATURES} THEN 180 * (direction - ({PREDICTION_EXPR})) END AS error
        FROM features JOIN model ON true)
    SELECT peng_number, trip, file_name, model_id, count(line_no) AS n_rows,
        count(error) AS n_scored, avg(abs(error)) AS mae_deg, sqrt(avg(error ** 2)) AS rmse_deg
    FROM listed JOIN winners USING (file_name) LEFT JOIN errors USING (file_name)
    JOIN model ON true GROUP BY ALL"""

_CHARTED_VALUES = {
    "trip_bars": f"SELECT n_files FROM ({FILES_PER_ANIMAL})",
    "speed_boxes": " UNION ALL ".join(
        f"SELECT speed FROM {table} SEMI JOIN winners USING (file_name)"
        for table in ("speeds", "moving", "steady")
    ),
    "temperature_histograms": "SELECT temp FROM survivors",
    "map_before_cut": "SELECT lon FROM survivors",
    "map_after_cut": "SELECT lon FROM survivors WHERE lon > -61.4e0",
}

TRACK_CHART_CONTENTS = f"""WITH {_ANALYSIS_CTES}, {_LATEST_EXPORTS_CTE},
    survivors AS (SELECT * FROM clean SEMI JOIN winners USING (file_name))
    """ + " UNION ALL ".join(
    f"""SELECT '{chart}' AS chart, count(v) AS n_values, min(v)::DOUBLE AS low,
        max(v)::DOUBLE AS high FROM ({values_query}) charted(v)"""
    for chart, values_query in _CHARTED_VALUES.items()
)
