"""DuckDB reference SQL for the dataset assembly and preparation queries."""

from wakeline.queries.shared_sql import (
    GRID_CELL_EXPRS,
    TRACK_LABEL_EXPR,
    IN_MAP_BOUNDS,
    parse_decimal,
    finite_or_null,
)
from wakeline.schema import FEATURES, LABELLED_COLUMNS

_FINAL_FILE_PATTERN = r"'^penguin([0-9]{1,18})_trip([0-9]{1,18})_final\.csv$'"

_ARCHIVE_CTES = rf"""
    split AS (SELECT file_name, line_no,
        [trim(cell, E' \t\r\n\f' || chr(11)) FOR cell IN string_split(line, ',')] AS cells,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
        FROM stage_lines WHERE regexp_matches(file_name, {_FINAL_FILE_PATTERN})
            AND regexp_matches(line, '[^ \t\r\n\v\f]')),
    headers AS (SELECT file_name, cells AS names FROM split WHERE is_header),
    data AS (SELECT * FROM split WHERE NOT is_header)"""

_VALUE_EXPRS = ", ".join(
    parse_decimal(f"cells[list_position(names, '{name}')]") + f" AS {name}"
    for name in LABELLED_COLUMNS
)

COMPOSED_DATASET = f"""WITH {_ARCHIVE_CTES}
    SELECT file_name, line_no, regexp_extract(file_name, {_FINAL_FILE_PATTERN}, 1)::BIGINT AS peng_number,
        regexp_extract(file_name, {_FINAL_FILE_PATTERN}, 2)::BIGINT AS trip, {TRACK_LABEL_EXPR} AS pengs_trips,
        {_VALUE_EXPRS}
    FROM data JOIN headers USING (file_name) WHERE lon > -61.4e0"""

COLUMN_AUDIT = f"""WITH {_ARCHIVE_CTES},
    named AS (SELECT *, unnest(list_distinct(names)) AS column_name FROM headers)
    SELECT column_name, n_files, n_values, (SELECT count(*) FROM data) - n_values AS n_missing,
        n_values > 0 AS kept
    FROM (SELECT column_name, count(DISTINCT file_name) AS n_files,
        count({parse_decimal("cells[list_position(names, column_name)]")}) AS n_values
        FROM named LEFT JOIN data USING (file_name) WHERE column_name <> '' GROUP BY ALL)"""

AREA_CUT_OVERVIEW = f"""
    SELECT {TRACK_LABEL_EXPR} AS pengs_trips, count(*) AS n_rows,
        count(*) FILTER (isfinite(lon) AND lon > -61.4e0) AS n_kept,
        count(*) FILTER (isfinite(lon) AND lon <= -61.4e0) AS n_west,
        count(*) FILTER ({IN_MAP_BOUNDS}) AS n_on_map,
        min({finite_or_null("lon")}) AS lon_min, max({finite_or_null("lon")}) AS lon_max,
        min({finite_or_null("lat")}) AS lat_min, max({finite_or_null("lat")}) AS lat_max
    FROM feature_rows GROUP BY ALL"""

DATASET_LINE_SEGMENTS = f"""
    SELECT {TRACK_LABEL_EXPR} AS pengs_trips, (row_no - 1) // 1000 AS piece, count(*) AS n_points,
        min({finite_or_null("time_travel")}) AS start_time, max({finite_or_null("time_travel")}) AS end_time,
        list(struct_pack(lon, lat, direction := {finite_or_null("direction")}) ORDER BY row_no) AS points
    FROM (SELECT *, row_number() OVER (PARTITION BY peng_number, trip ORDER BY row_id) AS row_no
        FROM feature_rows WHERE isfinite(lon) AND lon > -61.4e0 AND abs(lat) <= 90)
    GROUP BY ALL"""

HEADING_MAP = f"""
    WITH cells AS (SELECT {GRID_CELL_EXPRS}, count(*) AS n_rows, avg(cos(radians(180 * direction))) AS c,
        avg(sin(radians(180 * direction))) AS s
        FROM feature_rows WHERE isfinite(direction) AND {IN_MAP_BOUNDS} GROUP BY ALL)
    SELECT cell_x, cell_y, n_rows,
        CASE WHEN size >= 1e-9 THEN if(angle = -180, 180, angle) END AS mean_direction_deg,
        if(size >= 1e-9, size, 0) AS consistency
    FROM (SELECT *, sqrt(c * c + s * s) AS size, degrees(atan2(s, c)) AS angle FROM cells)"""

FEATURE_STATISTICS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(v) AS n_values, count(*) - count(v) AS n_missing,
        avg(v) AS mean, if(min(v) = max(v), 1, stddev_pop(v)) AS scale
    FROM (SELECT {finite_or_null(name)} AS v FROM feature_rows)"""
    for name in FEATURES
)

CONSECUTIVE_FOLDS = f"""
    SELECT row_id, ntile(5) OVER (ORDER BY row_id) - 1 AS fold
    FROM feature_rows WHERE {" AND ".join(f"isfinite({name})" for name in LABELLED_COLUMNS)}"""
