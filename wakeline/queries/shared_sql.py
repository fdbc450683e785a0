"""Shared fragments of the DuckDB reference SQL.

They favour readability, using whole-partition windows and the standard Vincenty iteration, and
share no code with the Spark operators that they validate.
"""

_FLATTENING = "(1 / 298.257223563e0)"
_VINCENTY_ITERATIONS = 6


def finite_or_null(column: str) -> str:
    """Build an expression that replaces NaN and infinite values in ``column`` with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def parse_decimal(text: str) -> str:
    """Build an expression that parses ``text`` as a finite decimal, or yields null if invalid."""
    return rf"""CASE
        WHEN regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"""


TRACK_LABEL_EXPR = "'peng' || peng_number || '-trip' || trip"
IN_MAP_BOUNDS = """isfinite(lon) AND lon > -61.4e0 AND lon <= -60.7e0
    AND isfinite(lat) AND lat BETWEEN -63.2e0 AND -62.9e0"""
GRID_CELL_EXPRS = (
    "floor(100 * lon)::BIGINT AS cell_x, floor(100 * lat)::BIGINT AS cell_y"
)
R2_EXPR = """CASE WHEN count(*) = 1 THEN NULL WHEN min(y) = max(y) THEN bool_and(y = p)::DOUBLE
    ELSE 1 - avg((y - p) ** 2) / var_pop(y) END"""


def with_geodesic(source: str, output_col: str = "delta_space") -> str:
    """Add the Vincenty distance in km from (lon_shift, lat_shift) to (lon, lat) to ``source``."""
    f = _FLATTENING
    query = f"""SELECT s AS fix, radians(lon - lon_shift) AS l, l AS lam,
        atan((1 - {f}) * tan(radians(lat_shift))) AS u1, atan((1 - {f}) * tan(radians(lat))) AS u2
        FROM ({source}) s"""
    for _ in range(_VINCENTY_ITERATIONS):
        query = f"""SELECT fix, l, u1, u2, cos(u1) * cos(u2) * sin(lam) AS across,
            sqrt((cos(u2) * sin(lam)) ** 2
                + (sin(u2 - u1) + 2 * sin(u1) * cos(u2) * sin(lam / 2) ** 2) ** 2) AS ss,
            sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cs FROM ({query})"""
        query = f"""SELECT *, atan2(ss, cs) AS sigma, if(ss = 0, 0, across / ss) AS sa,
            1 - sa * sa AS ca FROM ({query})"""
        query = f"""SELECT *, if(ca <= 0, 0, cs - 2 * sin(u1) * sin(u2) / ca) AS m,
            {f} / 16 * ca * (4 + {f} * (4 - 3 * ca)) AS c FROM ({query})"""
        query = f"""SELECT *, ca * (1 / (1 - {f}) ** 2 - 1) AS u,
            l + (1 - c) * {f} * sa * (sigma + c * ss * (m + c * cs * (2 * m * m - 1))) AS lam
            FROM ({query})"""
    a = "(1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u))))"
    b = "(u / 1024 * (256 + u * (-128 + u * (74 - 47 * u))))"
    return f"""SELECT fix.*, 6378.137e0 * (1 - {f}) * {a} * (sigma - {b} * ss * (m + {b} / 4
        * (cs * (2 * m * m - 1) - {b} / 6 * m * (4 * ss * ss - 3) * (4 * m * m - 3)))) AS {output_col}
        FROM ({query})"""


def bearing_sql(lat1: str, lat2: str, delta_lon: str) -> str:
    """Build the bearing in degrees from ``lat1`` to ``lat2``, ``delta_lon`` degrees apart."""
    lat1, lat2, delta_lon = (f"radians({angle})" for angle in (lat1, lat2, delta_lon))
    bearing = f"""degrees(atan2(sin({delta_lon}) * cos({lat2}),
        cos({lat1}) * sin({lat2}) - sin({lat1}) * cos({lat2}) * cos({delta_lon})))"""
    return f"if({bearing} = -180, 180, {bearing})"


def is_sigma_outlier(value: str, partition_by: str) -> str:
    """Build a predicate for values at least 3 sample standard deviations from the group mean."""
    mean, stddev, min_value, max_value = (
        f"{agg_func}({value}) OVER (PARTITION BY {partition_by})"
        for agg_func in ("avg", "stddev_samp", "min", "max")
    )
    return f"""({stddev} IS NOT NULL AND ({min_value} = {max_value}
        OR {value} >= {mean} + 3 * {stddev} OR {value} <= {mean} - 3 * {stddev}))"""


def cleaning_ctes(
    surface_query: str, partition_by: str, order_by: str, speed_limit: int = 60
) -> str:
    """Build the CTEs that derive ``speeds``, ``clean`` and ``features`` from ``surface_query``."""
    window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    valid_fixes_query = f"""SELECT *, lag(lon) {window} AS lon_shift, lag(lat) {window} AS lat_shift FROM timed
        WHERE delta_us IS NOT NULL AND isfinite(temp) AND isfinite(lon) AND abs(lat) <= 90"""
    return f"""
    surface AS ({surface_query}),
    timed AS (SELECT *, epoch_us(datetime) - epoch_us(lag(datetime) {window}) AS delta_us
        FROM surface),
    speeds AS MATERIALIZED (SELECT *, delta_us / 1e6 AS delta_time,
        3600 * delta_space / nullif(delta_time, 0) AS speed FROM ({with_geodesic(valid_fixes_query)})),
    moving AS (SELECT *, {is_sigma_outlier("speed", partition_by)} AS outlier
        FROM speeds WHERE speed <> 0 AND speed < {speed_limit}),
    steady AS (SELECT * FROM moving WHERE NOT outlier),
    clean AS (SELECT * FROM steady QUALIFY NOT {is_sigma_outlier("temp", partition_by)}),
    features AS (SELECT *, 1000 * (temp - lag(temp) {window}) / delta_space AS temp_gradient,
        sum(delta_us) {window} / 1e6 AS time_travel,
        {bearing_sql("lon", "lon_shift", "lat_shift - lat")} / 180 AS direction FROM clean)"""


def boxplot_stats_sql(source: str, group_keys: str) -> str:
    """Build a query for the box plot statistics of column ``value`` in each group of ``source``."""
    quartiles = ", ".join(
        f"""sorted[floor({p} * (n - 1))::INT + 1] + ({p} * (n - 1)) % 1
        * (sorted[ceil({p} * (n - 1))::INT + 1] - sorted[floor({p} * (n - 1))::INT + 1])
        AS {name}"""
        for name, p in (("q1", "0.25e0"), ("median", "0.5e0"), ("q3", "0.75e0"))
    )
    return f"""
    SELECT {group_keys}, n AS n_values, q1, median, q3,
        least(q1, min(value) FILTER (NOT flier)) AS whisker_low,
        greatest(q3, max(value) FILTER (NOT flier)) AS whisker_high,
        count(*) FILTER (flier) AS n_fliers
    FROM (SELECT *, value < q1 - 1.5e0 * (q3 - q1) OR value > q3 + 1.5e0 * (q3 - q1) AS flier
        FROM (SELECT {group_keys}, n, q1, median, q3, unnest(sorted) AS value
            FROM (SELECT *, {quartiles}
                FROM (SELECT {group_keys}, count(*) AS n, list(value ORDER BY value) AS sorted
                    FROM ({source}) WHERE value IS NOT NULL GROUP BY ALL))))
    GROUP BY {group_keys}, n, q1, median, q3"""
