"""DuckDB reference queries for the jobs that clean and scale bar data."""

from barloom.names import BAR_COLUMNS, PANEL_COLUMNS
from barloom.plans.indicators_sql import INDICATOR_PANEL
from barloom.plans.ingest_sql import DECIMAL_FIELD, FILE_LINES
from barloom.plans.inputs_sql import (
    STOCK_BARS,
    UNREPAIRED_BARS,
    each,
    extended,
    filled,
    interpolated,
    logged,
    replaced,
    standardized,
)


def _with_match_count(source: str, condition: str, output_col: str) -> str:
    return extended(
        source,
        each(f"CASE WHEN {condition} THEN 1 ELSE 0 END", BAR_COLUMNS, " + ")
        + f" AS {output_col}",
    )


FILL_GAPS = filled(
    _with_match_count(
        STOCK_BARS, "$ IS NULL AND count($) OVER (PARTITION BY symbol) > 0", "n_filled"
    ),
    BAR_COLUMNS,
)

INTERPOLATE_GAPS = interpolated(STOCK_BARS, BAR_COLUMNS)

FLOOR_NONPOSITIVE = filled(
    replaced(
        _with_match_count(STOCK_BARS, "$ <= 0", "n_floored"),
        "CASE WHEN $ <= 0 THEN 1e-10 ELSE $ END",
        BAR_COLUMNS,
    ),
    BAR_COLUMNS,
)

REPLACE_LARGE_VALUES = interpolated(
    replaced(
        _with_match_count(
            UNREPAIRED_BARS,
            "isinf($::DOUBLE) OR ($ > 1e10 AND NOT isnan($::DOUBLE))",
            "n_replaced",
        ),
        "CASE WHEN isfinite($::DOUBLE) AND $ <= 1e10 THEN $ END",
        BAR_COLUMNS,
    ),
    BAR_COLUMNS,
)

LOG_STANDARD_SCALE = standardized(logged(STOCK_BARS, BAR_COLUMNS), BAR_COLUMNS)

_SPLIT_EXPR = "CASE WHEN 5 * row_number() OVER w <= 4 * count(*) OVER (PARTITION BY symbol) THEN 'train' ELSE 'test' END"
_TRAINING_WINDOW_ARGS = "(CASE WHEN split = 'train' THEN $ END) OVER ()"
_Z_SCORE_EXPR = f"($ - avg{_TRAINING_WINDOW_ARGS}) / CASE WHEN min{_TRAINING_WINDOW_ARGS} = max{_TRAINING_WINDOW_ARGS} THEN 1 ELSE stddev_pop{_TRAINING_WINDOW_ARGS} END AS $"

SCALE_ON_TRAINING_ROWS = f"""
    SELECT symbol, trade_date, split, {each(_Z_SCORE_EXPR, BAR_COLUMNS)} FROM ({extended(STOCK_BARS, _SPLIT_EXPR + " AS split")})
"""

_IS_OUTLIER = "min($) OVER () < max($) OVER () AND abs($ - avg($) OVER ()) > 3 * stddev_pop($) OVER ()"

REMOVE_OUTLIERS = f"""
    SELECT * FROM ({INDICATOR_PANEL}) QUALIFY ({each(_IS_OUTLIER, PANEL_COLUMNS, " OR ")}) IS NOT TRUE
"""

CLEAN_CSV_PANEL = f"""
    WITH bars AS MATERIALIZED (
        SELECT file_id, line_no, symbol, trade_date, names, fields FROM ({FILE_LINES}) WHERE is_bar
    ), texts AS (
        SELECT file_id, line_no, column_name, trim(fields[list_position(names, column_name)], ' ') AS value_text
        FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM bars)
        WHERE column_name NOT IN ('', 'date', 'open', 'high', 'low')
    ), numbers AS MATERIALIZED (
        SELECT file_id, line_no, column_name, {each(DECIMAL_FIELD, ["value"])} FROM texts
    ), fits AS (
        SELECT column_name, avg(value) AS mean, stddev_pop(value) AS deviation, min(value) < max(value) AS varies
        FROM numbers GROUP BY ALL HAVING count(value) > 0
    ), outliers AS (
        SELECT file_id, line_no FROM numbers JOIN fits USING (column_name)
        WHERE varies AND abs(value - mean) > 3 * deviation
    ), kept AS (
        SELECT file_id, line_no, symbol, trade_date, unnest((SELECT list(column_name) FROM fits)) AS column_name
        FROM bars ANTI JOIN outliers USING (file_id, line_no)
    )
    SELECT kept.*, value FROM kept LEFT JOIN numbers USING (file_id, line_no, column_name)
"""
