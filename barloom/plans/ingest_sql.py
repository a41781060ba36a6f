"""DuckDB SQL for the ingest jobs."""

from barloom.names import BAR_COLUMNS, PRICE_COLUMNS
from barloom.plans.indicators_sql import STUDY_PANEL
from barloom.plans.inputs_sql import IS_TARGET, STOCK_BARS, current, each

CURRENT_BARS = f"""
    SELECT symbol, trade_date, open, high, low, close, volume, fetched_at, download_id, n_versions
    FROM ({current("daily_bars")})
    JOIN (SELECT symbol, trade_date, count(DISTINCT fetched_at) AS n_versions FROM daily_bars GROUP BY ALL)
    USING (symbol, trade_date)
"""

DOWNLOAD_OUTCOMES = f"""
    SELECT symbol, count(*) AS n_requests,
           {each("count(*) FILTER (outcome = '$') AS n_$", ("loaded", "empty", "failed"))},
           last(outcome ORDER BY fetched_at, download_id) AS last_outcome,
           last(error_text ORDER BY fetched_at, download_id) FILTER (outcome = 'failed') AS last_error
    FROM (
        SELECT *, CASE WHEN error_text IS NOT NULL THEN 'failed'
                       WHEN download_id IN (SELECT download_id FROM daily_bars) THEN 'loaded'
                       ELSE 'empty' END AS outcome
        FROM download_log
    )
    GROUP BY symbol
"""

_IS_NUMERIC = (
    "regexp_full_match($_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
)
DECIMAL_FIELD = f"CASE WHEN {_IS_NUMERIC} AND isfinite(try_cast($_text AS DOUBLE)) THEN try_cast($_text AS DOUBLE) END AS $"
_VOLUME_FIELD = f"CASE WHEN {_IS_NUMERIC} AND try_cast($_text AS DOUBLE) % 1 = 0 THEN try_cast($_text AS BIGINT) END AS $"

FILE_LINES = rf"""
    WITH files AS (
        SELECT *, regexp_replace(string_split(file_path, '/')[-1], '[.]csv$', '') AS symbol,
               string_split_regex(regexp_replace(coalesce(file_text, ''), '^' || chr(65279), ''), '\r?\n') AS lines
        FROM bar_files
    ), lines AS (
        SELECT file_id, landed_at, symbol, coalesce(file_text, '') = '' AS is_empty,
               [regexp_replace(lower(trim(h, ' ')), '_(core|sec)$', '') FOR h IN string_split(lines[1], ',')] AS names,
               generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
        FROM files
    ), texts AS (
        SELECT *, string_split(line, ',') AS fields, list_has_all(names, ['date', 'close']) AS has_header,
               {each("trim(fields[list_position(names, '$')], ' ') AS $_text", ("date", *BAR_COLUMNS))}
        FROM lines
    )
    SELECT *, {each(DECIMAL_FIELD, PRICE_COLUMNS)}, {each(_VOLUME_FIELD, ["volume"])},
           CASE WHEN regexp_full_match(date_text, '\d\d\d\d-\d\d-\d\d') AND date_text >= '0001'
                THEN try_cast(date_text AS DATE) END AS trade_date,
           line_no > 1 AND has_header AND len(fields) = len(names) AND trade_date IS NOT NULL AS is_bar
    FROM texts
"""

READ_BAR_FILES = f"""
    SELECT file_id, line_no, symbol, trade_date, open, high, low, close, volume FROM ({FILE_LINES}) WHERE is_bar
"""

BAR_FILE_AUDIT = f"""
    SELECT file_id, symbol,
           CASE WHEN is_empty THEN 'empty' WHEN NOT has_header THEN 'bad_header' WHEN n_rows = 0 THEN 'no_rows'
                WHEN n_lines > n_rows OR n_bad_cells > 0 THEN 'partial' ELSE 'ok' END AS status,
           n_lines, n_rows, n_lines - n_rows AS n_rejected, n_bad_cells
    FROM (
        SELECT file_id, symbol, is_empty, has_header,
               count(*) FILTER (line_no > 1 AND line <> '') AS n_lines,
               count(*) FILTER (is_bar) AS n_rows,
               {each("count(*) FILTER (is_bar AND $_text <> '' AND $ IS NULL)", BAR_COLUMNS, " + ")} AS n_bad_cells
        FROM ({FILE_LINES}) GROUP BY ALL
    )
"""

UPSERT_BAR_FILES = f"""
    WITH incoming AS (
        SELECT * FROM ({FILE_LINES}) WHERE is_bar
        QUALIFY row_number()
            OVER (PARTITION BY symbol, trade_date ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
    )
    SELECT symbol, trade_date,
           {each("CASE WHEN landed_at > fetched_at OR fetched_at IS NULL THEN f.$ ELSE s.$ END AS $", BAR_COLUMNS)},
           greatest(landed_at, fetched_at) AS as_of,
           CASE WHEN fetched_at IS NULL THEN 'insert' WHEN landed_at > fetched_at THEN 'update'
                ELSE 'keep' END AS action
    FROM ({current("daily_bars")}) s FULL JOIN incoming f USING (symbol, trade_date)
"""

PANEL_CSV_ROUND_TRIP = f"""
    SELECT symbol, trade_date, CASE WHEN {IS_TARGET} THEN 'core' ELSE 'sec' END AS role, open, high, low, close, volume
    FROM ({STOCK_BARS})
"""

CORE_PANEL_INGEST = f"SELECT * FROM ({STUDY_PANEL}) WHERE {IS_TARGET}"
