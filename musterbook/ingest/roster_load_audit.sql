-- For each archived export, whether it loads, and what becomes of its lines.
WITH texts AS (
    SELECT
        file_name,
        regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n|\r|\n') AS lines
    FROM roster_files
),
filled AS (
    SELECT
        file_name,
        [
            string_split(line, chr(9)) FOR line IN lines
            IF NOT regexp_full_match(line, '[\pZ\v\f\x{1C}-\x{1F}\x{85}]*')
        ] AS lines
    FROM texts
),
statuses AS (
    SELECT
        file_name,
        CASE
            WHEN NOT ends_with(file_name, '.txt') THEN 'ignored'
            WHEN len(lines) = 0 THEN 'empty'
            WHEN len(lines[1]) <> 11 THEN 'bad_header'
            ELSE 'loaded'
        END AS file_status,
        CASE WHEN file_status = 'loaded' THEN lines[2:] ELSE [] END AS body
    FROM filled
)
SELECT
    file_name,
    file_status,
    len(body) AS data_lines,
    len([1 FOR fields IN body IF len(fields) > 11]) AS long_lines,
    len([1 FOR fields IN body IF len(fields) < 11]) AS short_lines,
    len([
        1 FOR fields IN body
        IF len(fields) <= 11 AND regexp_matches(fields[10], 'VERIFIED_BOT|BOT_HTTP_INTERACTIONS')
    ]) AS bot_lines,
    data_lines - long_lines - bot_lines AS loaded_rows
FROM statuses
