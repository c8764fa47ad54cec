WITH pieces AS (
    SELECT row_pos, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT row_pos, regexp_split_to_array(notes, '[;|,]') AS parts FROM employees_raw)
), pairs AS (
    SELECT row_pos, place, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$' AS padding,
           regexp_replace(split_part(piece, ':', 1), padding, '', 'g') AS note_key,
           regexp_replace(substr(piece, instr(piece, ':') + 1), padding, '', 'g') AS note_value
    FROM pieces
    WHERE contains(piece, ':')
)
SELECT row_pos, note_key, arg_max(note_value, place) AS note_value
FROM pairs
GROUP BY row_pos, note_key
