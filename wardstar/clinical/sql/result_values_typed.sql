SELECT
    * EXCLUDE (trimmed, shape, numbers),
    CASE
        WHEN coalesce(trimmed, '') = '' THEN 'missing'
        WHEN shape IN ('0', '-0') THEN 'number'
        WHEN shape = '0/0' THEN 'pair'
        WHEN shape IN ('<0', '>0') THEN 'bound'
        ELSE 'text'
    END AS value_kind,
    if(value_kind = 'text', NULL, numbers[1])::DOUBLE AS first_number,
    if(value_kind = 'pair', numbers[2], NULL)::DOUBLE AS second_number
FROM (
    SELECT
        *,
        trim(result_value, ' ') AS trimmed,
        regexp_replace(trimmed, '[0-9]{1,9}(\.[0-9]+)?', '0', 'g') AS shape,
        regexp_extract_all(trimmed, '-?[0-9.]+') AS numbers
    FROM omr
)
