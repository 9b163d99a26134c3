WITH tokens(token) AS (
    SELECT regexp_replace(name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') FROM agent_roster
    UNION
    SELECT unnest(regexp_extract_all(name, '[^\t-\r\x{85}\p{Z}]{3,}')) FROM agent_roster
)
SELECT token, length(token)::INTEGER AS token_length,
       (row_number() OVER (ORDER BY length(token) DESC, token))::INTEGER AS mask_order
FROM tokens
WHERE token <> ''
