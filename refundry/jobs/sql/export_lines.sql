-- Every export line, typed, in rupees, and ranked among the copies of its ticket.
WITH numbers AS (
    SELECT *,
           list_transform([refund_amount_inr, transfers, csat_score], lambda text:
               CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    THEN try_cast(trim(text) AS DECIMAL(38,18)) END) AS number,
           list_transform([created_at, first_response_at, resolved_at], lambda text:
               CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
                         AND text NOT LIKE '0000%'
                    THEN try_strptime(text, '%Y-%m-%d %H:%M') END) AS moment
    FROM ticket_export
), typed AS (
    SELECT * EXCLUDE (number, moment) REPLACE (
               moment[1] AS created_at,
               moment[2] AS first_response_at,
               moment[3] AS resolved_at,
               CASE WHEN number[2] = floor(number[2]) THEN try_cast(number[2] AS INTEGER) END AS transfers,
               CASE WHEN number[3] = floor(number[3]) THEN try_cast(number[3] AS INTEGER) END AS csat_score),
           created_at AS created_text,
           try_cast(round(number[1], 2) AS DECIMAL(18,2)) AS refund_amount_raw,
           CASE WHEN source_system = 'legacy_fd' THEN 100 ELSE 1 END AS scale_divisor
    FROM numbers
)
SELECT *,
       CASE WHEN scale_divisor = 100 THEN round(refund_amount_raw::DECIMAL(28,2) * 0.01, 2)
            ELSE refund_amount_raw END::DECIMAL(18,2) AS refund_amount_norm,
       refund_amount_raw IS NOT NULL AS has_refund,
       coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS month,
       coalesce(strftime(created_at, '%Y') || 'Q' || quarter(created_at), 'unknown') AS quarter,
       coalesce(status IN ('resolved', 'closed'), false) AS is_attended,
       count(DISTINCT source_system) OVER (PARTITION BY ticket_id) > 1 AS in_reimport_pair,
       row_number() OVER (PARTITION BY ticket_id ORDER BY source_system = 'helpdesk' DESC, export_seq) = 1 AS is_kept
FROM typed
