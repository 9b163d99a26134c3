SELECT queue_reason, count(*) AS refund_count, sum(refund_amount_norm)::DECIMAL(28,2) AS refund_value
FROM recode_queue
GROUP BY queue_reason
