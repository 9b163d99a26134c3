SELECT exported_at::DATE AS export_day, source_system, count(*) AS export_lines,
       count(*) - count(created_at) AS bad_created, count(refund_amount_inr) - count(refund_amount_raw) AS bad_amounts,
       count(*) - count(order_id) AS without_order, max(exported_at::DATE - created_at::DATE)::INTEGER AS max_lag_days
FROM (SELECT DISTINCT ON (export_seq) * FROM export_lines)
GROUP BY 1, 2
