SELECT exception_class, signoff, count(*) AS cases, sum(refund_amount_norm)::DECIMAL(28,2) AS refund_value,
       coalesce(sum(repl_cost_inr), 0)::DECIMAL(28,2) AS repl_cost_inr
FROM exception_signoff
GROUP BY exception_class, signoff
