-- Every refund of the canonical fact with its grade and replacement cost.
WITH numbered AS (
    SELECT c.*, r.ai_topic, r.customer_message_mentions_replacement, p.cross_ticket_partner AS partner,
           r.ai_replacement_signal IN ('both_remedies_stated', 'replacement_mentioned') AS text_corroborated,
           CASE WHEN c.replacement_issued = 'Y' THEN if(r.ai_replacement_signal = 'declined_or_not_given', 2, 1)
                WHEN r.ai_replacement_signal = 'both_remedies_stated' THEN 3
                WHEN r.ai_replacement_signal = 'replacement_mentioned' THEN 4
                WHEN p.ticket_id IS NOT NULL THEN 5
                ELSE 0 END AS case_no
    FROM canonical_tickets c
    JOIN read_tickets r ON r.ticket_id = c.ticket_id
    LEFT JOIN replacement_partners p ON p.ticket_id = c.ticket_id
    WHERE c.has_refund
)
SELECT *,
       ['not_confirmed', 'confirmed', 'ambiguous', 'likely', 'ambiguous', 'ambiguous'][case_no + 1] AS exception_class,
       CASE WHEN case_no = 1 THEN if(text_corroborated, 'structured field + agent note', 'structured field')
            WHEN case_no = 2 THEN 'structured field vs agent note (contradiction)'
            WHEN case_no IN (3, 4) THEN 'agent note'
            WHEN case_no = 5 AND order_join = 'fallback_cust_sku'
                THEN 'cross-ticket/order evidence (order inferred from customer+SKU)'
            WHEN case_no = 5 THEN 'cross-ticket/order evidence (order_id quoted on ticket)' END AS evidence_source,
       CASE WHEN case_no = 5 THEN partner END AS cross_ticket_partner,
       CASE order_join WHEN 'order_id' THEN 'quoted on ticket' WHEN 'fallback_cust_sku' THEN 'inferred (customer+SKU)'
            ELSE 'none' END AS order_id_basis,
       (unit_cost_inr + 340)::DECIMAL(18,2) AS repl_cost_inr
FROM numbered
