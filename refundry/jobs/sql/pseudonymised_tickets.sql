SELECT
    coalesce((SELECT pseudonym FROM id_pseudonyms WHERE prefix = 'case' AND id = ticket_id), ticket_id)
        AS ticket_id,
    coalesce((SELECT pseudonym FROM id_pseudonyms WHERE prefix = 'customer' AND id = customer_id), customer_id)
        AS customer_id,
    coalesce((SELECT pseudonym FROM id_pseudonyms WHERE prefix = 'order' AND id = order_id), order_id)
        AS order_id,
    coalesce((SELECT pseudonym FROM id_pseudonyms WHERE prefix = 'agent' AND id = agent_id), agent_id)
        AS agent_id,
    coalesce((SELECT pseudonym FROM id_pseudonyms WHERE prefix = 'sku' AND id = product_sku), product_sku)
        AS product_sku,
    month, refund_reason_code, refund_amount_norm
FROM canonical_tickets
