SELECT ticket_id, created_at, month, quarter, customer_id, order_id, order_join, refund_amount_norm,
       refund_reason_code, replacement_issued, product_sku, product_name, agent_id, agent_name, agent_team,
       assigned_team, source_system, customer_message, agent_notes, exception_class,
       upper(exception_class[1]) || exception_class[2:] AS confidence,
       ['Both remedies on record', 'Flag and note conflict', 'Both remedies in the note', 'Replacement discussed',
        'Replacement on a related ticket'][case_no] AS classification,
       ['The ticket carries a refund amount and is flagged as replaced.',
        'The ticket is flagged as replaced, yet the agent wrote that no replacement was given.',
        'The agent wrote that a replacement went out too, though the ticket is not flagged.',
        'The note brings up a replacement without saying that one was sent.',
        'Another ticket of the same order is flagged as replaced; it may concern a different incident.'
       ][case_no] AS evidence,
       evidence_source, customer_message_mentions_replacement, order_id_basis, text_corroborated,
       cross_ticket_partner, repl_cost_inr
FROM graded_refunds
WHERE case_no > 0
