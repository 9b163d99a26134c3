SELECT ticket_id, exception_class, evidence_source, customer_message, agent_notes FROM exception_register
