SELECT ticket_id, ai_replacement_signal, ai_low_info_note FROM read_tickets
