SELECT ticket_id, note_norm, ai_topic, ai_topic_source FROM read_tickets
