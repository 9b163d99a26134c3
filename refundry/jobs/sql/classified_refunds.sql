SELECT ticket_id, refund_reason_code, ai_topic, ai_topic_source, ai_replacement_signal, ai_low_info_note,
       if(ai_topic = 'unknown', '', coalesce(array_to_string(list_sort(list_distinct(codes)), '|'), ''))
           AS ai_suggested_codes,
       CASE WHEN ai_topic <> 'unknown' THEN coalesce(list_contains(codes, refund_reason_code), false) END
           AS ai_code_matches_text,
       refund_reason_code IS NOT DISTINCT FROM 'GW-OTHER' AND ai_topic NOT IN ('unknown', 'goodwill')
           AS ai_gw_specific_reason,
       refund_reason_code IS DISTINCT FROM 'GW-OTHER' AND ai_code_matches_text IS FALSE AS ai_code_mismatch,
       ai_gw_specific_reason OR ai_code_mismatch OR ai_replacement_signal = 'both_remedies_stated' AS ai_needs_review
FROM read_tickets
WHERE has_refund
