-- Every kept ticket with what the rulebook makes of its note and message.
WITH texts AS (
    SELECT *, lower(trim(regexp_replace(coalesce(agent_notes, ''), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))) AS note_norm,
           lower(trim(regexp_replace(coalesce(customer_message, ''), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))) AS message_norm
    FROM kept_lines
), hits AS (
    SELECT wording, rule_set, arg_min(rule_label, rule_order) AS label, arg_min(acceptable_codes, rule_order) AS codes,
           bool_or(rule_label = 'replacement_mentioned') AS mentions
    FROM (SELECT note_norm AS wording FROM texts UNION SELECT message_norm FROM texts)
    JOIN text_rules ON regexp_matches(wording, cue_pattern, 'i')
    GROUP BY wording, rule_set
)
SELECT t.*,
       coalesce(nt.label, mt.label, 'unknown') AS ai_topic,
       CASE WHEN nt.label IS NOT NULL THEN 'notes' WHEN mt.label IS NOT NULL THEN 'message' ELSE 'none' END
           AS ai_topic_source,
       coalesce(nt.codes, mt.codes, []) AS codes,
       coalesce(ns.label, 'none') AS ai_replacement_signal,
       regexp_full_match(note_norm,
           '[^\pL\pN_]*(cx ok|done|see prev|ok|noted|closed|resolved|\(sop [\p{Nd}.]+\))?'
           || '[^\pL\pN_]*(\(sop [\p{Nd}.]+\))?[^\pL\pN_]*') AS ai_low_info_note,
       coalesce(ms.mentions, false) AS customer_message_mentions_replacement
FROM texts t
LEFT JOIN hits nt ON nt.wording = note_norm AND nt.rule_set = 'topic'
LEFT JOIN hits mt ON mt.wording = message_norm AND mt.rule_set = 'topic'
LEFT JOIN hits ns ON ns.wording = note_norm AND ns.rule_set = 'signal'
LEFT JOIN hits ms ON ms.wording = message_norm AND ms.rule_set = 'signal'
