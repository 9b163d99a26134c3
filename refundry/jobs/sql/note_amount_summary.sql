SELECT count(*) AS notes_quoting, count(*) FILTER (agrees) AS notes_agreeing FROM note_amount_agreement
