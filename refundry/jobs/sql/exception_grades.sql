SELECT ticket_id, case_no, exception_class, evidence_source, cross_ticket_partner FROM graded_refunds
