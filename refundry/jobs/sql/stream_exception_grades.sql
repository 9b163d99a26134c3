SELECT ticket_id, order_id, refund_amount_norm, case_no, exception_class, cross_ticket_partner
FROM graded_refunds
WHERE case_no > 0
