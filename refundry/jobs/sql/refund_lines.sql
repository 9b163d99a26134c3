SELECT * FROM kept_lines WHERE has_refund
