WITH coded AS (
    SELECT grain, period, refund_amount_norm AS amount,
           CASE WHEN refund_reason_code IN ('GW-OTHER', 'DOA-REPL', 'LOST-TRANSIT', 'DUP-PAYMENT', 'CANCEL',
               'PRICE-ADJ',
                                            'RETURN-QC-OK', 'WTY-BUYBACK')
                THEN refund_reason_code ELSE 'unlisted' END AS code
    FROM period_lines
    WHERE has_refund AND refund_reason_code IS NOT NULL
)
SELECT grain, period,
       count(*) FILTER (code = 'GW-OTHER') AS count_gw_other,
       count(*) FILTER (code = 'DOA-REPL') AS count_doa_repl,
       count(*) FILTER (code = 'LOST-TRANSIT') AS count_lost_transit,
       count(*) FILTER (code = 'DUP-PAYMENT') AS count_dup_payment,
       count(*) FILTER (code = 'CANCEL') AS count_cancel,
       count(*) FILTER (code = 'PRICE-ADJ') AS count_price_adj,
       count(*) FILTER (code = 'RETURN-QC-OK') AS count_return_qc_ok,
       count(*) FILTER (code = 'WTY-BUYBACK') AS count_wty_buyback,
       count(*) FILTER (code = 'unlisted') AS count_unlisted,
       sum(if(code = 'GW-OTHER', amount, 0))::DECIMAL(28,2) AS value_gw_other,
       sum(if(code = 'DOA-REPL', amount, 0))::DECIMAL(28,2) AS value_doa_repl,
       sum(if(code = 'LOST-TRANSIT', amount, 0))::DECIMAL(28,2) AS value_lost_transit,
       sum(if(code = 'DUP-PAYMENT', amount, 0))::DECIMAL(28,2) AS value_dup_payment,
       sum(if(code = 'CANCEL', amount, 0))::DECIMAL(28,2) AS value_cancel,
       sum(if(code = 'PRICE-ADJ', amount, 0))::DECIMAL(28,2) AS value_price_adj,
       sum(if(code = 'RETURN-QC-OK', amount, 0))::DECIMAL(28,2) AS value_return_qc_ok,
       sum(if(code = 'WTY-BUYBACK', amount, 0))::DECIMAL(28,2) AS value_wty_buyback,
       sum(if(code = 'unlisted', amount, 0))::DECIMAL(28,2) AS value_unlisted
FROM coded
GROUP BY grain, period
