SELECT section, period,
       if(section = 'G_agent_canonical',
          coalesce((SELECT pseudonym FROM id_pseudonyms WHERE prefix = 'agent' AND id = item), item), item) AS item,
       refund_count, refund_value_inr
FROM reconciliation_ledger
