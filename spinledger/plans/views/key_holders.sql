-- Per round id, its ledger row or, without one, its first valid record.
SELECT *, 'ledger' AS held_by FROM ledger_rounds
UNION ALL
SELECT * EXCLUDE (partition_id, log_offset, log_time, copy_no), 'log'
FROM valid_rounds ANTI JOIN ledger_rounds USING (round_id)
WHERE copy_no = 1
