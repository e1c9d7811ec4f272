WITH incoming AS (${cleaned_transactions})
SELECT *, 'kept' AS merge_action FROM transactions ANTI JOIN incoming USING (transaction_id)
UNION ALL
SELECT *, 'replaced' FROM incoming SEMI JOIN transactions USING (transaction_id)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN transactions USING (transaction_id)
