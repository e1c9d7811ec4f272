WITH incoming AS (${cleaned_sellers})
SELECT *, 'kept' AS merge_action FROM sellers ANTI JOIN incoming USING (seller_id)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN sellers USING (seller_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM sellers)
UNION ALL
SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM sellers) SEMI JOIN sellers USING (seller_id)
