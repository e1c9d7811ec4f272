WITH transactions AS (${cleaned_transactions})
FROM (${user_segments})
