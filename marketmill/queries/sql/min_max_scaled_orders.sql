SELECT
    transaction_id,
    (quantity - min(quantity) OVER ())
        / coalesce(nullif(max(quantity) OVER () - min(quantity) OVER (), 0), 1) AS quantity_scaled,
    (unit_price - min(unit_price) OVER ())
        / coalesce(nullif(max(unit_price) OVER () - min(unit_price) OVER (), 0), 1) AS unit_price_scaled,
    (total_amount - min(total_amount) OVER ())
        / coalesce(nullif(max(total_amount) OVER () - min(total_amount) OVER (), 0), 1) AS total_amount_scaled
FROM transactions
