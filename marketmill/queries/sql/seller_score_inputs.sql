SELECT
    seller_id, all_orders, completed_orders, completion_rate, gmv_90d, gmv_current_month, gmv_prev_month, growth_rate
FROM (${current_seller_measures})
