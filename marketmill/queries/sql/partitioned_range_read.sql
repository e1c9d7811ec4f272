SELECT * FROM transactions WHERE order_date BETWEEN DATE '2023-12-20' AND DATE '2024-02-10'
