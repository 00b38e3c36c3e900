SELECT * FROM {first_fetched_bars} WHERE date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
