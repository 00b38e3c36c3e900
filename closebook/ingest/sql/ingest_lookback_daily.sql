SELECT * FROM {first_fetched_bars} WHERE date BETWEEN DATE '2025-06-24' AND DATE '2025-06-30'
