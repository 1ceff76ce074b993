SELECT *, CAST(year(order_date) AS INTEGER) AS order_year FROM order_lines
