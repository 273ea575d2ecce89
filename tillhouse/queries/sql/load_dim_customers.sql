FROM customers
