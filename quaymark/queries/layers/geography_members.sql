-- The destination dimension without its surrogate key.
SELECT DISTINCT COLUMNS('^(order_(city|state|country|region)|market)$') FROM {{silver_build}}
