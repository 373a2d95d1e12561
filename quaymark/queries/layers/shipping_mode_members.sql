-- The shipping-mode dimension without its surrogate key.
SELECT shipping_mode FROM {{silver_build}} GROUP BY ALL
