-- The payments with their value in dollars at the fixed rates.
SELECT *,
       amount::DECIMAL(30, 0) * CASE currency WHEN 'eur' THEN 1.2 WHEN 'gbp' THEN 1.4 ELSE 1.0 END
       AS dollars
FROM payment
