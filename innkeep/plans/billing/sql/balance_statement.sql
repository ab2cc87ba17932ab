-- uses: customer_balance
SELECT customer_id, unnest([1, 2, 3]) AS line_no,
       concat('Customer ', name, ' ', surname, ' ',
              unnest(['have total orders on', 'paid', 'have to pay']), ': $',
              unnest([total_due, total_paid, balance])::HUGEINT) AS text
FROM customer_balance
