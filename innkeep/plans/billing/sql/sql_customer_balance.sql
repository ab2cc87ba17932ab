-- uses: person_balances
SELECT DISTINCT entry_id, person_id, if(balance IS NULL, 'unknown_person', 'answered') AS outcome,
       total_due, total_paid, balance
FROM desk_log LEFT JOIN person_balances USING (person_id)
WHERE verb = 'balance'
