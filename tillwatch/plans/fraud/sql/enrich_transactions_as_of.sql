-- uses: transactions_linked_as_of
SELECT * EXCLUDE (fio) FROM transactions_linked_as_of
