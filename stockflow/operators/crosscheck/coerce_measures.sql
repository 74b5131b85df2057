-- uses: budget
SELECT row_id, qty, CAST(amount AS DOUBLE) AS amount, CAST(approved AS DOUBLE) AS approved FROM budget
