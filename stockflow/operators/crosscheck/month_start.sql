-- uses: budget
SELECT row_id, month_text, month FROM budget
