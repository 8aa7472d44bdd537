-- uses: judged_records
-- What load_reviews_csv returns, apart from the surrogate key.
SELECT
    typed[1] AS review_id,
    typed[2] AS order_id,
    typed[3]::INT AS review_score,
    typed[4] AS review_comment_title,
    typed[5] AS review_comment_message,
    typed[6]::TIMESTAMP AS review_creation_date,
    typed[7]::TIMESTAMP AS review_answer_timestamp
FROM judged_records
WHERE table_name = 'order_reviews' AND fault IS NULL
