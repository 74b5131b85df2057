-- Each plan revision once, with its UTC day.
SELECT DISTINCT *,
    CAST(timezone('UTC', revised_at) AS DATE) AS day,
    CAST(timezone('UTC', loaded_at) AS DATE) AS loaded_on
FROM plan_revisions
