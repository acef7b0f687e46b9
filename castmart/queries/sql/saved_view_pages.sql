WITH keyed AS (
    SELECT
        *,
        sort_desc IS NOT false AS down,
        CASE sort_by WHEN 'person_name' THEN person_name WHEN 'department' THEN department
             WHEN 'gender' THEN gender END AS text_key,
        if(sort_by IN ('person_name', 'department', 'gender'), NULL, units) AS score_key
    FROM view_matches
)
SELECT
    view_id,
    rank() OVER (
        PARTITION BY view_id
        ORDER BY if(down, text_key, NULL) DESC NULLS LAST, text_key NULLS LAST,
                 if(down, score_key, NULL) DESC NULLS LAST, score_key NULLS LAST, person_sk
    ) AS position,
    person_name, department, gender, popularity_score
FROM keyed
QUALIFY (position - 1) // 25 + 1 = greatest(page_no, 1)
