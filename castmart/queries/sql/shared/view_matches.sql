SELECT v.view_id, v.sort_by, v.sort_desc, v.page_no, p.*
FROM saved_views AS v
JOIN people AS p
  ON (coalesce(len(v.departments), 0) = 0 OR list_contains(v.departments, p.department))
 AND (coalesce(len(v.genders), 0) = 0 OR list_contains(v.genders, p.gender))
 AND (coalesce(len(v.tiers), 0) = 0 OR list_contains(v.tiers, p.popularity_tier))
 AND (v.score_range.min_score IS NULL OR p.popularity_score >= v.score_range.min_score)
 AND (v.score_range.max_score IS NULL OR p.popularity_score <= v.score_range.max_score)
 AND (coalesce(v.name_text, '') = '' OR contains(lower(p.person_name), lower(v.name_text)))
