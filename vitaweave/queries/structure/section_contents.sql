WITH fields AS (
    SELECT cv_id, unnest([
        {'section': 'email', 'place': 1, 'name': 'email', 'items': if(email IS NULL, NULL, [email]), 'years': NULL},
        ('education', 1, 'education', education, NULL),
        ('education', 2, 'educational_history', educational_history, NULL),
        ('education', 3, 'degree', degree, NULL),
        ('education', 4, 'college_name', college_name, NULL),
        ('education', 5, 'university', university, NULL),
        ('education', 6, 'college', college, NULL),
        ('experience', 1, 'experience', experience, NULL),
        ('experience', 2, 'designation', designation, NULL),
        ('experience', 3, 'company_names', company_names, NULL),
        ('experience', 4, 'total_experience', NULL, total_experience),
        ('experience', 5, 'experience_years', NULL, experience_years),
        ('skills', 1, 'skills', skills, NULL)
    ]) AS f
    FROM (SELECT DISTINCT * FROM cv_fields)
)
SELECT cv_id, f.section AS section,
       CASE WHEN f.items IS NOT NULL OR f.years IS NOT NULL THEN f.name END AS source_column,
       f.items AS content_items,
       f.years AS content_years,
       coalesce(if(f.name = 'email', f.items[1] != '', len(f.items) > 0), f.years != 0, false) AS present
FROM fields
QUALIFY row_number() OVER (PARTITION BY cv_id, f.section ORDER BY source_column IS NULL, f.place) = 1
