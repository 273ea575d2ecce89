SELECT department_name,
       row_number() OVER (ORDER BY icu_sort_key(department_name, 'en'), department_name) AS position
FROM (SELECT DISTINCT department_name FROM articles)
