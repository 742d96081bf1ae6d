-- The descriptions of at least one meal in 500.
SELECT lower(trim(answer['meal_description'], ' ')) AS meal_description, count(*) AS records
FROM form_answers
WHERE form_name = 'meal_description_form' AND meal_description <> ''
GROUP BY meal_description
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
