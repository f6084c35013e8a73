SELECT
    row_id,
    coalesce(string_agg(problem_name, ', ' ORDER BY position), any_value(customer_problems)) AS customer_problems,
    count(fragment)::INT AS fragments, count(score)::INT AS matched
FROM {complaint_matches} RIGHT JOIN {visits} USING (row_id)
GROUP BY row_id
