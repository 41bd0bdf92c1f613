SELECT *, {{ most_watched }} AS most_watch
FROM (SELECT contract, {{ category_sums }} FROM ({{ views }}) GROUP BY contract)
ORDER BY contract
