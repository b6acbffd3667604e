-- The accuracy of each run per true entity.
SELECT run_name, canonical, count(*) AS n, count(*) FILTER (correct) AS n_correct, avg(correct::INT) AS accuracy
FROM judge_predictions
GROUP BY ALL
