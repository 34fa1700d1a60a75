SELECT risk_level, count(*) AS count FROM risk_scores GROUP BY risk_level
ORDER BY CASE risk_level WHEN 'Critical' THEN 0 WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END, risk_level NULLS LAST
