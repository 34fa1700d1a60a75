SELECT shipment_id, risk_score, CASE WHEN risk_score >= 80 THEN 'Critical' WHEN risk_score >= 60 THEN 'High' WHEN risk_score >= 30 THEN 'Medium' ELSE 'Low' END AS risk_level, risk_level AS stored_level,
  coalesce(risk_level = CASE WHEN risk_score >= 80 THEN 'Critical' WHEN risk_score >= 60 THEN 'High' WHEN risk_score >= 30 THEN 'Medium' ELSE 'Low' END, false) AS matches FROM risk_scores
