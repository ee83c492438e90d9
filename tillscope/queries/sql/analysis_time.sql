-- The moment that stands in for "now".
SELECT max(analysis_formation) AS as_of FROM date_of_analysis_formation
