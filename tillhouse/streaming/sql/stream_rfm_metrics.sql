-- Recency, frequency and spend after all deliveries.
SELECT * EXCLUDE (first_day) FROM ${rfm_metrics}
