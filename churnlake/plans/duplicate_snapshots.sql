-- Groups of RAW rows equal in everything but the event id.
SELECT min(event_id) AS first_event_id, max(event_id) AS last_event_id, count(*) AS copies
FROM customer_events_raw
GROUP BY gender, age, married, number_of_dependents, number_of_referrals, tenure_in_months, offer, phone_service, avg_monthly_long_distance_charges, multiple_lines, internet_service, internet_type, avg_monthly_gb_download, online_security, online_backup, device_protection_plan, premium_tech_support, streaming_tv, streaming_movies, streaming_music, unlimited_data, contract, paperless_billing, payment_method, monthly_charge, total_charges, total_refunds, total_extra_data_charges, total_long_distance_charges, total_revenue, customer_status, event_timestamp
HAVING count(*) >= 2
