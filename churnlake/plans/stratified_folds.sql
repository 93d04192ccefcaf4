-- Five unshuffled folds per churn class: rank r of n_c gives floor(5 (r - 1) / n_c).
WITH l AS (
    SELECT *, CASE WHEN customer_status = 'Churned' THEN 1 ELSE 0 END AS churn FROM telecom_customers
), r AS (
    SELECT customer_id, churn,
        row_number() OVER (PARTITION BY churn ORDER BY customer_id, tenure_in_months NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, married NULLS FIRST, number_of_dependents NULLS FIRST, city NULLS FIRST, zip_code NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, number_of_referrals NULLS FIRST, offer NULLS FIRST, phone_service NULLS FIRST, avg_monthly_long_distance_charges NULLS FIRST, multiple_lines NULLS FIRST, internet_service NULLS FIRST, internet_type NULLS FIRST, avg_monthly_gb_download NULLS FIRST, online_security NULLS FIRST, online_backup NULLS FIRST, device_protection_plan NULLS FIRST, premium_tech_support NULLS FIRST, streaming_tv NULLS FIRST, streaming_movies NULLS FIRST, streaming_music NULLS FIRST, unlimited_data NULLS FIRST, contract NULLS FIRST, paperless_billing NULLS FIRST, payment_method NULLS FIRST, monthly_charge NULLS FIRST, total_charges NULLS FIRST, total_refunds NULLS FIRST, total_extra_data_charges NULLS FIRST, total_long_distance_charges NULLS FIRST, total_revenue NULLS FIRST, customer_status NULLS FIRST, churn_category NULLS FIRST, churn_reason NULLS FIRST) AS rk,
        count(*) OVER (PARTITION BY churn) AS n_c
    FROM l
)
SELECT customer_id, churn, floor(5 * (rk - 1) / n_c)::INTEGER AS fold FROM r
