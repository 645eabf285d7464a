SELECT customer_id, max(action_date) AS last_erased_at
FROM audit_purge
WHERE customer_id IS NOT NULL
    AND lower(rtrim(action_type, ' ')) IN ('droit_oubli', 'purge_inactive_customer')
GROUP BY ALL
