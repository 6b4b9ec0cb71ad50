SELECT *
FROM staging_stores
WHERE store_id IS NOT NULL AND opened_date IS NOT NULL AND length(store_name) <= 200 AND length(region) <= 100
    AND format IN ('High street', 'Drive-thru', 'Travel')
