-- The provider's compute commitment against the computed one.
-- uses: compute_advice, compute_sp_recommendation
SELECT
    account_id,
    theirs.recommended_hourly_commitment AS provider_commitment,
    ours.recommended_hourly_commitment AS computed_commitment,
    CASE
        WHEN provider_commitment - computed_commitment > computed_commitment / 10 + 1e-6 THEN 'provider_higher'
        WHEN computed_commitment - provider_commitment > computed_commitment / 10 + 1e-6 THEN 'provider_lower'
        WHEN provider_commitment IS NULL THEN 'computed_only'
        WHEN computed_commitment IS NULL THEN 'provider_only'
        ELSE 'agree'
    END AS verdict
FROM (SELECT * FROM compute_advice WHERE fetch_date = '2024-01-31') AS theirs
FULL JOIN compute_sp_recommendation AS ours USING (account_id)
WHERE provider_commitment IS NOT NULL OR computed_commitment IS NOT NULL
