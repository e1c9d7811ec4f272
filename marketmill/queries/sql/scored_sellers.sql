-- Scores for a relation named measured. They pass through a decimal, which rounds an exact half up.
WITH scaled AS (
    SELECT
        *,
        coalesce(
            (gmv_90d - min(gmv_90d) OVER peers)
            / nullif(max(gmv_90d) OVER peers - min(gmv_90d) OVER peers, 0),
            0
        ) AS by_gmv,
        coalesce(
            (completion_rate - min(completion_rate) OVER peers)
            / nullif(max(completion_rate) OVER peers - min(completion_rate) OVER peers, 0),
            0
        ) AS by_completion,
        coalesce(
            (rating - min(rating) OVER peers)
            / nullif(max(rating) OVER peers - min(rating) OVER peers, 0),
            0
        ) AS by_rating,
        coalesce(
            (growth_rate - min(growth_rate) OVER peers)
            / nullif(max(growth_rate) OVER peers - min(growth_rate) OVER peers, 0),
            0
        ) AS by_growth
    FROM measured
    WINDOW peers AS (PARTITION BY as_of)
),
weighted AS (
    SELECT *, (0.4 * by_gmv + 0.3 * by_completion + 0.2 * by_rating + 0.1 * by_growth)::DECIMAL(18, 12) AS composite
    FROM scaled
)
SELECT
    as_of,
    seller_id,
    seller_name,
    tier,
    round(composite, 4)::DOUBLE AS composite_score,
    round(by_gmv::DECIMAL(18, 12), 4)::DOUBLE AS gmv_score,
    round(by_completion::DECIMAL(18, 12), 4)::DOUBLE AS completion_score,
    round(by_rating::DECIMAL(18, 12), 4)::DOUBLE AS rating_score,
    round(by_growth::DECIMAL(18, 12), 4)::DOUBLE AS growth_score,
    CASE
        WHEN composite >= 0.75 THEN 'TOP'
        WHEN composite >= 0.5 THEN 'GROWING'
        WHEN composite >= 0.25 THEN 'STABLE'
        ELSE 'AT_RISK'
    END AS segment_label
FROM weighted
