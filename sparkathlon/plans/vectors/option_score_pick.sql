WITH outputs AS (
    SELECT vec_id, embedding[1:16]::DOUBLE[] AS logits
    FROM embeddings
    WHERE len([x FOR x IN embedding[1:16] IF isfinite(x)]) = 16
),
decoded AS (
    SELECT vec_id, [1 / (1 + exp(-logits[i])) + 1 / (1 + exp(-logits[i + 4])) FOR i IN range(1, 5)] AS option_scores,
           [exp(x - list_max(logits[1:8])) FOR x IN logits[1:8]] AS powers,
           list_sum([(logits[i] > 0)::INT << (16 - i) FOR i IN range(1, 17)]) AS code
    FROM outputs
)
SELECT vec_id, option_scores, list_position(option_scores, list_max(option_scores)) - 1 AS answer,
       [x / list_sum(powers) FOR x IN powers] AS class_probabilities,
       if(code >= 32768, code - 65536, code)::INT AS signed_code
FROM decoded
