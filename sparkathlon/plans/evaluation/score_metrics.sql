WITH scored AS (
    SELECT split, deposit, lead_score, least(greatest(lead_score, 1e-7), 1 - 1e-7) AS p
    FROM bank_contacts WHERE deposit IN (0, 1) AND lead_score BETWEEN 0 AND 1
),
losses AS (SELECT split, count(*) AS contacts, avg(-ln(if(deposit = 1, p, 1 - p))) AS log_loss FROM scored GROUP BY 1),
areas AS (
    SELECT split, avg((sign(a.lead_score - b.lead_score) + 1) / 2) AS auc
    FROM scored a JOIN scored b USING (split) WHERE a.deposit = 1 AND b.deposit = 0 GROUP BY split
),
tried AS (
    SELECT split, i / 100 AS threshold, count(*) FILTER (lead_score >= i / 100) / count(*) AS positive_share,
           coalesce(nullif(corr(deposit, (lead_score >= i / 100)::INT), 'nan'::DOUBLE), 0) AS mcc
    FROM scored, range(101) r(i)
    GROUP BY split, i
    QUALIFY row_number() OVER (PARTITION BY split ORDER BY abs(positive_share - 0.42628), i) = 1
)
SELECT split, contacts, auc, log_loss, threshold, positive_share, mcc
FROM losses LEFT JOIN areas USING (split) JOIN tried USING (split)
