WITH RECURSIVE linked AS (
    SELECT unnest([ticker_a, ticker_b]) AS member, unnest([ticker_b, ticker_a]) AS neighbour
    FROM {all_correlated_pairs}
    WHERE similarity > 0
), reached (ticker, member) AS (
    SELECT DISTINCT ticker, ticker FROM {profile_weights}
    UNION
    SELECT ticker, neighbour FROM reached JOIN linked USING (member)
)
SELECT ticker, min(member) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM linked WHERE member = ticker) AS links
FROM reached
GROUP BY ticker
