-- Shared step: the pairs of contracts that have used the same box.
WITH used AS (
    SELECT DISTINCT contract,
           translate(mac, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS box
    FROM watch_log WHERE length(contract) > 1 AND mac NOT IN ('', '000000000000')
)
SELECT DISTINCT x.contract AS a, y.contract AS b FROM used x JOIN used y USING (box) WHERE a <> b
