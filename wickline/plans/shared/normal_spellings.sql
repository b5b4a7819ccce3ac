-- A relation called spelled, with its column spelling in BASE-QUOTE form as normalized.
SELECT *, regexp_replace(
    replace(upper(spelling), '/', '-'), '^([^-]+)(USDT|USDC|USD|EUR|GBP|BTC|ETH)$', '\1-\2'
) AS normalized
FROM spelled
