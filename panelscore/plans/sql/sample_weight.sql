-- needs: clean
SELECT id, year, side, loaded_at, pa, bip,
    CASE WHEN pa IS NOT NULL THEN sqrt(greatest(pa, 0)) END AS w_pa,
    CASE WHEN bip IS NOT NULL THEN sqrt(greatest(bip, 0)) END AS w_bip
FROM clean
