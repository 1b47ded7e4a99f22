-- needs: id_join
SELECT *, CASE WHEN contains(_st, ',')
        THEN regexp_replace(substr(_st, instr(_st, ',') + 1), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')
             || ' ' ||
             regexp_replace(substr(_st, 1, instr(_st, ',') - 1), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')
        ELSE _st END AS _mname
FROM (SELECT *, regexp_replace(name, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS _st
      FROM id_join) AS j
